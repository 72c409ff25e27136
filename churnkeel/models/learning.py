"""Training and comparison of candidates from any model family on a shared model matrix."""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from churnkeel.functions.scores import HAS_VALID_LABEL
from churnkeel.functions.sql import array, struct
from churnkeel.models.boosting import BoostedModel, BoostingParams, fit_boosted
from churnkeel.models.candidates import (
    DEPTHWISE,
    FAMILIES,
    LEAFWISE,
    LOGISTIC,
    Candidate,
)
from churnkeel.models.linear import LinearModel
from churnkeel.models.logistic import Penalty, fit_logistic
from churnkeel.models.preprocessing import (
    FEATURES_COL,
    PACKED_COL,
    Preprocessing,
    fit_preprocessing,
    fit_with_roles,
)
from churnkeel.operators.metrics import METRICS, evaluate
from churnkeel.operators.sampling import stratified_split
from churnkeel.plans.frames import with_columns, project
from churnkeel.plans.lineage import materialize, materialize_wide, spread
from churnkeel.plans.reshape import melt
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import ID, SCORE, TARGET, Features
from churnkeel.settings import DEFAULT_POLICY, Policy

Model = LinearModel | BoostedModel

_DEFAULT_LEAVES = 31

# Hyperparameter search ranges, as (distribution, min, max) or ("choice", options...).
_BOOSTING_RANGES = {
    "learning_rate": ("log", 0.01, 0.3),
    "subsample": ("real", 0.6, 1.0),
    "colsample_bytree": ("real", 0.6, 1.0),
    "min_child_weight": ("log", 1e-3, 10.0),
}
SEARCH_SPACE = {
    LOGISTIC: {"penalty": ("choice", "l1", "l2"), "C": ("log", 1e-3, 1e3)},
    LEAFWISE: {
        "n_estimators": ("whole", 200, 800),
        "max_depth": ("whole", 3, 12),
        "num_leaves": ("whole", 16, 128),
        **_BOOSTING_RANGES,
    },
    DEPTHWISE: {
        "n_estimators": ("whole", 200, 600),
        "max_depth": ("whole", 3, 10),
        "gamma": ("log", 1e-8, 10.0),
        **_BOOSTING_RANGES,
    },
}


@dataclass(frozen=True)
class SplitMatrix:
    """The model matrix of a split dataset, with preprocessing fitted on the training split only."""

    preprocessing: Preprocessing
    rows: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Features | None = None,
        policy: Policy = DEFAULT_POLICY,
    ) -> "SplitMatrix":
        """Split and preprocess ``df``. If omitted, ``features`` are inferred from column roles in the training split."""
        split_df = stratified_split(df, policy)
        train_df = split_df.filter("split = 'train'").drop("split")
        preprocessing = (
            fit_preprocessing(train_df, features)
            if features
            else fit_with_roles(train_df)[1]
        )
        return cls(
            preprocessing, materialize_model_matrix(preprocessing, split_df, "split")
        )

    def part(self, split: str) -> DataFrame:
        return self.rows.filter(f"split = '{split}'")


def build_model_matrix(
    preprocessing: Preprocessing, df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the ID, label, ``extra_cols`` and feature vector for each labelled row."""
    return project(
        preprocessing.transform(spread(df.filter(HAS_VALID_LABEL))),
        ID,
        TARGET,
        *extra_cols,
        FEATURES_COL,
    )


def materialize_model_matrix(
    preprocessing: Preprocessing, df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return a materialized equivalent of :func:`build_model_matrix` that also includes the packed features.

    Only the packed form is stored, as one Parquet column per feature, so storage does not grow with cardinality.
    One-hot indicators are computed at scan time by the steps that read them.
    """
    packed_exprs = preprocessing.packed(dict(df.dtypes))
    if not packed_exprs:
        return materialize(build_model_matrix(preprocessing, df, *extra_cols))
    struct_expr = struct(f"{sql} AS v{i}" for i, sql in enumerate(packed_exprs))
    stored_df = materialize_wide(
        project(
            spread(df.filter(HAS_VALID_LABEL)),
            ID,
            TARGET,
            *extra_cols,
            **{FEATURES_COL: struct_expr},
        )
    )
    packed_df = project(
        stored_df,
        ID,
        TARGET,
        *extra_cols,
        **{PACKED_COL: array(f"{FEATURES_COL}.v{i}" for i in range(len(packed_exprs)))},
    )
    return with_columns(packed_df, **{FEATURES_COL: preprocessing.unpacked(PACKED_COL)})


def fit_candidates(
    candidates: Sequence[Candidate],
    preprocessing: Preprocessing,
    train_df: DataFrame,
    seed: int = DEFAULT_POLICY.seed,
    validation_df: DataFrame | None = None,
) -> list[Model]:
    """Fit one model per candidate. Logistic models share passes over the data; boosted models train concurrently."""
    for candidate in candidates:
        candidate.require_known_family()
    if not preprocessing.outputs:
        raise ValueError("there are no labelled rows with feature values to train on")

    penalties = [
        _build_penalty(candidate)
        for candidate in candidates
        if candidate.name == LOGISTIC
    ]
    param_sets = [
        _build_boosting_params(candidate)
        for candidate in candidates
        if candidate.name != LOGISTIC
    ]
    logistic_fits, boosted_models = run_concurrently(
        train_df.sparkSession,
        lambda: (
            fit_logistic(train_df, len(preprocessing.outputs), penalties)
            if penalties
            else []
        ),
        lambda: (
            fit_boosted(preprocessing, train_df, param_sets, seed, validation_df)
            if param_sets
            else []
        ),
    )
    linear_models = [
        LinearModel(preprocessing, float(fit.best[0]), tuple(fit.best[1:].tolist()))
        for fit in logistic_fits
    ]
    return [
        (linear_models if candidate.name == LOGISTIC else boosted_models).pop(0)
        for candidate in candidates
    ]


def _build_penalty(candidate: Candidate) -> Penalty:
    return Penalty(
        candidate.params.get("penalty", "l2"), float(candidate.params.get("C", 1.0))
    )


def _build_boosting_params(candidate: Candidate) -> BoostingParams:
    defaults = {"num_leaves": _DEFAULT_LEAVES} if candidate.name == LEAFWISE else {}
    params = BoostingParams.from_params({**defaults, **candidate.params})
    return replace(
        params,
        n_estimators=min(params.n_estimators, candidate.trees or params.n_estimators),
    )


def compare_models(models: Sequence[Model], matrix_df: DataFrame) -> list[dict]:
    """Return ``n`` and all metrics for each model on the same matrix, or empty dicts if it has no rows."""
    score_cols = [f"score{i}" for i in range(len(models))]
    for model, score_col in zip(models, score_cols):
        matrix_df = model.score_matrix(matrix_df, score_col)
    scores_df = melt(
        materialize(matrix_df.select(ID, TARGET, *score_cols)), score_cols, [ID, TARGET]
    )
    metric_rows = evaluate(
        scores_df.withColumnRenamed("value", SCORE), ["slot"]
    ).collect()
    metrics_by_model = {
        row.slot: {name: row[name] for name in ("n", *METRICS)} for row in metric_rows
    }
    return [metrics_by_model.get(i, {}) for i in range(len(models))]


def validation_score(metrics: Mapping) -> float:
    """Return the mean of ROC-AUC and PR-AUC, treating a missing metric as 0."""
    return 0.5 * (metrics.get("roc_auc") or 0.0) + 0.5 * (metrics.get("pr_auc") or 0.0)


def sample_candidates(n_trials: int, seed: int) -> list[Candidate]:
    """Sample ``n_trials`` candidates per model family, deterministically for a given seed."""

    def sample_param(rng: random.Random, distribution: str, *bounds: object) -> object:
        if distribution == "choice":
            return rng.choice(bounds)
        if distribution == "log":
            return math.exp(rng.uniform(*map(math.log, bounds)))
        return rng.randint(*bounds) if distribution == "whole" else rng.uniform(*bounds)

    rngs = {family: random.Random(f"{family} {seed}") for family in FAMILIES}
    return [
        Candidate(
            family,
            {
                name: sample_param(rngs[family], *spec)
                for name, spec in SEARCH_SPACE[family].items()
            },
        )
        for family in FAMILIES
        for _ in range(n_trials)
    ]


def search(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> list[Candidate]:
    """Run a random search and return every sampled candidate with its validation metrics.

    Unlike a sequential optimiser, random search lets all trials run concurrently. A boosted trial
    builds all its trees and is evaluated at its best round, which is recorded in ``trees``.
    """
    matrix = SplitMatrix.of(df, policy=policy)
    candidates = sample_candidates(policy.trials, policy.seed)
    validation_df = matrix.part("valid")
    models = fit_candidates(
        candidates,
        matrix.preprocessing,
        matrix.part("train"),
        policy.seed,
        validation_df,
    )
    return [
        replace(
            candidate,
            metrics=metrics,
            trees=model.trees.getNumTrees if isinstance(model, BoostedModel) else None,
        )
        for candidate, model, metrics in zip(
            candidates, models, compare_models(models, validation_df)
        )
    ]


def rank_feature_importances(model: Model) -> list[dict]:
    """Rank the matrix columns by descending importance, breaking ties by name."""
    pairs = sorted(
        zip(model.preprocessing.outputs, model.importances()),
        key=lambda pair: (-pair[1], pair[0].name),
    )
    return [
        {
            "name": output.name,
            "feature": output.feature,
            "importance": importance,
            "importance_rank": rank,
        }
        for rank, (output, importance) in enumerate(pairs, start=1)
    ]
