"""Backtesting and shadow comparison of saved models on a shared dataset."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.power import signed_log, signed_log_of, yeo_johnson_from_log
from churnkeel.functions.scores import DECISION_THRESHOLD, HAS_VALID_LABEL, sigmoid
from churnkeel.functions.sql import literal, quote, total
from churnkeel.functions.values import category_index, number
from churnkeel.models.forest import Forest
from churnkeel.models.learning import Model
from churnkeel.models.linear import LinearModel
from churnkeel.models.registry import ModelVersion
from churnkeel.operators.metrics import aggregate_metrics
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.lineage import materialize, materialize_wide, spread
from churnkeel.plans.reshape import melt
from churnkeel.schema import SCORE, TARGET

# Zero-weight placeholder for a numeric feature that a model version does not use.
_NEUTRAL_TERM = {
    "fill": 0.0,
    "low": 0.0,
    "high": 0.0,
    "power": 0.0,
    "center": 0.0,
    "spread": 1.0,
    "weight": 0.0,
}


def backtest(df: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    """Compute metrics for each model version on all labelled rows."""
    labelled_df = spread(df.filter(HAS_VALID_LABEL))
    linear_versions = [
        version for version in versions if isinstance(version.model, LinearModel)
    ]
    scored_dfs = [_score_linear_versions(labelled_df, linear_versions)] + [
        project(
            version.model.score(labelled_df),
            TARGET,
            SCORE,
            model_version=literal(version.number),
        )
        for version in versions
        if not isinstance(version.model, LinearModel)
    ]
    return aggregate_metrics(materialize_wide(union(scored_dfs)), ["model_version"])


def _score_linear_versions(
    df: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Return the label and score for each input row and ``model_version``.

    Logarithms and category lookups are computed once per row. A single expression then reads each version's
    parameters from arrays, so the generated code does not grow with the number of versions.
    """
    dtypes = dict(df.dtypes)
    entries = [version.model.to_terms() for version in versions]
    numeric_terms = defaultdict(dict)
    category_weights = defaultdict(dict)
    for slot, entry in enumerate(entries):
        for term in entry["measure_terms"]:
            numeric_terms[term["feature"]][slot] = term
        for term in entry["code_terms"]:
            category_weights[term["feature"]][slot, term["category"]] = term["weight"]
            if term["category"] == term["fill"]:
                category_weights[term["feature"]][slot, None] = term["weight"]

    def lookup_by_version(values: Iterable) -> str:
        return f"get({literal(list(values))}, slot)"

    shared_exprs = {}
    clipped_exprs = {}
    terms = [lookup_by_version(entry["intercept"] for entry in entries)]
    for name, terms_by_slot in numeric_terms.items():
        feature_terms = [
            terms_by_slot.get(slot, _NEUTRAL_TERM) for slot in range(len(entries))
        ]
        fill, low, high = (
            lookup_by_version(signed_log_of(term[key]) for term in feature_terms)
            for key in ("fill", "low", "high")
        )
        power, center = (
            lookup_by_version(term[key] for term in feature_terms)
            for key in ("power", "center")
        )
        slope = lookup_by_version(
            term["weight"] / term["spread"] for term in feature_terms
        )
        shared_exprs[name] = signed_log(number(name))
        clipped_exprs[name] = (
            f"least(greatest(coalesce({quote(name)}, {fill}), {low}), {high})"
        )
        terms.append(
            f"{slope} * ({yeo_johnson_from_log(quote(name), power)} - {center})"
        )
    for name, weights in category_weights.items():
        categories = sorted({category for _, category in weights} - {None})
        weight_table = (
            [0.0, *(weights.get((slot, key), 0.0) for key in [*categories, None])]
            for slot in range(len(entries))
        )
        shared_exprs[name] = (
            f"coalesce({category_index(name, dtypes[name], categories)}, {len(categories) + 1})"
        )
        terms.append(f"get({lookup_by_version(weight_table)}, {quote(name)})")

    versions_expr = (
        f"CAST({literal([version.number for version in versions])} AS array<bigint>)"
    )
    exploded_df = project(df, TARGET, **shared_exprs).selectExpr(
        "*", f"posexplode({versions_expr}) AS (slot, model_version)"
    )
    return project(
        with_columns(exploded_df, **clipped_exprs),
        TARGET,
        "model_version",
        **{SCORE: sigmoid(total(terms))},
    )


def shadow_comparison(
    df: DataFrame,
    serving_model: Model,
    shadow_model: Model | Forest,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute score differences between the shadow and serving models, and each model's PR-AUC, per group."""
    predictions_df = shadow_model.score(
        serving_model.score(spread(df), "serving"), "shadow"
    )
    scores_df = materialize(
        project(predictions_df, *group_cols, TARGET, "serving", "shadow")
    )
    threshold = literal(DECISION_THRESHOLD)
    diffs_df = aggregate(
        scores_df,
        group_cols,
        row_count="count(*)",
        disagreements=f"count_if((serving > {threshold}) <> (shadow > {threshold}))",
        mean_abs_gap="avg(abs(serving - shadow))",
        labelled_rows=f"count_if({HAS_VALID_LABEL})",
    )
    long_df = melt(
        scores_df, ["serving", "shadow"], [*group_cols, TARGET]
    ).withColumnRenamed("value", SCORE)
    pr_auc_df = aggregate(
        aggregate_metrics(long_df, [*group_cols, "slot"]),
        group_cols,
        serving_pr_auc="max(IF(slot = 0, pr_auc, NULL))",
        shadow_pr_auc="max(IF(slot = 1, pr_auc, NULL))",
    )
    return diffs_df.join(pr_auc_df, list(group_cols), "left")
