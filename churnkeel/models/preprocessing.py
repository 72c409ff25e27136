"""Preprocessing that converts raw features into the feature matrix.

Numeric features are median-imputed, clipped to their 1% and 99% quantiles, Yeo-Johnson transformed
and standardized, with each step fitted on the output of the previous one. Categorical features are
mode-imputed and one-hot encoded; unseen categories encode as all zeros.

Fitting scans the input once to build a frequency table. Fitted parameters are inlined as literals
in SQL expressions, so transforming requires no joins or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from churnkeel.functions.power import yeo_johnson, yeo_johnson_with_origin
from churnkeel.functions.sql import array, literal
from churnkeel.functions.values import category_index, number
from churnkeel.models.power_fit import LogSummary, summarize_logs
from churnkeel.operators.frequencies import (
    CATEGORY,
    HAS_VALUE,
    filter_features,
    value_counts,
)
from churnkeel.operators.quantiles import median_imputed_bounds
from churnkeel.operators.roles import Roles, candidate_columns, infer_roles
from churnkeel.plans.frames import aggregate, collect_at_most, with_columns, project
from churnkeel.plans.lineage import materialize
from churnkeel.plans.reshape import features_to_slots, melt, slots_to_features
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import Features

FEATURES_COL = "features"
# A feature vector with category indices in place of one-hot indicators; see :meth:`Preprocessing.packed`.
PACKED_COL = "_packed"
CLIP_QUANTILES = (Fraction(1, 100), Fraction(99, 100))
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class NumericStep:
    """Fitted parameters for one numeric feature. Its methods return SQL for the value after each stage.

    At extreme powers, the transformed values differ by less than the precision of ``center``. Fitting therefore
    also stores their mean and standard deviation relative to an ``origin`` within the data, and scaling uses those.
    """

    feature: str
    fill: float
    low: float
    high: float
    power: float = 1.0
    center: float = 0.0
    spread: float = 1.0
    origin: float = 0.0
    origin_center: float = 0.0
    origin_spread: float = 1.0

    def filled(self) -> str:
        return f"coalesce({number(self.feature)}, {literal(self.fill)})"

    def clipped(self) -> str:
        return f"least(greatest({self.filled()}, {literal(self.low)}), {literal(self.high)})"

    def scaled(self) -> str:
        if self.origin:
            shifted = yeo_johnson_with_origin(self.clipped(), self.power, self.origin)
            return f"(({shifted} - {literal(self.origin_center)}) * {literal(1 / self.origin_spread)})"
        transformed = yeo_johnson(
            self.clipped(), self.power, never_negative=self.low >= 0
        )
        return (
            f"(({transformed} - {literal(self.center)}) * {literal(1 / self.spread)})"
        )


@dataclass(frozen=True)
class CategoricalStep:
    """Fitted parameters for one categorical feature; ``fill`` and ``categories`` are stored as strings."""

    feature: str
    fill: str
    categories: tuple[str, ...]

    def number(self, dtypes: Mapping[str, str]) -> str:
        """Return SQL for the 1-based category index of the imputed value, or 0 if unseen."""
        fill_index = (
            self.categories.index(self.fill) + 1 if self.fill in self.categories else 0
        )
        return f"coalesce({category_index(self.feature, dtypes[self.feature], self.categories)}, {fill_index})"

    def one_hot(self, index_expr: str) -> str:
        """Return SQL that one-hot encodes a :meth:`number` index by slicing a constant array containing a single 1."""
        size = len(self.categories)
        zeros = f"array_repeat(0D, {size})"
        return f"slice(concat({zeros}, array(1D), {zeros}), {size + 2} - {index_expr}, {size})"


class MatrixColumn(NamedTuple):
    """One column of the feature matrix."""

    name: str
    feature: str
    category: str | None = None


@dataclass(frozen=True)
class Preprocessing:
    """Fitted steps in feature matrix order: numeric features first, then categorical features."""

    measures: tuple[NumericStep, ...] = ()
    codes: tuple[CategoricalStep, ...] = ()

    @property
    def features(self) -> Features:
        return Features(
            tuple(step.feature for step in self.measures),
            tuple(dict.fromkeys(step.feature for step in self.codes)),
        )

    @property
    def outputs(self) -> list[MatrixColumn]:
        return matrix_columns(self.features.measures, self.codes)

    def transform(self, df: DataFrame, output_col: str = FEATURES_COL) -> DataFrame:
        """Add each row's feature vector as an array of non-null doubles."""
        dtypes = dict(df.dtypes)
        scaled = (
            f"CAST({array(step.scaled() for step in self.measures)} AS array<double>)"
        )
        array_exprs = [
            scaled,
            *(step.one_hot(step.number(dtypes)) for step in self.codes),
        ]
        return with_columns(df, **{output_col: f"concat({', '.join(array_exprs)})"})

    def packed(self, dtypes: Mapping[str, str]) -> list[str]:
        """Return SQL for each scaled numeric feature, followed by each 1-based category index (0 if unseen)."""
        return [
            *(step.scaled() for step in self.measures),
            *(f"double({step.number(dtypes)})" for step in self.codes),
        ]

    def unpacked(self, packed_expr: str) -> str:
        """Return SQL that expands an array of :meth:`packed` values into the full feature vector."""
        offset = len(self.measures)
        indicators = (
            step.one_hot(f"int(get({packed_expr}, {i}))")
            for i, step in enumerate(self.codes, offset)
        )
        return (
            f"concat({', '.join([f'slice({packed_expr}, 1, {offset})', *indicators])})"
        )

    def active_slots(self, dtypes: Mapping[str, str]) -> str:
        """Return SQL for the sparse one-hot encoding: the ascending 0-based indices of the active indicators."""
        offsets = accumulate((len(step.categories) for step in self.codes), initial=0)
        slots = (
            f"nullif({step.number(dtypes)}, 0) + {offset - 1}"
            for step, offset in zip(self.codes, offsets)
        )
        return f"array_remove(CAST({array(f'coalesce({slot}, -1)' for slot in slots)} AS array<int>), -1)"

    def coverage(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Count the values of each feature that are imputed, clipped at either bound, or ignored as unseen."""
        dtypes, outcome_exprs = dict(df.dtypes), []
        unchanged, imputed, clipped_low, clipped_high, unseen = range(5)
        for step in self.measures:
            value = number(step.feature)
            outcome_exprs.append(
                f"CASE WHEN {value} IS NULL THEN {imputed} WHEN {value} < {literal(step.low)} THEN {clipped_low}"
                f" WHEN {value} > {literal(step.high)} THEN {clipped_high} ELSE {unchanged} END"
            )
        for name in self.features.codes:
            categories = [
                category
                for step in self.codes
                if step.feature == name
                for category in step.categories
            ]
            index = category_index(name, dtypes[name], categories)
            outcome_exprs.append(
                f"CASE WHEN {index} > 0 THEN {unchanged} WHEN {index} = 0 THEN {unseen} ELSE {imputed} END"
            )
        counts_df = aggregate(
            melt(df, outcome_exprs, group_cols),
            [*group_cols, "slot"],
            row_count="count(*)",
            filled=f"count_if(value = {imputed})",
            clipped_low=f"count_if(value = {clipped_low})",
            clipped_high=f"count_if(value = {clipped_high})",
            unseen=f"count_if(value = {unseen})",
        )
        return slots_to_features(counts_df, self.features.names)

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping) -> Preprocessing:
        return cls(
            tuple(NumericStep(**step) for step in data["measures"]),
            tuple(
                CategoricalStep(
                    step["feature"], step["fill"], tuple(step["categories"])
                )
                for step in data["codes"]
            ),
        )


def matrix_columns(
    numeric_cols: Sequence[str], categorical_steps: Sequence[CategoricalStep]
) -> list[MatrixColumn]:
    return [MatrixColumn(name, name) for name in numeric_cols] + [
        MatrixColumn(f"{step.feature}_{category}", step.feature, category)
        for step in categorical_steps
        for category in step.categories
    ]


def fit_preprocessing(df: DataFrame, features: Features) -> Preprocessing:
    """Fit all preprocessing steps on ``df``, skipping features whose values are all missing."""
    return fit_from_counts(materialize(value_counts(df, features.names)), features)


def fit_with_roles(
    df: DataFrame, features: Features | None = None
) -> tuple[Roles, Preprocessing]:
    """Infer all column roles and fit preprocessing in one scan. ``features`` defaults to the inferred features."""
    counts_df = materialize(value_counts(df, candidate_columns(df)))
    roles = infer_roles(df, counts=counts_df)
    return roles, fit_from_counts(counts_df, features or roles.features)


def fit_from_counts(counts_df: DataFrame, features: Features) -> Preprocessing:
    """Fit the same steps as :func:`fit_preprocessing` from a materialized frequency table."""
    numeric_steps, categorical_steps = run_concurrently(
        counts_df.sparkSession,
        lambda: _fit_powers(counts_df, fit_bounds(counts_df, features.measures)),
        lambda: fit_categorical_steps(counts_df, features.codes),
    )
    return Preprocessing(numeric_steps, categorical_steps)


def fit_bounds(
    counts_df: DataFrame,
    numeric_cols: Sequence[str],
    quantiles: tuple[Fraction, Fraction] = CLIP_QUANTILES,
) -> tuple[NumericStep, ...]:
    """Fit steps that only impute and clip, from a materialized frequency table."""
    bounds_df = median_imputed_bounds(
        filter_features(counts_df, numeric_cols), ["feature"], *quantiles
    )
    steps_by_feature = {
        row.feature: NumericStep(**row.asDict()) for row in bounds_df.collect()
    }
    return tuple(
        steps_by_feature[name] for name in numeric_cols if name in steps_by_feature
    )


def _fit_powers(
    counts_df: DataFrame, steps: Sequence[NumericStep]
) -> tuple[NumericStep, ...]:
    if not steps:
        return ()

    def lookup_by_slot(field: str) -> str:
        return f"get({literal([getattr(step, field) for step in steps])}, slot)"

    names = [step.feature for step in steps]
    clipped_df = with_columns(
        features_to_slots(filter_features(counts_df, names), names),
        value=f"least(greatest(coalesce(value, {lookup_by_slot('fill')}), {lookup_by_slot('low')}), {lookup_by_slot('high')})",
    )
    summaries = summarize_logs(
        clipped_df, {slot: (step.low, step.high) for slot, step in enumerate(steps)}
    )
    return tuple(
        _with_scale(step, summaries.get(slot)) for slot, step in enumerate(steps)
    )


def _with_scale(step: NumericStep, summary: LogSummary | None) -> NumericStep:
    """Add the maximum-likelihood power and standardization parameters. A constant feature is scaled to 0."""
    if summary is None:
        return replace(step, center=step.low)
    power = summary.best_power()
    origin = summary.origin(power)
    mean, stddev = summary.scale(power, origin)
    with np.errstate(over="ignore"):
        factor = float(np.exp((power if origin > 0 else power - 2) * origin))
    return replace(
        step,
        power=power,
        center=summary.scale(power)[0],
        spread=max(factor * stddev, np.finfo(float).tiny.item()),
        origin=origin,
        origin_center=mean,
        origin_spread=stddev or 1.0,
    )


def fit_categorical_steps(
    counts_df: DataFrame, categorical_cols: Sequence[str]
) -> tuple[CategoricalStep, ...]:
    """Fit each categorical feature's mode and categories, sorting numbers by value and strings by code point."""
    categories_df = project(
        filter_features(counts_df, categorical_cols).filter(HAS_VALUE),
        "feature",
        "value",
        "n",
        category=CATEGORY,
    )
    rows = collect_at_most(
        categories_df,
        MAX_CATEGORIES,
        "categories to encode; leave out high-cardinality columns",
    )
    rows.sort(key=lambda row: (row.value or 0.0, row.category))
    rows_by_feature = {
        name: [row for row in rows if row.feature == name] for name in categorical_cols
    }
    return tuple(
        CategoricalStep(
            name,
            max(feature_rows, key=lambda row: row.n).category,
            tuple(row.category for row in feature_rows),
        )
        for name, feature_rows in rows_by_feature.items()
        if feature_rows
    )
