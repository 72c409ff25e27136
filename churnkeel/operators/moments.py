"""Mergeable moments for incremental daily profiles (Chan, Golub and LeVeque, 1979)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import quote, ratio
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.reshape import melt_measures, slots_to_features
from churnkeel.schema import Schema

# ``squares`` is the sum of squared deviations from the mean.
MOMENTS_SCHEMA: Schema = {
    "feature": "string",
    "row_count": "bigint",
    "value_count": "bigint",
    "mean": "double",
    "squares": "double",
    "min": "double",
    "max": "double",
}
SAMPLE_STD = "IF(value_count > 1, sqrt(squares / (value_count - 1)), NULL)"


def compute_moments(
    df: DataFrame, numeric_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :data:`MOMENTS_SCHEMA` statistics of each numeric column per ``by`` group in one pass."""
    moments = aggregate(
        melt_measures(df, numeric_cols, by),
        [*by, "slot"],
        row_count="count(*)",
        value_count="count(value)",
        mean="IF(min(value) = max(value), min(value), avg(value))",
        squares="var_pop(value) * count(value)",
        min="min(value)",
        max="max(value)",
    )
    return slots_to_features(moments, numeric_cols)


def cumulative_moments(period_moments: DataFrame, period_col: str) -> DataFrame:
    """Merge per-period moments into cumulative moments up to and including each period.

    The windows process one row per period and feature. Means are centred on the first mean and only
    non-negative terms are added, which avoids catastrophic cancellation for large, nearly equal values.
    """
    window = f"OVER (PARTITION BY feature ORDER BY {quote(period_col)} ROWS UNBOUNDED PRECEDING)"
    with_origin = with_columns(
        period_moments,
        origin=f"first(mean, true) {window}",
        seen=f"sum(value_count) {window}",
    )
    pooled = with_columns(
        with_origin, shift=ratio(f"sum(value_count * (mean - origin)) {window}", "seen")
    )
    between_sum_squares = ratio(
        "pow(mean - origin - shift, 2) * value_count * seen", "seen - value_count", "0D"
    )
    return project(
        pooled,
        period_col,
        "feature",
        row_count=f"sum(row_count) {window}",
        value_count="seen",
        mean="origin + shift",
        squares=f"sum(squares + {between_sum_squares}) {window}",
        min=f"min(min) {window}",
        max=f"max(max) {window}",
    )
