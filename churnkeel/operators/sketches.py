"""Single-pass estimates from mergeable sketches, for tables too large for the exact operators.

Each input partition is processed by one task and emits its own sketches. They are merged in two stages,
so that no single task receives the sketches for the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal, quote, quote_all
from churnkeel.functions.values import present
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import materialize_summary
from churnkeel.plans.reshape import melt, melt_measures, slots_to_features

# A KLL sketch of this size has a standard rank error of 1/7000, a seventh of the documented 1/1000 bound.
QUANTILE_ACCURACY = 8192
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
MERGE_FAN_IN = 256


def approx_quantiles(
    df: DataFrame, measures: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact ``value_count``, ``min`` and ``max``, and approximate ``quantiles`` for each measure.

    Each estimate is a value from the column within n/1000 of the target rank. Measures with no values are omitted.
    """
    partial_sketches = aggregate(
        _with_merge_group(melt_measures(df, measures).filter("value IS NOT NULL")),
        ["slot", "_branch"],
        n="count(*)",
        min="min(value)",
        max="max(value)",
        sketch=f"kll_sketch_agg_double(value, {QUANTILE_ACCURACY})",
    )
    merge_expr = f"kll_merge_agg_double(sketch, {QUANTILE_ACCURACY})"
    quantiles_df = aggregate(
        partial_sketches,
        ["slot"],
        value_count="sum(n)",
        min="min(min)",
        max="max(max)",
        quantiles=f"kll_sketch_get_quantile_double({merge_expr}, {literal([float(p) for p in probabilities])})",
    )
    # The sketch is non-deterministic, so materialize the estimates to keep repeated reads consistent.
    return materialize_summary(slots_to_features(quantiles_df, measures))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return with_columns(df, _branch=f"spark_partition_id() DIV {MERGE_FAN_IN}")


def build_distinct_sketches(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``value_count`` and an HLL ``sketch`` (at most 16 kB) per group and column (``feature``)."""
    dtypes = dict(df.dtypes)
    hashes = {
        name: f"IF({present(name, dtypes[name])} IS NULL, NULL, xxhash64({quote(name)}))"
        for name in columns
    }
    agg_exprs = {
        name: f"struct(count({hash_col}) AS value_count, hll_sketch_agg({hash_col}, {DISTINCT_PRECISION}) AS sketch)"
        for name, hash_col in zip(columns, quote_all(columns))
    }
    partial_sketches = aggregate(
        _with_merge_group(project(df, *group_cols, **hashes)),
        [*group_cols, "_branch"],
        **agg_exprs,
    )
    long_df = slots_to_features(
        melt(partial_sketches, quote_all(columns), group_cols), columns
    )
    return aggregate(
        long_df,
        [*group_cols, "feature"],
        value_count="sum(value.value_count)",
        sketch="hll_union_agg(value.sketch)",
    )


def merge_distinct_sketches(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Roll up stored sketches to ``group_cols``; a value present in several sketches is counted once."""
    return aggregate(
        sketches,
        [*group_cols, "feature"],
        value_count="sum(value_count)",
        distinct_estimate="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(value_count))",
    )
