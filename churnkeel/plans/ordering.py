"""Exact running totals over groups of any size.

A plain window sorts a whole group in one task. Here the sort keys are split into range buckets of
roughly equal size. Each bucket is summed, the sums give every bucket its starting offset, and windows
are partitioned by group and bucket. Quantiles, ranks, curves and AUC metrics all build on this.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal, partition_by, quote_all, struct
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import lookup_join
from churnkeel.plans.lineage import target_parallelism, num_tasks_for_rows

ROWS_PER_SLICE = 2_000_000
MAX_RANGE_BUCKETS = 32_768
_SAMPLES_PER_BUCKET = 20
_SAMPLE_SEED = 1


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    most_rows: int | None = None,
    per_slice: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``<w>_through`` (the inclusive cumulative sum) and ``<w>_total`` for each weight column ``w``.

    Args:
        df: at most one row per group and sort key. Aggregate ties into weights first, which
            also keeps a hot key from overloading one task. Rows with null group keys are dropped.
        group: the columns to partition the running totals by.
        order_by: SQL expressions to sort by, ascending; negate a number to sort descending.
        weights: numeric columns without nulls.
        sample_from: a DataFrame with the same sort keys that is cheaper to read than ``df``,
            usually its input before aggregation. It only affects how balanced the buckets are.
        most_rows: an upper bound on the row count of ``df``, used to choose the bucket and task
            counts. When set, ``sample_from`` can be a small sample.
        per_slice: filters or adds columns to the per-bucket summary, which has ``<w>_before``,
            ``<w>_inside`` and ``<w>_total``. Buckets that it drops still count toward the totals, but
            are neither shuffled nor sorted. ``df`` is then read twice, so it should be materialized.
    """
    sample_from = df if sample_from is None else sample_from
    source_count = sample_from.count()
    num_rows = source_count if most_rows is None else most_rows
    bucketed_df = _with_range_buckets(df, order_by, sample_from, source_count, num_rows)
    bucket_cols = [*group, "_slice"]

    # These windows process one row per bucket, so at most MAX_RANGE_BUCKETS rows per group.
    window_prefix = (
        f"{partition_by(group)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    offsets_df = with_columns(
        aggregate(
            bucketed_df, bucket_cols, **{f"{w}_inside": f"sum({w})" for w in weights}
        ),
        **{
            f"{w}_before": f"coalesce(sum({w}_inside) OVER ({window_prefix} 1 PRECEDING), 0)"
            for w in weights
        },
        **{
            f"{w}_total": f"sum({w}_inside) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
            for w in weights
        },
    )
    if per_slice:
        joined_df = lookup_join(bucketed_df, per_slice(offsets_df), bucket_cols)
    else:
        if num_tasks_for_rows(num_rows) > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            bucketed_df = bucketed_df.repartition(
                num_tasks_for_rows(num_rows), *quote_all(bucket_cols)
            )
        # The window needs the same partitioning, so this join adds no shuffle and never broadcasts the rows.
        joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), bucket_cols)

    bucket_window = f"{partition_by(bucket_cols)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    totals_df = with_columns(
        joined_df,
        **{
            f"{w}_through": f"{w}_before + sum({w}) OVER ({bucket_window})"
            for w in weights
        },
    )
    return totals_df.drop(
        "_slice", *(f"{w}_{suffix}" for w in weights for suffix in ("before", "inside"))
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``; the sort keys must be unique."""
    numbered_df = running_totals(with_columns(df, _row="1L"), group, order_by, ["_row"])
    return numbered_df.withColumnRenamed("_row_through", name).drop("_row_total")


def _with_range_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    sample_from: DataFrame,
    source_count: int,
    rows: int,
) -> DataFrame:
    """Add ``_slice``, a bucket ID that is non-decreasing in ``order_by``, by binary search over sampled keys.

    The boundaries are embedded in the plan as literals, so a retried task assigns every row to the same
    bucket. Each step of the search is a projection, which keeps it inside generated code.
    """
    sort_key = (
        order_by[0]
        if len(order_by) == 1
        else struct(f"{expr} AS k{i}" for i, expr in enumerate(order_by))
    )
    keys_df = project(sample_from, key=sort_key)
    target_buckets = max(target_parallelism(df.sparkSession), rows / ROWS_PER_SLICE)
    depth = math.ceil(math.log2(min(target_buckets, MAX_RANGE_BUCKETS)))
    sample_size = _SAMPLES_PER_BUCKET * 2**depth
    sample_df = keys_df.sample(
        min(1.0, sample_size / max(source_count, 1)), _SAMPLE_SEED
    )
    sampled_rows = (
        sample_df.orderBy("key")
        .limit(2 * sample_size)
        .selectExpr("to_json(struct(key))")
        .collect()
    )

    # Level k of the search tree holds the median key of each of 2^k equal parts of the sample.
    json_keys = [row[0] for row in sampled_rows] or ["{}"]
    element_type = keys_df.schema.simpleString()
    search_exprs = ["0 AS _part0"]
    for level in range(depth):
        boundaries = ",".join(
            json_keys[int((node + 0.5) / 2**level * len(json_keys))]
            for node in range(2**level)
        )
        boundary = f"get(from_json({literal(f'[{boundaries}]')}, {literal(f'array<{element_type}>')}).key, _part{level})"
        search_exprs.append(
            f"2 * _part{level} + IF({sort_key} >= {boundary}, 1, 0) AS _part{level + 1}"
        )
    # The generator blocks predicate pushdown, so a bucket filter cannot inline the search into one huge expression.
    return project(
        df.selectExpr("*", *search_exprs),
        *df.columns,
        _slice=f"explode(array(_part{depth}))",
    )
