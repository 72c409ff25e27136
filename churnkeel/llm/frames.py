"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkeel.functions.sql import quote
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.session import new_scratch_path, scratch_scope, session_options

# Identifies documents even when IDs are null or duplicated, and sorts by ID with nulls last.
DOCUMENT_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id AS id, xxhash64(text) AS digest)"
)

_CHECKPOINT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def nest_columns(rows: DataFrame, /, *kept: str, **inputs: str) -> DataFrame:
    """Select an operator's input columns and nest all original columns in the ``row`` struct."""
    return project(rows, *kept, row="struct(*)", **inputs)


def unnest_columns(df: DataFrame, /, *kept: str, **results: str) -> DataFrame:
    """Restore the columns nested by :func:`nest_columns` and append the results, replacing same-named columns."""
    results = {name: quote(name) for name in kept} | results
    names = (
        name.lower() if name.lower() in results else name
        for name in df.schema["row"].dataType.names
    )
    return project(df, **{name: f"row.{quote(name)}" for name in names} | results)


def checkpoint_to_storage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, letting Spark clean up the upstream shuffle files.

    Recovering from executor loss then only takes a re-read, and peak disk usage is that of the largest step
    rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with session_options(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_compacted(df: DataFrame) -> DataFrame:
    """Rebalance and checkpoint a DataFrame that is much smaller than its input, to avoid one small file per task."""
    return checkpoint_to_storage(df.hint("rebalance"))


def checkpoint_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the DataFrame returned by ``build`` and delete its intermediate checkpoints."""
    path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        return checkpoint_to_storage(build(), path)


def attach(
    rows: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a per-key table that grows with the corpus, using null-safe equality.

    A null-safe join never inherits the partitioning of an upstream aggregate. Both sides are therefore plain
    shuffles, which adaptive query execution (AQE) requires to split a skewed key across tasks.
    """
    right_keys = {name: f"_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()
    ]
    return rows.join(summary_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_shuffled_cumsum(
    rows: DataFrame, group_col: str, order_hash: str, weight: str
) -> DataFrame:
    """Add ``through``, the cumulative sum of ``weight`` per ``group_col``, ordered by the 64-bit ``order_hash``.

    Each group is split into even slices by the leading bits of the hash, so no task processes an entire group.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced_df = with_columns(
        rows,
        _slice=f"shiftright({order_hash}, {62 - math.ceil(math.log2(num_partitions))})",
    )
    totals_df = aggregate(sliced_df, [group_col, "_slice"], inside=f"sum({weight})")
    offsets_df = project(
        totals_df,
        group_col,
        "_slice",
        _before=f"sum(inside) OVER (PARTITION BY {group_col} ORDER BY _slice) - inside",
    )
    slice_cumsum = f"sum({weight}) OVER (PARTITION BY {group_col}, _slice ORDER BY {order_hash} ROWS UNBOUNDED PRECEDING)"
    joined_df = sliced_df.join(offsets_df.hint("shuffle_hash"), [group_col, "_slice"])
    return with_columns(joined_df, through=f"_before + {slice_cumsum}").drop(
        "_slice", "_before"
    )
