"""DataFrame materialization and partition sizing."""

import math

from pyspark.sql import DataFrame, SparkSession

from churnkeel.session import (
    CODEGEN_CONF,
    parallelism,
    new_scratch_path,
    session_options,
)
from churnkeel.sources import files

ROWS_PER_TASK = 1_000_000
_TASKS_PER_CORE = 4


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory as Parquet and read it back.

    Downstream steps can reuse it with column pruning, and a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but write uncompressed and return the bytes written as an in-memory size estimate."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )
    return spark.read.schema(df.schema).parquet(path), files.size(spark, path)


def materialize_wide(df: DataFrame) -> DataFrame:
    """:func:`materialize` a wide projection, with codegen settings that let the JVM compile it in any session."""
    with session_options(df.sparkSession, CODEGEN_CONF):
        return materialize(df)


def spread(scan_df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-row work.

    An input that already has enough partitions is not shuffled.
    """
    num_cores = parallelism(scan_df.sparkSession)
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= num_cores
        else scan_df.repartition(num_cores)
    )


def num_tasks_for_rows(rows: int) -> int:
    """Return the number of tasks needed to sort or merge this many narrow rows in memory."""
    return math.ceil(rows / ROWS_PER_TASK)


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps every core busy despite stragglers."""
    return _TASKS_PER_CORE * parallelism(spark)
