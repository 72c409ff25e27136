"""Read predictions for monitoring from any supported source."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnkeel.plans.frames import with_columns, create_local_df, project, union
from churnkeel.plans.joins import lookup_join
from churnkeel.plans.lineage import materialize
from churnkeel.schema import PREDICTIONS, Schema
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources import files, lines, prediction_files
from churnkeel.sources.store import PartitionedTable
from churnkeel.sources.tables import read_table, table_exists, with_standard_names

logger = logging.getLogger(__name__)

_RUNS_SCHEMA: Schema = {
    "run_id": "string",
    "scored_at": "timestamp_ntz",
    "rows_scored": "bigint",
}


def read_predictions(
    spark: SparkSession,
    path: str,
    policy: Policy = DEFAULT_POLICY,
    run_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read predictions from a Parquet table, scoring job output, or CSV files with any supported delimiter.

    Missing input yields an empty DataFrame, and missing columns are null. Text is parsed once and
    materialized in the shared folder, because the metrics scan their input more than once.
    ``run_filter`` selects the required runs from a DataFrame of ``run_id`` and ``scored_at``; for
    scoring job output, only those partitions are read.
    """
    empty_df = create_local_df(spark, [], PREDICTIONS)
    table = PartitionedTable(spark, path)
    first_file = next(files.list_names(spark, path), path)

    def conform_to_schema(df: DataFrame) -> DataFrame:
        return union([empty_df, df]).select(*PREDICTIONS)

    if table.latest():
        predictions_df = with_standard_names(
            table.read(_select_runs(table, run_filter)), policy
        )
    elif first_file.lower().endswith(".csv") and files.exists(spark, path):
        predictions_df = _read_scored_files(spark, path, policy)
    elif table_exists(spark, path):
        return conform_to_schema(with_standard_names(read_table(spark, path), policy))
    else:
        logger.warning("there are no predictions at %s", path)
        return empty_df
    return materialize(conform_to_schema(predictions_df))


def _select_runs(
    table: PartitionedTable, run_filter: Callable[[DataFrame], DataFrame] | None
) -> DataFrame | None:
    if run_filter is None or not table.has_manifests():
        return None
    runs_df = table.manifests(_RUNS_SCHEMA).filter("rows_scored > 0")
    return runs_df.join(run_filter(runs_df), "run_id", "left_semi")


def _read_scored_files(spark: SparkSession, path: str, policy: Policy) -> DataFrame:
    """Read each file as one run, using its name as ``run_id`` and its modification time as ``scored_at``."""
    file_times_df = project(
        spark.read.format("binaryFile").load(path, recursiveFileLookup=True),
        file_name=lines.file_name(spark, path),
        scored_at="convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz))",
    )
    parsed_df = prediction_files.parse_lines(
        lines.read_lines(spark, path, may_be_empty=True), policy
    )
    return with_columns(
        lookup_join(
            parsed_df.filter("status = 'accepted'"), file_times_df, ["file_name"]
        ),
        run_id="file_name",
    )
