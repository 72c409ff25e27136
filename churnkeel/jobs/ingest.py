"""Ingestion jobs for customer and prediction files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from churnkeel.operators.sampling import sample_exact_size
from churnkeel.plans.lineage import materialize
from churnkeel.schema import CUSTOMERS, ID, SCORE, TARGET, Schema
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources import customer_files, files, prediction_files
from churnkeel.sources.lines import read_lines
from churnkeel.sources.loads import IngestTable
from churnkeel.sources.store import PartitionedTable, SnapshotTable
from churnkeel.sources.tables import read_customers, read_labelled_dataset, table_exists

logger = logging.getLogger(__name__)

_MAX_FILES_IN_WARNINGS = 20


def customer_table(
    spark: SparkSession, output: str, schema: Schema = CUSTOMERS
) -> IngestTable:
    return IngestTable(spark, f"{output}/ingested/customers", schema)


def prediction_table(spark: SparkSession, output: str) -> IngestTable:
    schema = {
        "delimiter": "string",
        ID: "bigint",
        "area": "string",
        TARGET: "int",
        SCORE: "double",
    }
    return IngestTable(spark, f"{output}/ingested/predictions", schema)


def ingest_customers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a directory of customer CSV files into a typed table, quarantining malformed lines.

    Reloading a file replaces its previous rows. Returns all accepted rows in the table.
    """
    table = customer_table(spark, output)
    table.load(
        customer_files.parse_lines(
            read_lines(spark, source).filter(customer_files.IS_CSV)
        )
    )
    return customer_files.accepted_rows(table.read("accepted"))


def read_inferred(spark: SparkSession, file: str, output: str) -> DataFrame:
    """Read all columns of a single customer file using schema inference.

    Lines with more fields than the header are quarantined under ``<output>/reports/overlong_lines``.
    """
    parsed_df = materialize(customer_files.parse_inferred(read_lines(spark, file), {}))
    write_rejected_lines(parsed_df, f"{output}/reports/overlong_lines")
    return customer_files.accepted_rows(parsed_df)


def write_rejected_lines(parsed_df: DataFrame, root: str) -> None:
    """Write the rejected lines as CSV, partitioned by source file."""
    PartitionedTable(
        parsed_df.sparkSession, root, key="file_name", prefix="file"
    ).publish(customer_files.rejected_lines(parsed_df))


def ingest_predictions(
    spark: SparkSession, source: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load prediction files, detecting the delimiter and column order and quarantining lines with extra fields.

    Files missing the label or score are recorded as incomplete and logged with a warning. Returns all
    accepted rows in the table.
    """
    table = prediction_table(spark, output)
    table.load(
        prediction_files.parse_lines(
            read_lines(spark, source, may_be_empty=True), policy
        )
    )
    for file in prediction_files.find_incomplete_files(table.read("header")).take(
        _MAX_FILES_IN_WARNINGS
    ):
        logger.warning("%s cannot be judged: %s", file.file_name, file.reason)
    return customer_files.accepted_rows(table.read("accepted"))


def load_batch(
    spark: SparkSession,
    batch_path: str,
    dataset_path: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Read a CSV or Parquet batch. If it is missing, save and use a small deterministic sample of the dataset."""
    if files.exists(spark, batch_path):
        return read_customers(spark, batch_path)
    logger.warning(
        "there is no batch at %s; a sample of the dataset stands in", batch_path
    )
    fallback_path = f"{output}/stand_in_batch"
    if not table_exists(spark, fallback_path):
        dataset_df = read_labelled_dataset(spark, dataset_path, policy.label_column)
        sample_df = sample_exact_size(
            dataset_df, policy.stand_in_rows, policy.id_column, policy.seed
        )
        SnapshotTable(spark, fallback_path, dict(sample_df.dtypes)).replace(sample_df)
    return read_customers(spark, fallback_path)
