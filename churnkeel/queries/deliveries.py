"""Queries for ingesting source files and building datasets from them."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.jobs import datasets, ingest
from churnkeel.operators import sampling
from churnkeel.schema import ID, TARGET
from churnkeel.session import new_scratch_path
from churnkeel.settings import DEFAULT_POLICY
from churnkeel.sources import customer_files
from churnkeel.sources.tables import load, table_path
from churnkeel.streaming import customers


def customer_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all customer CSV files as typed rows, quarantining invalid lines."""
    return ingest.ingest_customers(
        spark, table_path(data_dir, "export_lines"), new_scratch_path(spark, "ingest")
    )


def rejected_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line rejected during ingestion and the reason, for reporting back to the data provider."""
    output_dir = new_scratch_path(spark, "ingest")
    ingest.ingest_customers(spark, table_path(data_dir, "export_lines"), output_dir)
    return customer_files.rejected_lines(
        ingest.customer_table(spark, output_dir).read("rejected")
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files as a stream and return the accepted, rejected and empty line counts per file."""
    return customers.ingest_files(
        spark,
        table_path(data_dir, "export_lines"),
        new_scratch_path(spark, "live-ingest"),
    )


def csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every field of each customer file, including unknown columns, using the inferred column types."""
    return customer_files.parse_inferred_fields(load(spark, data_dir, "export_lines"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each source file from all of its values."""
    return customer_files.infer_column_types(load(spark, data_dir, "export_lines"))


def new_batch_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file has the format and columns required for scoring."""
    return customer_files.validate_files(load(spark, data_dir, "export_lines"))


def stand_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the deterministic dataset sample used as a fallback when the daily batch file is missing."""
    output_dir = new_scratch_path(spark, "stand-in")
    return ingest.load_batch(
        spark,
        f"{output_dir}/new_data.csv",
        table_path(data_dir, "subscribers"),
        output_dir,
    )


def prediction_csv_sniffed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prediction files into one typed table, detecting each file's delimiter and column order."""
    return ingest.ingest_predictions(
        spark,
        table_path(data_dir, "prediction_lines"),
        new_scratch_path(spark, "ingest"),
    )


def baseline_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a new drift baseline: an exact 20% sample of the dataset."""
    return datasets.snapshot_baseline(
        spark, table_path(data_dir, "subscribers"), new_scratch_path(spark, "baseline")
    )


def dataset_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training dataset after upserting each customer's latest labelled batch row."""
    dataset_path = table_path(data_dir, "subscribers")
    batches_path = table_path(data_dir, "daily_batches")
    return datasets.refresh(
        spark, dataset_path, batches_path, new_scratch_path(spark, "refresh")
    )


def report_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic fixed-size sample of batch rows for quick reports."""
    sample_df = sampling.sample_exact_size(
        load(spark, data_dir, "daily_batches"), DEFAULT_POLICY.report_rows, "row_id"
    )
    return sample_df.select("row_id", ID, "batch_date", TARGET)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to stratified training, validation and test splits."""
    return sampling.stratified_split(load(spark, data_dir, "subscribers")).select(
        ID, TARGET, "split"
    )
