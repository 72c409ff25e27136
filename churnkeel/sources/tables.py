"""Read input tables by path."""

from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import ddl
from churnkeel.functions.values import present
from churnkeel.plans.frames import project
from churnkeel.plans.lineage import materialize
from churnkeel.schema import CUSTOMERS, TABLES, Schema
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources import customer_files, files, formats
from churnkeel.sources.lines import read_lines
from churnkeel.sources.loads import IngestTable
from churnkeel.sources.store import VersionStore


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``data_dir`` with its declared schema."""
    return (
        formats.create_reader(spark, "parquet")
        .schema(ddl(TABLES[name]))
        .load(table_path(data_dir, name))
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`read_table` would find data, ignoring uncommitted output from interrupted writes."""
    return files.exists(spark, path) and bool(
        not files.is_folder(spark, path)
        or VersionStore(spark, path).latest()
        or any(
            name.endswith(".parquet") or "=" in name
            for name in files.list_names(spark, path)
        )
    )


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file or folder, or the latest version of a published snapshot.

    Uses the stored schema unless ``schema`` is given, in which case missing columns are null.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return formats.create_reader(spark, "parquet").load(
        VersionStore(spark, path).latest() or path, schema=schema and ddl(schema)
    )


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read customer rows from a CSV file, Parquet or ingest job output; other formats are rejected.

    For CSV and Parquet, only the columns present in the source are returned, so callers can check
    for required columns. The types of undeclared CSV columns are inferred.
    """
    suffix = PurePosixPath(path).suffix.lower()
    ingest_table = IngestTable(spark, path, CUSTOMERS)
    if ingest_table.is_loaded():
        return customer_files.accepted_rows(ingest_table.read("accepted")).select(
            *CUSTOMERS
        )
    if suffix == ".csv":
        return _read_customer_file(spark, path)
    if suffix in ("", ".parquet") or files.is_folder(spark, path):
        return read_table(spark, path)
    raise ValueError(f"unsupported format {suffix!r} of {path}: use .csv or .parquet")


def _read_customer_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, failing on any rejected line. Use the ingest job for files with malformed lines."""
    parsed_df = materialize(
        customer_files.parse_inferred(read_lines(spark, path), CUSTOMERS)
    )
    if rejected_row := customer_files.rejected_lines(parsed_df).first():
        raise ValueError(
            f"{rejected_row.file_name}, line {rejected_row.line_no}: {rejected_row.reason}"
        )
    return customer_files.accepted_rows(parsed_df).drop("file_name", "line_no")


def read_labelled_dataset(
    spark: SparkSession, path: str, label_column: str
) -> DataFrame:
    """Read a dataset with its original column names, requiring ``label_column`` and dropping a refresh's ``action``."""
    df = read_customers(spark, path)
    require_columns(df, [label_column], f"the dataset at {path}")
    return df.drop("action") if VersionStore(spark, path).latest() else df


def read_dataset(
    spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read the training dataset, renaming its id and label columns to the standard names."""
    return with_standard_names(
        read_labelled_dataset(spark, path, policy.label_column), policy
    )


def with_standard_names(df: DataFrame, policy: Policy) -> DataFrame:
    """Rename the id, label and score columns to the names operators expect. Conflicting columns get a ``_`` suffix."""
    rename_map = {name: f"{name}_" for name in policy.column_names}
    rename_map |= {
        source_name.lower(): name for name, source_name in policy.column_names.items()
    }
    return df.toDF(*(rename_map.get(column.lower(), column) for column in df.columns))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    if missing_columns := sorted(set(columns) - set(df.columns)):
        raise ValueError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )


def nan_to_null(df: DataFrame) -> DataFrame:
    return project(
        df, **{name: present(name, sql_type) for name, sql_type in df.dtypes}
    )
