"""Read input text files as a DataFrame of numbered lines.

Every file has its own header, so files cannot share one CSV schema. Reading them as lines lets them
be parsed together, while a large file is still split across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.delimited import strip_byte_order_mark
from churnkeel.functions.sql import ddl
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import lookup_join
from churnkeel.plans.lineage import materialize, spread
from churnkeel.schema import LINES
from churnkeel.sources import files, formats


def file_name(spark: SparkSession, source: str) -> str:
    """Build SQL for a file's path relative to ``source``, to distinguish same-named files in different folders."""
    is_file = files.exists(spark, source) and not files.is_folder(spark, source)
    prefix_depth = (
        sum(map(bool, files.qualify_path(spark, source).split("/"))) - is_file
    )
    relative_path = (
        f"regexp_replace(_metadata.file_path, '^([^/]+/+){{{prefix_depth}}}', '')"
    )
    # Spark percent-encodes paths but leaves plus signs unescaped.
    return f"url_decode(replace({relative_path}, '+', '%2B'))"


def is_parquet_source(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a Parquet file or a folder of Parquet files."""
    first_file = next(files.list_names(spark, path), "")
    return any(
        name.lower().endswith(".parquet") for name in (path.rstrip("/"), first_file)
    )


def is_line_source(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds text or a Parquet table of lines, descending into partition or version folders."""
    first_path = path.rstrip("/")
    while name := next(files.list_names(spark, first_path), None):
        first_path = f"{first_path}/{name}"
    return not first_path.lower().endswith(".parquet") or set(LINES) <= set(
        spark.read.parquet(first_path).columns
    )


def read_lines(spark: SparkSession, path: str, may_be_empty: bool = False) -> DataFrame:
    """Read numbered lines from a UTF-8 text file, a folder of them (recursively), or a Parquet table of lines.

    Raises:
        FileNotFoundError: if the path does not exist, or has no lines and ``may_be_empty`` is false.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no input at {path}")
    if is_parquet_source(spark, path):
        lines_df = formats.create_reader(spark, "parquet").schema(ddl(LINES)).load(path)
    else:
        lines_df = number_lines(
            with_file_metadata(
                formats.create_reader(spark, "text").load(
                    path, recursiveFileLookup=True
                ),
                path,
            )
        )
    if not may_be_empty and lines_df.isEmpty():
        raise FileNotFoundError(f"no input file at {path}")
    return lines_df


def with_file_metadata(text_df: DataFrame, source: str) -> DataFrame:
    """Add the file name and input split offset to each row of a batch or streaming text scan."""
    file_name_expr = file_name(text_df.sparkSession, source)
    return project(
        text_df,
        file_name=file_name_expr,
        split_start="_metadata.file_block_start",
        line_text="value",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, without shuffling them.

    Each input split is read in order by a single task, so its lines get consecutive ids. The line
    counts of the file's preceding splits give the offset that converts these ids to line numbers.
    """
    lines_df = materialize(with_columns(df, scan_id="monotonically_increasing_id()"))
    split_keys = ["file_name", "split_start"]
    offsets_df = project(
        aggregate(lines_df, split_keys, first_id="min(scan_id)", size="count(*)"),
        *split_keys,
        shift="sum(size) OVER (PARTITION BY file_name ORDER BY split_start) - size - first_id + 1",
    )
    return project(
        lookup_join(lines_df, offsets_df, split_keys),
        "file_name",
        line_no="scan_id + shift",
        line_text="line_text",
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``: the first line, without a byte-order mark."""
    return project(
        lines_df.filter("line_no = 1"),
        "file_name",
        header=strip_byte_order_mark("line_text"),
    )


def with_fields(
    lines_df: DataFrame, layouts_df: DataFrame, split_expr: str
) -> DataFrame:
    """Join each line to its file's layout and split it into ``fields`` using the SQL in ``split_expr``.

    The split is wrapped in a generator so that the optimizer cannot inline it into every expression
    and filter that reads a field.
    """
    return with_columns(
        lookup_join(spread(lines_df), layouts_df, ["file_name"]),
        fields=f"explode(array({split_expr}))",
    )
