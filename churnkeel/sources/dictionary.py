"""Read the data dictionary from a Parquet table or a manually maintained, semicolon-delimited file."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.delimited import split_fields
from churnkeel.plans.frames import with_columns, create_local_df, project
from churnkeel.schema import DICTIONARY
from churnkeel.sources import files
from churnkeel.sources.customer_files import DELIMITER
from churnkeel.sources.lines import read_lines
from churnkeel.sources.tables import read_table


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary entries in file order, or return an empty DataFrame if the path does not exist.

    A CSV file must have a header followed by rows of variable name and meaning.
    """
    if not files.exists(spark, path):
        return create_local_df(spark, [], DICTIONARY)
    if not path.lower().endswith(".csv"):
        return read_table(spark, path, DICTIONARY)
    lines_df = read_lines(spark, path, may_be_empty=True)
    entries_df = with_columns(
        lines_df.filter("line_no > 1"), fields=split_fields("line_text", DELIMITER)
    )
    return project(
        entries_df,
        entry_id="line_no - 1",
        variable_name="get(fields, 0)",
        meaning="get(fields, 1)",
    )
