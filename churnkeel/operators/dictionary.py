"""Column descriptions from a manually maintained data dictionary."""

from pyspark.sql import DataFrame

from churnkeel.operators.profile import compute_missing_rates
from churnkeel.plans.frames import aggregate, with_columns, project


def describe_columns(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return each column's data dictionary ``meaning`` and missing rate.

    Names are matched ignoring case and leading or trailing spaces. Duplicate entries resolve to the
    last one in the file, even if its meaning is blank.
    """
    latest_entries_df = aggregate(
        with_columns(dictionary_df, name="lower(trim(variable_name))"),
        ["name"],
        entry_id="max(entry_id)",
        meaning="max_by(trim(meaning), entry_id)",
    )
    return project(
        with_columns(compute_missing_rates(df), name="lower(feature)").join(
            latest_entries_df, "name", "left"
        ),
        column_name="feature",
        documented="entry_id IS NOT NULL",
        meaning="meaning",
        missing_pct="missing_pct",
    )
