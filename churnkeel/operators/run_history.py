"""Parameter and metric history of past runs, built from the long-format run log."""

from pyspark.sql import DataFrame

from churnkeel.functions.delimited import point_decimal
from churnkeel.functions.sql import literal
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.lineage import materialize
from churnkeel.plans.ordering import with_row_number

RUNS_PER_BUCKET = 100_000
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_RUN_KEYS = ["job_name", "run_id"]
_SERIES_KEYS = ["job_name", "kind", "name"]


def build_run_history(
    entries: DataFrame, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Return the latest value of each parameter and metric per run, and its change from the previous numeric value.

    A job's runs are numbered in order of their first log entry. Each series is split into buckets of runs, with
    the last numeric value carried forward between buckets, so no task holds the whole history of a job.
    """
    start_times = materialize(
        aggregate(entries, _RUN_KEYS, started_at="min(logged_at)")
    )
    runs = with_row_number(
        start_times, ["job_name"], ["started_at", "run_id"], "run_no"
    )
    latest = aggregate(
        entries.filter("kind IN ('param', 'metric')"),
        [*_RUN_KEYS, "kind", "name"],
        times_logged="count(*)",
        value_text="max_by(value, struct(logged_at, entry_id))",
    )
    values = materialize(
        with_columns(
            latest.join(runs, _RUN_KEYS),
            value_number=f"IF(value_text RLIKE {literal(_NUMBER_PATTERN)}, {point_decimal('value_text')}, NULL)",
            run_date="date(started_at)",
            slice=f"run_no DIV {runs_per_bucket}",
        )
    )
    series_keys_sql = ", ".join(_SERIES_KEYS)
    bucket_keys = [*_SERIES_KEYS, "slice"]
    last_values = aggregate(
        values,
        bucket_keys,
        last="max_by(value_number, run_no) FILTER (WHERE value_number IS NOT NULL)",
    )
    carried_forward = project(
        last_values,
        *bucket_keys,
        carried=f"lag(last) IGNORE NULLS OVER (PARTITION BY {series_keys_sql} ORDER BY slice)",
    )
    previous_value = f"lag(value_number) IGNORE NULLS OVER (PARTITION BY {series_keys_sql}, slice ORDER BY run_no)"
    return project(
        values.join(carried_forward, bucket_keys),
        *(
            *_RUN_KEYS,
            "run_no",
            "run_date",
            "kind",
            "name",
            "times_logged",
            "value_text",
            "value_number",
        ),
        value_change=f"value_number - coalesce({previous_value}, carried)",
    )
