"""Monitoring tables. Writes are idempotent per run, so jobs can be restarted safely."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import literal, quote
from churnkeel.functions.values import utc_now
from churnkeel.plans.frames import aggregate, with_columns, create_local_df, project
from churnkeel.plans.joins import materialize_summary
from churnkeel.plans.ordering import with_row_number
from churnkeel.plans.reshape import melt
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import SCORING_RUNS, Schema
from churnkeel.sources.store import AppendOnlyTable

MAX_NAME_LENGTH = 128

RUN_LOG_SCHEMA: Schema = {
    "job": "string",
    "run_id": "string",
    "kind": "string",
    "name": "string",
    "value": "double",
    "text": "string",
    "created_at": "timestamp_ntz",
}

SEGMENT_METRICS_SCHEMA: Schema = {
    "run_id": "string",
    "segment": "string",
    "metric": "string",
    "value": "double",
    "created_at": "timestamp_ntz",
}


def with_created_at(df: DataFrame) -> DataFrame:
    return with_columns(df, created_at=literal(utc_now()))


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metric_cols: Mapping[str, str]
) -> DataFrame:
    """Unpivot to ``metric`` and ``value`` rows, dropping nulls; ``metric_cols`` maps metric names to columns."""
    long_df = melt(
        df, [f"double({quote(column)})" for column in metric_cols.values()], id_cols
    )
    return project(
        long_df.filter("value IS NOT NULL"),
        *id_cols,
        metric=f"{literal(list(metric_cols))}[slot]",
        value="value",
    )


class RunLog(AppendOnlyTable):
    """Parameters and metrics of job runs in long format."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/monitoring/run_log", RUN_LOG_SCHEMA)

    def record(
        self,
        job: str,
        run_id: str,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
    ) -> None:
        non_null_metrics = {
            name: float(value) for name, value in metrics.items() if value is not None
        }
        entries = [
            {"kind": "param", "name": name, "text": str(value)}
            for name, value in params.items()
        ]
        entries += [
            {"kind": "metric", "name": name, "value": value}
            for name, value in non_null_metrics.items()
        ]
        self._append(
            job,
            with_columns(
                create_local_df(self.spark, entries, RUN_LOG_SCHEMA),
                run_id=literal(run_id),
            ),
        )

    def record_metrics(
        self, job: str, runs_df: DataFrame, metrics: Sequence[str], label: str = ""
    ) -> None:
        """Log the ``metrics`` columns of a DataFrame with one row per ``run_id``."""
        long_df = unpivot_metrics(runs_df, ["run_id"], {name: name for name in metrics})
        self._append(
            job,
            with_columns(long_df, kind="'metric'", name="metric", text="NULL"),
            label,
        )

    def _append(self, job: str, entries_df: DataFrame, label: str = "") -> None:
        self.append_new(
            with_created_at(with_columns(entries_df, job=literal(job))),
            ["job", "run_id"],
            label,
        )


class ScoringRunLog(AppendOnlyTable):
    """One entry per scoring run, with a sequential ID, timestamps, row count, error rate and JSON notes."""

    _IMPORT = "import"
    _REQUIRED = ("run_id", "started_at", "finished_at", "rows_processed", "error_rate")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/monitoring/scoring_runs", SCORING_RUNS)

    def import_once(self, entries_df: DataFrame) -> None:
        """Import entries from a previous log unchanged, unless an import has already been done."""
        if not self.has(self._IMPORT):
            self.append(entries_df, self._IMPORT)

    def record(self, runs_df: DataFrame) -> None:
        """Append runs not yet logged, assigning IDs after the current maximum in start time order."""
        new_runs_df = materialize_summary(self.unseen(runs_df, ["run_id"]))
        if new_runs_df.isEmpty():
            return
        if not new_runs_df.filter(
            " OR ".join(f"{name} IS NULL" for name in self._REQUIRED)
        ).isEmpty():
            raise ValueError(f"a scoring run needs all of {', '.join(self._REQUIRED)}")
        max_log_id = (
            aggregate(self.read(), [], log_id="coalesce(max(log_id), 0)").first().log_id
        )
        entries_df = with_columns(
            with_row_number(new_runs_df, [], ["started_at", "run_id"], "arrival"),
            log_id=f"{literal(max_log_id)} + arrival",
            latency_ms="(finished_at - started_at) DIV INTERVAL 1 MILLISECOND",
        )
        self.append(with_created_at(entries_df))


class SegmentMetricsLog(AppendOnlyTable):
    """Metrics per run and segment in long format. Rows with names over the length limit go to ``rejected``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark, f"{output}/monitoring/segment_metrics", SEGMENT_METRICS_SCHEMA
        )
        self.rejected = AppendOnlyTable(
            spark, f"{self.root}_rejected", SEGMENT_METRICS_SCHEMA
        )

    def record(self, metrics_df: DataFrame) -> None:
        """Append (``run_id``, ``segment``, ``metric``, ``value``) rows for runs not yet in the table."""
        self.create()
        has_valid_length = f"greatest(length(run_id), length(segment), length(metric)) <= {MAX_NAME_LENGTH}"
        entries_df = with_created_at(metrics_df)
        run_concurrently(
            self.spark,
            lambda: self.append_new(entries_df.filter(has_valid_length), ["run_id"]),
            lambda: self.rejected.append_new(
                entries_df.filter(f"NOT {has_valid_length}"), ["run_id"]
            ),
        )
