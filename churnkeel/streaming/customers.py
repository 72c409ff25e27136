"""Streaming jobs for customer data: ingestion, scoring, drift monitoring and data quality metrics.

No watermark is set, because late rows must still be counted. Spark keeps state only for aggregates
keyed by date; per-customer results are kept in the output table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.bins import IS_OUTLIER
from churnkeel.functions.sql import literal, struct
from churnkeel.jobs.ingest import customer_table
from churnkeel.jobs.scoring import predict
from churnkeel.models.registry import read_versions, load_serving_version
from churnkeel.operators.profile import compute_outlier_bounds
from churnkeel.operators.psi import DriftBaseline, global_psi
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.joins import lookup_join
from churnkeel.plans.reshape import melt_measures, slots_to_features
from churnkeel.schema import (
    BATCHES,
    ID,
    LINES,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
    SCORE,
    Schema,
)
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources import customer_files, lines
from churnkeel.sources.store import SnapshotTable, UpsertTable
from churnkeel.sources.tables import read_table
from churnkeel.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
    create_stream_reader,
)

logger = logging.getLogger(__name__)

DRIFT_WINDOW_DAYS = 7

_DRIFT_SCHEMA: Schema = {
    "window_start": "date",
    "row_count": "bigint",
    "psi_global": "double",
    "max_psi": "double",
    "alert": "boolean",
}


def ingest_files(
    spark: SparkSession, source: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest customer CSV files as they arrive, quarantine malformed lines, and return line counts per file.

    ``source`` is a folder of text files or a Parquet table of lines; each file must be complete on arrival.
    """
    table = customer_table(spark, output)
    has_line_numbers = lines.is_parquet_source(spark, source)
    if has_line_numbers:
        stream_df = read_stream(spark, source, LINES, pace)
    else:
        stream_df = lines.with_file_metadata(
            create_stream_reader(spark, pace).text(source, recursiveFileLookup=True),
            source,
        )

    def load_batch(batch_df: DataFrame, label: str) -> None:
        table.load(
            customer_files.parse_lines(
                batch_df if has_line_numbers else lines.number_lines(batch_df)
            ),
            label,
        )

    run_stream(
        stream_df.filter(customer_files.IS_CSV), table, load_batch, "append", pace
    )
    return customer_files.line_counts(table.read())


def score_rows(
    spark: SparkSession,
    batches: str,
    registry: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming rows and upsert the prediction for the latest received row per customer and batch date."""
    scored_df = predict(
        read_stream(spark, batches, BATCHES, pace),
        load_serving_version(read_versions(spark, registry)),
    )
    value_columns = ("received_at", "row_id", SCORE, "prediction", "model_version")
    updates_df = project(scored_df, ID, "batch_date", *value_columns, deliveries="1L")

    def merge_updates(df: DataFrame) -> DataFrame:
        merged_df = aggregate(
            df,
            [ID, "batch_date"],
            last=f"max({struct(value_columns)})",
            deliveries="sum(deliveries)",
        )
        return merged_df.select(ID, "batch_date", "last.*", "deliveries")

    table = UpsertTable(
        spark, f"{output}/live/batch_scores", dict(updates_df.dtypes), merge_updates
    )
    run_stream(updates_df, table, table.upsert, "append", pace)
    return table.read()


def monitor_drift(
    spark: SparkSession,
    batches: str,
    baseline: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track mean and maximum PSI over sliding seven-day windows of arrival dates, with an ``alert`` flag.

    The streaming state holds one histogram per day. These are summed into windows, so each row is
    aggregated once rather than seven times.
    """
    drift_baseline = DriftBaseline(read_table(spark, baseline), MODEL_FEATURES)
    # Compute the baseline shares up front, because scratch data written in a micro-batch does not outlive it.
    drift_baseline.shares()
    stream_df = with_columns(
        read_stream(spark, batches, BATCHES, pace), day="date(received_at)"
    )
    binned_df = union(
        with_columns(df, bin="string(bin)")
        for df in drift_baseline.binned(stream_df, ["day"])
    )
    table = SnapshotTable(spark, f"{output}/live/drift", _DRIFT_SCHEMA)

    def write_report(daily_counts_df: DataFrame, label: str) -> None:
        windowed_df = with_columns(
            daily_counts_df,
            window_start=f"explode(sequence(day - {DRIFT_WINDOW_DAYS - 1}, day))",
        )
        histogram_df = aggregate(
            windowed_df, ["window_start", "feature", "bin"], n="sum(n)"
        )
        drift_df = global_psi(
            drift_baseline.psi_of_histogram(histogram_df, ["window_start"]),
            ["window_start"],
        )
        table.replace(
            with_columns(
                drift_df, alert=f"psi_global >= {literal(policy.psi_threshold)}"
            ),
            label,
        )
        if (
            latest_alert := table.read()
            .filter("alert")
            .orderBy("window_start", ascending=False)
            .first()
        ):
            logger.warning(
                "drift calls for retraining: PSI %.3f from %s on",
                latest_alert.psi_global,
                latest_alert.window_start,
            )

    run_stream(
        drift_baseline.count_bins([binned_df], ["day"]),
        table,
        write_report,
        "complete",
        pace,
    )
    return table.read()


def count_quality(
    spark: SparkSession,
    batches: str,
    baseline: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track mean, range and total, late, missing and outlier counts per batch and feature, using baseline bounds."""
    stream_df = with_columns(
        read_stream(spark, batches, BATCHES, pace),
        late="date(received_at) > batch_date",
    )
    bounds_df = compute_outlier_bounds(read_table(spark, baseline), NUMERIC_FEATURES)
    metric_exprs = {
        "row_count": "count(*)",
        "late_rows": "count_if(late)",
        "missing_count": "count_if(value IS NULL)",
        "mean": "avg(value)",
        "min": "min(value)",
        "max": "max(value)",
        "outliers_count": f"count_if({IS_OUTLIER})",
    }
    values_df = lookup_join(
        melt_measures(stream_df, NUMERIC_FEATURES, ["batch_date", "late"]),
        bounds_df,
        ["slot"],
        "left",
    )
    metrics_df = slots_to_features(
        aggregate(values_df, ["batch_date", "slot"], **metric_exprs), NUMERIC_FEATURES
    )
    report_df = metrics_df.select("batch_date", "feature", *metric_exprs)
    table = SnapshotTable(spark, f"{output}/live/quality", dict(report_df.dtypes))
    run_stream(report_df, table, table.replace, "complete", pace)
    return table.read()
