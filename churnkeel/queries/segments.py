"""Queries for scores, churn rates and error metrics by segment."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.jobs import monitoring
from churnkeel.operators import segments
from churnkeel.session import new_scratch_path
from churnkeel.sources.tables import load, table_path
from churnkeel.streaming import predictions


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, mean score, churn rate and lift per run and score decile, and publish them as JSON."""
    return monitoring.report_segments(
        spark, table_path(data_dir, "predictions"), new_scratch_path(spark, "segments")
    )


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket all predictions into approximate score deciles and compute exact metrics for each."""
    report_df = segments.report_by_approx_score_quantile(
        load(spark, data_dir, "predictions")
    )
    return report_df.selectExpr(
        "segment_no AS decile",
        "segment_hi AS upper_edge",
        *segments.SEGMENT_METRIC_COLUMNS
    )


def segment_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, mean score, churn rate and lift per area."""
    return segments.segment_report(load(spark, data_dir, "predictions"), "area")


def segment_by_customer_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment metrics by income, marital status, settlement type and handset condition."""
    scored_df = load(spark, data_dir, "predictions")
    customers_df = load(spark, data_dir, "subscribers")
    return segments.report_by_customer_attribute(
        scored_df, customers_df, ("income", "marital", "prizm_social_one", "refurb_new")
    )


def segment_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error and ranking metrics for each area, credit class and handset price."""
    return segments.error_metrics(
        load(spark, data_dir, "predictions"), ("area", "crclscod", "hnd_price")
    )


def segment_metrics_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's per-area metrics to the segment metrics table and return the table."""
    output_path = new_scratch_path(spark, "segment-metrics")
    return monitoring.log_segment_metrics(
        spark, table_path(data_dir, "predictions"), output_path
    ).drop("created_at")


def stream_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly per-area report from a stream that deduplicates redelivered rows."""
    return predictions.track_segments(
        spark,
        table_path(data_dir, "predictions"),
        new_scratch_path(spark, "live-segments"),
    )
