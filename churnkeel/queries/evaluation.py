"""Evaluation metrics and curves for stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.jobs import ingest, monitoring
from churnkeel.operators import curves, metrics, runs
from churnkeel.plans.frames import create_local_df
from churnkeel.session import new_scratch_path
from churnkeel.sources.tables import load, table_path
from churnkeel.streaming import predictions

_LIFT_PERCENTS = (1, 5, 10, 20, 50)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full metric set over all predictions."""
    return metrics.evaluate(load(spark, data_dir, "predictions"))


def metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each scoring run and append them to the run log."""
    return monitoring.log_run_metrics(
        spark, table_path(data_dir, "predictions"), new_scratch_path(spark, "metrics")
    )


def metrics_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over each week's pooled predictions, plus the week-over-week PR-AUC drop."""
    return runs.weekly_metrics(load(spark, data_dir, "predictions"))


def weekly_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each week's latest run and publish its reports and chart data."""
    return monitoring.monitor_weeks(
        spark, table_path(data_dir, "predictions"), new_scratch_path(spark, "weekly")
    )


def latest_delivery_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the latest scored file per sender and week, at thresholds 0.3 and 0.5."""
    deliveries_path = table_path(data_dir, "file_deliveries")
    source_path = table_path(data_dir, "prediction_lines")
    report = monitoring.evaluate_deliveries(
        spark,
        deliveries_path,
        source_path,
        new_scratch_path(spark, "monitoring"),
        (0.3, 0.5),
    )
    threshold_pct_expr = "int(round(100 * threshold)) AS threshold_pct"
    return report.selectExpr(
        "sender",
        "week_start",
        threshold_pct_expr,
        "delivery_id",
        "file_name",
        "status",
        "n",
        *metrics.METRICS
    )


def scored_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each externally scored file, skipping files without labels or scores."""
    predictions_df = ingest.ingest_predictions(
        spark,
        table_path(data_dir, "prediction_lines"),
        new_scratch_path(spark, "ingest"),
    )
    return metrics.evaluate(predictions_df, ["file_name"])


def approx_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ranking metrics from score histograms, within a small, verified error bound."""
    return metrics.approx_ranking_metrics(
        load(spark, data_dir, "predictions"), ["run_id"]
    )


def pr_auc_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's PR-AUC drop from its model's test PR-AUC."""
    return runs.pr_auc_drop(
        load(spark, data_dir, "predictions"), load(spark, data_dir, "model_versions")
    )


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and classification metrics at decision thresholds from 5% to 95%."""
    return metrics.threshold_report(
        load(spark, data_dir, "predictions"), range(5, 100, 5)
    )


def lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for the top 1, 5, 10, 20 and 50 percent of scores; lift is 0 if the cutoff is under one row."""
    k_values = create_local_df(
        spark, ({"k_pct": percent} for percent in _LIFT_PERCENTS), {"k_pct": "int"}
    )
    lifts = metrics.compute_lift_at_k(
        load(spark, data_dir, "predictions"), _LIFT_PERCENTS
    )
    return k_values.join(lifts, "k_pct", "left").fillna(
        0, ["cutoff", "churners", "lift"]
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top decile of customers by churn risk, for retention targeting."""
    return curves.top_risk(load(spark, data_dir, "predictions"), ["run_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve over all predictions."""
    return curves.roc_curve(load(spark, data_dir, "predictions"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model version."""
    return curves.pr_curve(load(spark, data_dir, "predictions"), ["model_version"])


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates in ten score bins for each model version."""
    return curves.calibration_curve(
        load(spark, data_dir, "predictions"), ["model_version"]
    )


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-level cumulative gains curve for each run."""
    return curves.cumulative_gains(load(spark, data_dir, "predictions"), ["run_id"])


def stream_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion counts and loss metrics with a streaming query."""
    output_path = new_scratch_path(spark, "live-performance")
    return predictions.track_performance(
        spark, table_path(data_dir, "predictions"), output_path
    )
