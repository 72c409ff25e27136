"""Scoring run queries: published predictions, run logs and latest scores."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.jobs import monitoring, scoring
from churnkeel.operators import runs
from churnkeel.operators.run_history import build_run_history
from churnkeel.schema import ID, SCORE, TARGET
from churnkeel.session import new_scratch_path
from churnkeel.sources.tables import load, nan_to_null, table_path
from churnkeel.streaming import predictions


def latest_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions from the most recently completed run."""
    latest_run = runs.get_latest_run(load(spark, data_dir, "predictions"))
    return nan_to_null(
        latest_run.select(
            "run_id", ID, "model_version", "area", TARGET, SCORE, "prediction"
        )
    )


def predictions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish predictions to one CSV directory per run and return a manifest built by reading them back."""
    return scoring.publish_predictions(
        spark, table_path(data_dir, "predictions"), new_scratch_path(spark, "publish")
    )


def scoring_run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an entry for each unlogged run with predictions and return the updated scoring run log."""
    predictions_path = table_path(data_dir, "predictions")
    existing_log_path = table_path(data_dir, "scoring_runs")
    run_log = monitoring.log_scoring_runs(
        spark, predictions_path, new_scratch_path(spark, "run-log"), existing_log_path
    )
    return run_log.select(
        "log_id", "run_id", "is_new", "rows_processed", "latency_ms", "error_rate"
    )


def scoring_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scoring run log by month, with drift and retraining flags parsed from its notes."""
    return runs.monthly_history(load(spark, data_dir, "scoring_runs"))


def run_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and metrics of all past runs, with changes since the same job's previous run."""
    return build_run_history(load(spark, data_dir, "run_log"))


def stream_latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest churn score with a streaming query and return the result."""
    output_path = new_scratch_path(spark, "live-scores")
    latest_scores = predictions.track_latest_scores(
        spark, table_path(data_dir, "predictions"), output_path
    )
    return latest_scores.select(ID, "run_id", SCORE, "times_scored", "max_proba")
