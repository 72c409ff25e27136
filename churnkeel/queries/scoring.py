"""Queries for model scoring, comparison and explainability."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.jobs import retraining, scoring
from churnkeel.models import comparison
from churnkeel.models.forest import Forest
from churnkeel.models.registry import load_all_versions, load_serving_version
from churnkeel.models.shapley import mean_contributions
from churnkeel.plans.lineage import spread
from churnkeel.schema import ID, SCORE
from churnkeel.session import new_scratch_path
from churnkeel.sources.tables import load, table_path
from churnkeel.streaming import customers


def _load_challenger(spark: SparkSession, data_dir: str) -> Forest:
    return Forest.from_table(load(spark, data_dir, "boosted_trees"))


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all daily batches with the serving model and return the published predictions."""
    batches_path = table_path(data_dir, "daily_batches")
    registry_path = table_path(data_dir, "model_versions")
    published_df = scoring.score_batches(
        spark, batches_path, registry_path, new_scratch_path(spark, "scoring")
    )
    return published_df.select(
        "row_id", ID, "batch_date", "model_version", SCORE, "prediction"
    )


def file_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accepted lines of delivered files with the serving model and return the published predictions."""
    source_path = table_path(data_dir, "export_lines")
    registry_path = table_path(data_dir, "model_versions")
    published_df = scoring.score_files(
        spark, source_path, registry_path, new_scratch_path(spark, "scoring")
    )
    return published_df.select("file_name", "line_no", ID, SCORE, "prediction")


def stream_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per customer and batch date after streaming all deliveries and corrections."""
    batches_path = table_path(data_dir, "daily_batches")
    registry_path = table_path(data_dir, "model_versions")
    latest_df = customers.score_rows(
        spark, batches_path, registry_path, new_scratch_path(spark, "live-scoring")
    )
    return latest_df.select(
        ID, "batch_date", "row_id", SCORE, "prediction", "deliveries"
    )


def retrain_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global drift, live model metrics and the retraining decision for each batch."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("daily_batches", "baseline", "model_versions")
    )
    return retraining.decide(
        spark, *input_paths, new_scratch_path(spark, "decision")
    ).drop("run_id")


def delivered_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivered file, compute drift and live metrics, and decide whether to retrain."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("export_lines", "subscribers", "baseline", "model_versions")
    )
    return retraining.process_batch(
        spark, *input_paths, new_scratch_path(spark, "daily")
    ).selectExpr(
        "regexp_replace(batch_name, '^file-', '') AS file_name",
        *(
            "model_version",
            "rows_processed",
            "psi_features",
            "psi_global",
            "labelled_rows",
        ),
        *("roc_auc", "pr_auc", "error_rate", "should_retrain"),
    )


def redelivery_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each customer file delivery: refused, skipped as unchanged, or scored as a new run."""
    source_path = table_path(data_dir, "export_lines")
    registry_path = table_path(data_dir, "model_versions")
    deliveries_path = table_path(data_dir, "file_deliveries")
    output_path = new_scratch_path(spark, "scoring")
    return scoring.score_deliveries(
        spark, source_path, registry_path, output_path, deliveries_path
    ).select(
        "delivery_id",
        "sender",
        "drop_path",
        "status",
        "rows_scored",
        "mean_proba",
        "replaces_id",
        "is_current",
    )


def stored_trees_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every batch row with the boosted-tree challenger model."""
    batches_df = spread(load(spark, data_dir, "daily_batches"))
    return (
        _load_challenger(spark, data_dir).score(batches_df).select("row_id", ID, SCORE)
    )


def tree_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean SHAP contribution to the challenger model across all customers."""
    forest = _load_challenger(spark, data_dir)
    subscribers_df = spread(load(spark, data_dir, "subscribers"))
    return mean_contributions(
        subscribers_df, forest.inputs(subscribers_df), forest.trees, forest.features
    )


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the challenger with the serving model on each batch."""
    serving_model = load_serving_version(load(spark, data_dir, "model_versions")).model
    batches_df = load(spark, data_dir, "daily_batches")
    return comparison.shadow_comparison(
        batches_df, serving_model, _load_challenger(spark, data_dir), ["batch_date"]
    )


def model_version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model version on the current labelled dataset."""
    versions = load_all_versions(load(spark, data_dir, "model_versions"))
    metrics_df = comparison.backtest(load(spark, data_dir, "subscribers"), versions)
    return metrics_df.select(
        "model_version",
        "n",
        "mean_proba",
        "accuracy",
        "roc_auc",
        "pr_auc",
        "brier",
        "log_loss",
    )
