"""Scoring runs over time. Run ids are not chronological, so runs are ordered by timestamp."""

from pyspark.sql import DataFrame

from churnkeel.functions import scores
from churnkeel.functions.documents import json_boolean, json_number, json_object
from churnkeel.functions.sql import literal, ratio
from churnkeel.functions.values import week_start
from churnkeel.operators.metrics import aggregate_metrics, filter_valid_predictions
from churnkeel.operators.psi import DriftBaseline
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.schema import SCORE, TARGET, Features
from churnkeel.settings import DEFAULT_POLICY, Policy


def _select_run_by_time(predictions: DataFrame, agg_func: str) -> DataFrame:
    """Return the rows of the run with the min or max ``scored_at``. The filter is pushed down to the scan."""
    run_times = aggregate(predictions, ["run_id"], moment=f"{agg_func}(scored_at)")
    run = run_times.orderBy(["moment", "run_id"], ascending=agg_func == "min").first()
    return predictions.filter(f"run_id = {literal(run and run.run_id)}")


def get_latest_run(predictions: DataFrame) -> DataFrame:
    """Return all rows of the run that finished last, breaking ties by the highest run id."""
    return _select_run_by_time(predictions, "max")


def last_run_of_each_week(predictions: DataFrame) -> DataFrame:
    """Return the latest ``run_id`` for each ``week_start``. A run belongs to the week in which it finished."""
    finish_times = aggregate(predictions, ["run_id"], finished_at="max(scored_at)")
    runs_with_week = with_columns(finish_times, week_start=week_start("finished_at"))
    return aggregate(
        runs_with_week, ["week_start"], run_id="max(struct(finished_at, run_id)).run_id"
    )


def build_run_log_records(predictions: DataFrame) -> DataFrame:
    """Build one scoring-run log record per run: timestamps, row count and error rate (0 if no rows are valid)."""
    is_misclassified = (
        f"int({SCORE} >= {literal(scores.DECISION_THRESHOLD)}) <> {TARGET}"
    )
    return aggregate(
        predictions,
        ["run_id"],
        started_at="min(scored_at)",
        finished_at="max(scored_at)",
        rows_processed="count(*)",
        error_rate=ratio(
            f"count_if({scores.IS_VALID_PREDICTION} AND {is_misclassified})",
            f"count_if({scores.IS_VALID_PREDICTION})",
            "0D",
        ),
        notes=f"to_json(struct(count(*) AS rows_processed, count_if({scores.IS_VALID_PREDICTION}) AS usable_rows))",
    )


def monthly_history(run_log: DataFrame) -> DataFrame:
    """Aggregate the scoring-run log by month, after deduplicating to the latest entry for each run."""
    entry_struct = "struct(started_at, rows_processed, latency_ms, error_rate, notes)"
    runs = aggregate(
        run_log, ["run_id"], entry=f"max_by({entry_struct}, log_id)"
    ).select("entry.*")
    parsed = with_columns(
        runs,
        month_start="trunc(date(started_at), 'month')",
        notes=json_object("notes", ["psi_global", "should_trigger_retrain"]),
    )
    return aggregate(
        parsed,
        ["month_start"],
        runs="count(*)",
        total_rows="sum(rows_processed)",
        max_latency_ms="bigint(max(latency_ms))",
        error_rate=ratio("sum(error_rate * rows_processed)", "sum(rows_processed)"),
        unreadable_notes="count_if(notes IS NULL)",
        mean_psi=f"avg({json_number('notes.psi_global')})",
        retrain_runs=f"count_if({json_boolean('notes.should_trigger_retrain')})",
    )


def weekly_metrics(predictions: DataFrame) -> DataFrame:
    """Compute pooled metrics per scoring week, and the PR-AUC drop from the previous calendar week."""
    valid_df = with_columns(
        filter_valid_predictions(predictions), week_start=week_start("scored_at")
    )
    run_counts = aggregate(valid_df, ["week_start"], runs="count(DISTINCT run_id)")
    # This unpartitioned window processes only one row per week.
    previous_week_window = "OVER (ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    return project(
        aggregate_metrics(valid_df, ["week_start"]).join(run_counts, "week_start"),
        *("week_start", "n", "runs", "actual_rate", "roc_auc", "pr_auc", "ks", "brier"),
        pr_auc_drop=f"max(pr_auc) {previous_week_window} - pr_auc",
    )


def pr_auc_drop(
    predictions: DataFrame, model_versions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each run's live PR-AUC with its model's test PR-AUC. A positive drop means degradation."""
    baselines = project(
        model_versions, "model_version", baseline_pr_auc="nanvl(pr_auc, NULL)"
    )
    return project(
        aggregate_metrics(predictions, ["run_id", "model_version"]).join(
            baselines, "model_version", "left"
        ),
        *("run_id", "model_version", "n", "pr_auc", "baseline_pr_auc"),
        pr_auc_drop="baseline_pr_auc - pr_auc",
        below_bar=f"pr_auc < {literal(policy.pr_auc_threshold)}",
    )


def score_drift(predictions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the PSI of each run's scores against the first run's. Labels are not required."""
    valid_df = predictions.filter(scores.HAS_VALID_SCORE)
    drift = DriftBaseline(
        _select_run_by_time(valid_df, "min"), Features(measures=(SCORE,))
    ).psi(valid_df, ["run_id"])
    score_stats = aggregate(
        valid_df, ["run_id"], score_count="count(*)", mean_proba=f"avg({SCORE})"
    )
    return project(
        score_stats.join(drift, "run_id"),
        *("run_id", "score_count", "mean_proba", "psi"),
        drifted=f"psi >= {literal(policy.psi_threshold)}",
    )
