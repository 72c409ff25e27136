"""Streaming jobs for predictions: daily performance, weekly segments and each customer's latest score.

Late rows are never dropped, and results do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions import scores
from churnkeel.functions.values import week_start
from churnkeel.operators import segments
from churnkeel.operators.metrics import CONFUSION_COLUMNS, filter_valid_predictions
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.schema import ID, PREDICTIONS, SCORE, TARGET, Schema
from churnkeel.sources.store import SnapshotTable, UpsertTable
from churnkeel.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

_SEGMENTS_SCHEMA: Schema = {
    "week_start": "date",
    "area": "string",
    "row_count": "bigint",
    "avg_proba": "double",
    "actual_rate": "double",
    "lift": "double",
}


def track_performance(
    spark: SparkSession, predictions: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track confusion matrix counts and loss metrics per scoring date."""
    metric_inputs_df = project(
        read_stream(spark, predictions, PREDICTIONS, pace),
        score_date="date(scored_at)",
        n=f"IF({scores.IS_VALID_PREDICTION}, 1L, 0L)",
        churners=f"IF({scores.IS_VALID_PREDICTION}, {TARGET}, 0L)",
        **{SCORE: f"IF({scores.IS_VALID_PREDICTION}, {SCORE}, NULL)"},
    )
    daily_metrics_df = aggregate(
        metric_inputs_df,
        ["score_date"],
        row_count="count(*)",
        n="sum(n)",
        **scores.confusion_count_exprs(),
        **scores.LOSS_METRICS,
    )
    report_df = with_columns(daily_metrics_df, error_rate=scores.ERROR_RATE).select(
        "score_date",
        "row_count",
        "n",
        *CONFUSION_COLUMNS,
        "error_rate",
        *scores.LOSS_METRICS,
    )
    table = SnapshotTable(spark, f"{output}/live/performance", dict(report_df.dtypes))
    run_stream(report_df, table, table.replace, "complete", pace)
    return table.read()


def track_segments(
    spark: SparkSession, predictions: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track weekly segment metrics per area, deduplicating redelivered rows."""
    valid_df = filter_valid_predictions(
        read_stream(spark, predictions, PREDICTIONS, pace)
    )
    # Deduplicate on a 128-bit hash so the state store does not hold full rows.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in PREDICTIONS)
    deduplicated_df = with_columns(
        valid_df, low=f"xxhash64(0, {hash_args})", high=f"xxhash64(1, {hash_args})"
    ).dropDuplicates(["low", "high"])
    weekly_metrics_df = aggregate(
        with_columns(deduplicated_df, week_start=week_start("scored_at")),
        ["week_start", "area"],
        **segments.SEGMENT_AGGREGATES,
    )
    table = SnapshotTable(spark, f"{output}/live/segments", _SEGMENTS_SCHEMA)

    def write_report(batch_df: DataFrame, label: str) -> None:
        table.replace(
            segments.with_lift(batch_df, ["week_start"]).filter("area IS NOT NULL"),
            label,
        )

    run_stream(weekly_metrics_df, table, write_report, "complete", pace)
    return table.read()


def track_latest_scores(
    spark: SparkSession, predictions: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track each customer's latest score, prediction count and maximum score."""
    scored_df = read_stream(spark, predictions, PREDICTIONS, pace).filter(
        scores.HAS_VALID_SCORE
    )
    updates_df = project(
        scored_df, ID, "scored_at", "run_id", SCORE, times_scored="1L", max_proba=SCORE
    )

    def merge_updates(df: DataFrame) -> DataFrame:
        latest_expr = f"max(struct(scored_at, run_id, {SCORE}))"
        merged_df = aggregate(
            df,
            [ID],
            newest=latest_expr,
            times_scored="sum(times_scored)",
            max_proba="max(max_proba)",
        )
        return merged_df.select(ID, "newest.*", "times_scored", "max_proba")

    table = UpsertTable(
        spark, f"{output}/live/latest_scores", dict(updates_df.dtypes), merge_updates
    )
    run_stream(updates_df, table, table.upsert, "append", pace)
    return table.read()
