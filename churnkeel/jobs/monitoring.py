"""Jobs that monitor the deployed model by evaluating its predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import literal
from churnkeel.jobs.ingest import write_rejected_lines
from churnkeel.jobs.logs import (
    RunLog,
    ScoringRunLog,
    SegmentMetricsLog,
    unpivot_metrics,
)
from churnkeel.jobs.outputs import publish_charts, publish_summaries
from churnkeel.operators import runs, segments
from churnkeel.operators.deliveries import last_delivery_of_each_week
from churnkeel.operators.metrics import (
    METRICS,
    QUALITY_METRICS,
    evaluate,
    filter_valid_predictions,
)
from churnkeel.plans.frames import with_columns, create_local_df, project, union
from churnkeel.plans.joins import Lookup, materialize_summary
from churnkeel.plans.lineage import materialize
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import FILE_DELIVERIES, ID, LINES, SCORE, SCORING_RUNS, TARGET
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources import files, prediction_files
from churnkeel.sources.lines import extract_headers, read_lines
from churnkeel.sources.predictions import read_predictions
from churnkeel.sources.tables import read_table


def monitor_weeks(
    spark: SparkSession, predictions: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate the latest scoring run of each week on all metrics.

    Runs without labels or scores are marked 'skipped'. Overwrites each week's report under
    ``<output>/reports/weekly`` and each evaluated run's chart data under ``<output>/reports/charts``.
    """
    predictions_df = read_predictions(
        spark, predictions, policy, runs.last_run_of_each_week
    )
    latest_runs = Lookup.of(runs.last_run_of_each_week(predictions_df))
    valid_df = materialize(
        project(
            latest_runs.attach(
                filter_valid_predictions(predictions_df), ["run_id"], "left_semi"
            ),
            "run_id",
            ID,
            TARGET,
            SCORE,
        )
    )

    def write_metrics() -> DataFrame:
        joined_df = latest_runs.frame.join(
            evaluate(valid_df, ["run_id"], policy.decision_threshold), "run_id", "left"
        )
        report_df = materialize_summary(
            with_columns(
                joined_df, status="IF(n IS NULL, 'skipped', 'ok')", n="coalesce(n, 0)"
            )
        )
        run_concurrently(
            spark,
            lambda: publish_summaries(
                report_df, f"{output}/reports/weekly", "week_start", "week"
            ),
            lambda: RunLog(spark, output).record_metrics(
                "weekly_monitoring", report_df, METRICS
            ),
        )
        return report_df

    report_df, _ = run_concurrently(
        spark,
        write_metrics,
        lambda: publish_charts(valid_df, f"{output}/reports/charts"),
    )
    return report_df.select("week_start", "run_id", "status", "n", *QUALITY_METRICS)


def monitor_deliveries(
    spark: SparkSession,
    deliveries: str,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Evaluate the latest prediction file per sender and week, reading the files from ``source``.

    Files without labels or scores are marked 'skipped', with no fallback to an earlier file. Overwrites the
    previous metrics, chart data, segments and rejected lines under ``<output>/reports/deliveries``.
    """
    return evaluate_deliveries(
        spark, deliveries, source, output, [policy.decision_threshold], policy
    )


def evaluate_deliveries(
    spark: SparkSession,
    deliveries: str,
    source: str,
    output: str,
    thresholds: Sequence[float],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Evaluate deliveries as in :func:`monitor_deliveries`, with one row per delivery and decision ``threshold``."""
    root = f"{output}/reports/deliveries"
    lines_df = (
        read_lines(spark, source, may_be_empty=True)
        if files.exists(spark, source)
        else create_local_df(spark, [], LINES)
    )
    received_df = read_table(spark, deliveries, FILE_DELIVERIES).join(
        extract_headers(lines_df), "file_name", "left_semi"
    )
    latest_deliveries = Lookup.of(last_delivery_of_each_week(received_df))
    parsed_df = materialize(
        prediction_files.parse_lines(
            latest_deliveries.attach(lines_df, ["file_name"], "left_semi"), policy
        )
    )
    valid_df = project(
        filter_valid_predictions(parsed_df.filter("status = 'accepted'")),
        ID,
        TARGET,
        SCORE,
        run_id="file_name",
    )

    def evaluate_at_threshold(threshold: float) -> DataFrame:
        metrics_df = evaluate(valid_df, ["run_id"], threshold).withColumnRenamed(
            "run_id", "file_name"
        )
        return with_columns(
            latest_deliveries.frame.join(metrics_df, "file_name", "left"),
            threshold=literal(threshold),
        )

    def write_metrics() -> DataFrame:
        combined_df = union(
            run_concurrently(
                spark,
                *(
                    partial(evaluate_at_threshold, threshold)
                    for threshold in thresholds
                ),
            )
        )
        report_df = materialize_summary(
            with_columns(
                combined_df, status="IF(n IS NULL, 'skipped', 'ok')", n="coalesce(n, 0)"
            )
        )
        weekly_df = with_columns(
            report_df, sender_week="concat(week_start, '-', sender)"
        )
        publish_summaries(weekly_df, f"{root}/metrics", "sender_week", "week")
        log_df = with_columns(
            report_df, run_id="concat('delivery-', delivery_id, '-at-', threshold)"
        )
        RunLog(spark, output).record_metrics(
            "delivery_monitoring", log_df, ["threshold", *METRICS]
        )
        return report_df

    report_df, *_ = run_concurrently(
        spark,
        write_metrics,
        lambda: publish_charts(valid_df, f"{root}/charts"),
        lambda: publish_summaries(
            segments.report_by_score_quantile(valid_df, ["run_id"]), f"{root}/segments"
        ),
        lambda: write_rejected_lines(parsed_df, f"{root}/rejected_lines"),
    )
    return report_df


def report_segments(
    spark: SparkSession,
    predictions: str,
    output: str,
    column: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each run's metrics by ``column`` (default: score decile) as JSON under ``<output>/reports/segments``.

    Runs without labels or scores are skipped. A run's existing summary is overwritten.
    """
    report_df = materialize_summary(
        segments.segment_report(
            filter_valid_predictions(read_predictions(spark, predictions, policy)),
            column,
            ["run_id"],
        )
    )
    publish_summaries(report_df, f"{output}/reports/segments")
    return report_df


def log_run_metrics(
    spark: SparkSession, predictions: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute all metrics for every run and append them to the run log, skipping runs already logged."""
    report_df = materialize_summary(
        evaluate(
            read_predictions(spark, predictions, policy),
            ["run_id"],
            policy.decision_threshold,
        )
    )
    RunLog(spark, output).record_metrics("evaluation", report_df, ["n", *METRICS])
    return report_df


def log_segment_metrics(
    spark: SparkSession,
    predictions: str,
    output: str,
    column: str = "area",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append each run's row count, mean score, churn rate and lift by ``column`` to the segment metrics table."""
    log = SegmentMetricsLog(spark, output)
    predictions_df = read_predictions(
        spark, predictions, policy, partial(log.unseen, key=["run_id"])
    )
    report_df = segments.report_by_column(
        filter_valid_predictions(predictions_df), column, ["run_id"]
    )
    metric_cols = dict(
        zip(
            ("count", *segments.SEGMENT_METRIC_COLUMNS[1:]),
            segments.SEGMENT_METRIC_COLUMNS,
        )
    )
    log.record(
        unpivot_metrics(
            report_df.withColumnRenamed(column, "segment"),
            ["run_id", "segment"],
            metric_cols,
        )
    )
    return log.read()


def log_scoring_runs(
    spark: SparkSession,
    predictions: str,
    output: str,
    earlier_log: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Record every run with predictions in the scoring run log, importing ``earlier_log`` first if given.

    Returns the full log; ``is_new`` flags the runs recorded by this call.
    """
    log = ScoringRunLog(spark, output)
    log.create()
    if earlier_log:
        log.import_once(read_table(spark, earlier_log, SCORING_RUNS))
    existing_df = project(log.read(), "log_id", is_new="false")
    log.record(
        runs.build_run_log_records(
            read_predictions(
                spark, predictions, policy, partial(log.unseen, key=["run_id"])
            )
        )
    )
    return with_columns(
        log.read().join(existing_df, "log_id", "left"), is_new="is_new IS NULL"
    )
