"""Feature drift and score drift queries."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import literal
from churnkeel.functions.values import week_start
from churnkeel.operators import distances, runs
from churnkeel.operators.psi import DriftBaseline, approx_cuts
from churnkeel.operators.sampling import sample_exact_size
from churnkeel.plans.frames import with_columns, project
from churnkeel.plans.joins import materialize_summary
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    ID,
    NUMERIC_FEATURES,
    Features,
)
from churnkeel.session import new_scratch_path
from churnkeel.settings import DEFAULT_POLICY
from churnkeel.sources.customer_files import parse_measure_values
from churnkeel.sources.tables import load, table_path
from churnkeel.streaming import customers

_IS_DRIFTED = f"psi >= {literal(DEFAULT_POLICY.psi_threshold)}"


def _load_baseline_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "baseline"), load(spark, data_dir, "daily_batches")


def psi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature PSI of all batches combined against the baseline, sorted by PSI descending."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    drift = project(
        DriftBaseline(baseline, ALL_FEATURES).psi(batches),
        "feature",
        "psi",
        drifted=_IS_DRIFTED,
    )
    return drift.orderBy(["psi", "feature"], ascending=[False, True])


def psi_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature PSI of each daily batch against the baseline."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    drift = DriftBaseline(baseline, ALL_FEATURES).psi(batches, ["batch_date"])
    return project(
        drift, "batch_date", "feature", "current_values", "psi", drifted=_IS_DRIFTED
    )


def psi_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature PSI for each area against that area's baseline."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    drift = DriftBaseline(baseline, ALL_FEATURES.without("area"), per=["area"]).psi(
        batches
    )
    return drift.select("area", "feature", "baseline_values", "current_values", "psi")


def psi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week PSI per feature, plus the weekly mean across features."""
    batches = with_columns(
        load(spark, data_dir, "daily_batches"), week_start=week_start("batch_date")
    )
    drift = DriftBaseline(
        with_columns(batches, week_start="week_start + 7"),
        ALL_FEATURES,
        per=["week_start"],
    ).psi(batches)
    return project(
        drift,
        "week_start",
        "feature",
        "psi",
        psi_global="avg(psi) OVER (PARTITION BY week_start)",
    )


def psi_numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's histogram bins with baseline and current counts and PSI contributions."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    bins = DriftBaseline(baseline, Features(NUMERIC_FEATURES)).aligned(batches)
    numbered_bins = with_columns(
        bins.filter("baseline_values > 0 AND current_values > 0"), bin_no="int(bin) + 1"
    )
    stat_columns = [
        "lower_edge",
        "upper_edge",
        "baseline_count",
        "current_count",
        "psi_term",
    ]
    return numbered_bins.select("feature", "bin_no", *stat_columns)


def category_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each baseline or current category with its status (new, gone or both) and PSI contribution."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    categories = with_columns(
        DriftBaseline(baseline, Features(codes=CATEGORICAL_FEATURES)).aligned(batches),
        category="bin",
        status="CASE WHEN baseline_count = 0 THEN 'new' WHEN current_count = 0 THEN 'gone' ELSE 'both' END",
    )
    return categories.select(
        "feature", "category", "baseline_count", "current_count", "status", "psi_term"
    )


def csv_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per numeric feature for each delivered file, directly from its raw CSV lines."""
    drift_baseline = DriftBaseline(
        load(spark, data_dir, "baseline"), Features(NUMERIC_FEATURES)
    )
    binned = drift_baseline.bin_measures(
        parse_measure_values(load(spark, data_dir, "export_lines"), NUMERIC_FEATURES)
    )
    drift = drift_baseline.psi_of_histogram(
        drift_baseline.count_bins([binned], ["file_name"]), ["file_name"]
    )
    return drift.select("file_name", "feature", "current_values", "psi")


def approx_psi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per numeric feature using approximate baseline deciles; PSI is exact for the reported deciles."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    cuts = materialize_summary(approx_cuts(baseline, NUMERIC_FEATURES))
    drift = (
        DriftBaseline(baseline, Features(NUMERIC_FEATURES), cuts=cuts)
        .psi(batches)
        .filter("current_values > 0")
    )
    deciles = project(cuts, "feature", deciles="quantiles")
    return drift.join(deciles, "feature").select(
        "feature", "baseline_values", "current_values", "deciles", "psi"
    )


def score_psi_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each run's scores against the first run."""
    return runs.score_drift(load(spark, data_dir, "predictions"))


def stream_psi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global PSI and alerts over seven-day sliding windows of arrival time with a streaming query."""
    batches_path = table_path(data_dir, "daily_batches")
    baseline_path = table_path(data_dir, "baseline")
    return customers.monitor_drift(
        spark, batches_path, baseline_path, new_scratch_path(spark, "live-drift")
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a distribution distance and drift flag for each feature, without sampling."""
    report = distances.drift_report(
        *_load_baseline_and_batches(spark, data_dir), ALL_FEATURES
    )
    return report.select(
        "feature",
        "baseline_missing",
        "current_missing",
        "ks",
        "distance",
        "drifted",
        "drifted_share",
    )


def sampled_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's KS statistic, using fixed-size baseline and batch samples for speed."""
    baseline, batches = _load_baseline_and_batches(spark, data_dir)
    samples = run_concurrently(
        spark,
        lambda: sample_exact_size(baseline, DEFAULT_POLICY.report_rows, ID),
        lambda: sample_exact_size(batches, DEFAULT_POLICY.report_rows, "row_id"),
    )
    report = distances.drift_report(*samples, Features(NUMERIC_FEATURES))
    return report.select(
        "feature",
        "baseline_rows",
        "current_rows",
        "baseline_values",
        "current_values",
        "ks",
    )
