"""Tests for daily and weekly job outputs, crash recovery and idempotency."""

import datetime
import json
import math
from pathlib import Path

import pandas as pd
import pytest

from churnkeel.jobs import monitoring, quality
from churnkeel.jobs.ingest import customer_table
from churnkeel.jobs.logs import RunLog, SegmentMetricsLog
from churnkeel.operators.metrics import METRICS
from churnkeel.settings import Policy
from churnkeel.sources.store import VersionStore, PartitionedTable
from churnkeel.sources.tables import table_path
from tests import awkward
from tests.support import assert_same_rows, stop_before_commit, write_files


@pytest.fixture
def paths(odd):
    return lambda *names: [table_path(odd, name) for name in names]


def read_csv_folder(folder: str) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(Path(folder).glob("*.csv"))
    )


def fail(*_):
    raise OSError("made-up failure")


def test_quality_job_publishes_one_complete_report_after_retry(
    spark, paths, output, monkeypatch, caplog
):
    monkeypatch.setattr(quality, "fit_from_counts", fail)
    args = (spark, *paths("subscribers"), f"{output}/baseline", output, "day-1")
    with stop_before_commit("day-1"):
        quality.check_quality(*args)
    result = (
        quality.check_quality(*args)
        .where("role IN ('numerical', 'categorical')")
        .toPandas()
    )
    assert "trial fit of the preprocessing on the baseline failed" in caplog.text

    (report_dir,) = VersionStore(spark, f"{output}/reports/quality/day-1").committed()
    psi = read_csv_folder(f"{report_dir}/psi")
    assert psi.psi.is_monotonic_decreasing
    assert (
        set(psi.feature)
        == set(result.feature)
        == set(read_csv_folder(f"{report_dir}/quality").feature) - {"churn"}
    )
    assert read_csv_folder(f"{report_dir}/categories").groupby(
        "feature"
    ).share.sum().to_numpy() == pytest.approx(1)
    drift = read_csv_folder(f"{report_dir}/drift")
    assert set(drift.feature) == set(psi.feature)
    assert drift.drifted_share.to_numpy() == pytest.approx(drift.drifted.mean())
    run_log = RunLog(spark, output).read().toPandas().set_index("name")
    assert list(run_log.text[["baseline_rows", "current_rows"]]) == ["40", "201"]
    assert len(run_log) == len(result) + 2


def test_quality_job_accepts_arbitrary_schema(spark, output):
    common_exprs = ["id % 2 AS left", "string(id) AS churn"]
    baseline_df = spark.range(100).selectExpr(
        *common_exprs, "double(id) AS value", "IF(id < 50, 'a', 'b') AS `a.b`"
    )
    shifted_expr = "IF(id < 100, id + 10D, double('inf')) AS value"
    current_df = spark.range(104).selectExpr(
        *common_exprs, shifted_expr, "IF(id < 26, 'a', 'b') AS `a.b`"
    )
    result_df = quality.compare_tables(
        current_df, baseline_df, output, policy=Policy(label_column="left")
    )
    stats = {row.feature: row for row in result_df.collect()}
    roles = [stats[name].role for name in current_df.columns]
    assert roles == ["target", "high_cardinality", "numerical", "categorical"]
    assert (
        stats["churn"].n_unique,
        stats["churn"].psi,
        stats["value"].missing_count,
    ) == (104, None, 4)
    assert stats["value"].distance == pytest.approx(10 / math.sqrt((100**2 - 1) / 12))
    assert stats["a.b"].psi == pytest.approx(math.log(3) / 4)


def test_quality_job_validates_inputs(spark, paths, output):
    with pytest.raises(FileNotFoundError):
        quality.check_quality(
            spark, f"{output}/absent.parquet", *paths("baseline"), output
        )
    with pytest.raises(ValueError, match="lacks the columns churn"):
        quality.check_quality(spark, *paths("export_lines", "baseline"), output)
    with pytest.raises(ValueError, match="run id"):
        quality.check_quality(spark, *paths("subscribers", "baseline"), output, "../up")


def test_weekly_monitoring_is_idempotent(spark, paths, output):
    monitoring.monitor_weeks(spark, *paths("predictions"), output)
    report_df = monitoring.monitor_weeks(spark, *paths("predictions"), output)
    evaluated_df = report_df.where("status = 'ok'").select("run_id", "n")
    stored_df = PartitionedTable(
        spark, f"{output}/reports/weekly", "json", "week_start", "week"
    ).read()
    assert_same_rows(stored_df.select(report_df.columns), report_df)
    assert_same_rows(
        PartitionedTable(spark, f"{output}/reports/charts/gains")
        .read()
        .groupBy("run_id")
        .count(),
        evaluated_df,
    )
    for chart in ("roc", "precision_recall", "calibration"):
        assert (
            len(PartitionedTable(spark, f"{output}/reports/charts/{chart}").folders())
            == evaluated_df.count()
        )
    run_log = RunLog(spark, output).read().toPandas()
    assert (
        set(run_log.name) == set(METRICS)
        and not run_log.duplicated(["run_id", "name"]).any()
    )


def test_monitoring_skips_missing_predictions(spark, output):
    assert monitoring.monitor_weeks(spark, f"{output}/absent", output).isEmpty()
    assert monitoring.report_segments(spark, f"{output}/absent", output).isEmpty()


def test_monitoring_reads_scored_files_and_falls_back_to_deciles(
    spark, tmp_path, output
):
    scored_dir = write_files(tmp_path / "scored", awkward.PREDICTION_FILES)
    report_df = monitoring.report_segments(
        spark, scored_dir, output, column="no_such_column"
    )
    assert "segment_no" in report_df.columns
    assert_same_rows(
        report_df.groupBy("run_id").sum("row_count"), [("comma.csv", 2), ("tab.csv", 2)]
    )


def test_monitoring_tables_log_each_run_once(spark, paths, output):
    predictions_path, history_path = paths("predictions", "scoring_runs")
    first_df = monitoring.log_scoring_runs(
        spark, predictions_path, output, history_path
    )
    rerun_df = monitoring.log_scoring_runs(
        spark, predictions_path, output, history_path
    )
    assert_same_rows(
        rerun_df.where("NOT is_new").drop("is_new"), first_df.drop("is_new")
    )
    assert first_df.where("is_new").dropna().count() == 7

    metrics_df = monitoring.log_segment_metrics(spark, predictions_path, output)
    rejected_df = SegmentMetricsLog(spark, output).rejected.read()
    assert_same_rows(
        monitoring.log_segment_metrics(spark, predictions_path, output), metrics_df
    )
    assert (
        0
        < rejected_df.count()
        == SegmentMetricsLog(spark, output).rejected.read().count()
    )
