"""Check that approximate queries stay within their error bounds and that their other outputs are exact."""

import numpy as np
import pandas as pd
import pytest

from churnkeel.operators import metrics
from churnkeel.queries import drift, evaluation, evaluation_sql, quality, segments
from churnkeel.schema import NUMERIC_FEATURES
from tests import brute_force
from tests.support import read_pandas, run_sql


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd) -> str:
    """Return the large or edge-case data directory. Sketches only become approximate on large inputs."""
    return f"{data_root}/sf0.1" if request.param == "large" else odd


def test_quantile_estimates(spark, data_dir):
    batches = read_pandas(data_dir, "daily_batches")
    estimates = quality.approx_quantile_profile(spark, data_dir).collect()
    assert len(estimates) == 5 * batches[list(NUMERIC_FEATURES)].notna().any().sum()
    for row in estimates:
        values = batches[row.feature].dropna()
        assert row.value_count == len(values)
        assert brute_force.is_approx_quantile(
            row.estimate, values, row.quantile_pct / 100
        )


def test_distinct_count_estimates(spark, data_dir):
    batches = read_pandas(data_dir, "daily_batches")
    weeks = (
        pd.to_datetime(batches.batch_date)
        .dt.to_period("W")
        .dt.start_time.dt.strftime("%Y-%m-%d")
    )
    estimates = quality.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == 50 * (weeks.nunique() + 1)
    for row in estimates:
        values = batches[row.column_name][
            (weeks == row.period) | (row.period == "all")
        ].dropna()
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(
            values.nunique(), rel=0.05, abs=2 if len(values) else 0
        )


def test_psi_is_exact_for_estimated_deciles(spark, data_dir):
    baseline = read_pandas(data_dir, "baseline")
    batches = read_pandas(data_dir, "daily_batches")
    rows = drift.approx_psi_table(spark, data_dir).collect()
    assert {row.feature for row in rows} == {
        col
        for col in NUMERIC_FEATURES
        if baseline[col].count() and batches[col].count()
    }
    for row in rows:
        reference, current = (
            baseline[row.feature].dropna(),
            batches[row.feature].dropna(),
        )
        assert (row.baseline_values, row.current_values, len(row.deciles)) == (
            len(reference),
            len(current),
            9,
        )
        assert all(
            brute_force.is_approx_quantile(edge, reference, i / 10)
            for i, edge in enumerate(row.deciles, start=1)
        )
        edges = [
            -np.inf,
            *sorted(set(row.deciles) - {reference.min(), reference.max()}),
            np.inf,
        ]
        ref_freq, cur_freq = (
            pd.Series(np.histogram(values, edges)[0] / len(values)).replace(0, 1e-6)
            for values in (reference, current)
        )
        assert row.psi == pytest.approx(
            ((cur_freq - ref_freq) * np.log(cur_freq / ref_freq)).sum(), rel=1e-9
        )


def test_score_decile_metrics_are_exact_for_estimated_edges(spark, data_dir):
    rows = read_pandas(data_dir, "predictions").query(
        "churn in (0, 1) and 0 <= proba_churn <= 1"
    )
    report = (
        segments.approx_score_deciles(spark, data_dir)
        .toPandas()
        .set_index("decile")
        .sort_index()
    )
    assert list(report.index) == list(range(1, 11))
    assert report.upper_edge[10] == rows.proba_churn.max()
    assert all(
        brute_force.is_approx_quantile(edge, rows.proba_churn, i / 10)
        for i, edge in report.upper_edge.items()
    )
    deciles = rows.groupby(np.searchsorted(report.upper_edge, rows.proba_churn) + 1)
    assert list(report.row_count) == list(
        deciles.size().reindex(report.index, fill_value=0)
    )
    np.testing.assert_allclose(
        report.avg_proba, deciles.proba_churn.mean().reindex(report.index)
    )
    np.testing.assert_allclose(
        report.lift, deciles.churn.mean().reindex(report.index) / rows.churn.mean()
    )


def test_ranking_metric_estimates(spark, data_dir):
    columns, rows = run_sql(evaluation_sql.METRICS_BY_RUN, data_dir)
    exact = pd.DataFrame(rows, columns=columns).set_index("run_id").sort_index()
    estimates = (
        evaluation.approx_auc_by_run(spark, data_dir)
        .toPandas()
        .set_index("run_id")
        .sort_index()
    )
    assert estimates.n.equals(exact.n)
    assert estimates.churners.equals(exact.tp + exact.fn)
    for name in ("roc_auc", "pr_auc", "ks"):
        np.testing.assert_allclose(estimates[name], exact[name], atol=0.005, rtol=0)


def test_ranking_metric_estimates_handle_scores_concentrated_in_one_bin(spark):
    df = spark.range(2000).selectExpr(
        "id % 2 AS run_id",
        "int(id > 1000) AS churn",
        "IF(id % 2 = 0, 0.5D + id / 1e12D, id / 2000) AS proba_churn",
    )
    for row in metrics.approx_ranking_metrics(df, ["run_id"]).collect():
        assert (row.n, row.roc_auc, row.pr_auc, row.ks) == (1000, 1.0, 1.0, 1.0)


def test_sampled_drift_report_is_within_sampling_error(spark, data_dir):
    datasets = read_pandas(data_dir, "baseline"), read_pandas(data_dir, "daily_batches")
    report = drift.sampled_drift_report(spark, data_dir).collect()
    assert len(report) == len(NUMERIC_FEATURES)
    for row in report:
        assert [row.baseline_rows, row.current_rows] == [
            min(len(pdf), 10_000) for pdf in datasets
        ]
        sample_sizes = row.baseline_values, row.current_values
        if 0 in sample_sizes:
            assert row.ks is None
            continue
        tolerance = sum(
            2.5 / size**0.5
            for size, pdf in zip(sample_sizes, datasets)
            if len(pdf) > 10_000
        )
        exact_ks = brute_force.ks_distance(
            *(pdf[row.feature].dropna() for pdf in datasets)
        )
        assert row.ks == pytest.approx(exact_ks, abs=tolerance + 1e-12)
