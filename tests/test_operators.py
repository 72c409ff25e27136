"""Operator tests using hand-computed examples and invariants that hold for any input."""

import math

import numpy as np
import pytest

from churnkeel.operators import metrics, moments
from churnkeel.operators.distances import drift_report
from churnkeel.operators.profile import Profile
from churnkeel.plans.frames import with_columns
from churnkeel.schema import Features
from churnkeel.sources.tables import load


def test_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(1, 0, 0.1), (2, 0, 0.4), (3, 1, 0.35), (4, 1, 0.8)],
        "customer_id long, churn long, proba_churn double",
    )
    result = metrics.evaluate(df).first()
    assert (result.tp, result.fp, result.tn, result.fn, result.lift_top_10) == (
        1,
        0,
        2,
        1,
        0.0,
    )
    assert (result.roc_auc, result.pr_auc, result.ks) == pytest.approx(
        (3 / 4, 5 / 6, 1 / 2)
    )
    assert result.log_loss == pytest.approx(-math.log(0.9 * 0.6 * 0.35 * 0.8) / 4)
    assert metrics.evaluate(df.filter("churn = 7")).isEmpty()


def test_stddev_is_numerically_stable_for_large_values_with_low_variance(spark):
    df = spark.range(900).selectExpr(
        "id DIV 300 AS day", "1e9D + (id * id % 17) / 8 + id DIV 300 AS x"
    )
    values = np.array([row.x for row in df.collect()]) - 1e9
    assert Profile(df, Features(("x",))).statistics().first()["std"] == pytest.approx(
        values.std(ddof=1), rel=1e-9
    )
    cumulative_df = with_columns(
        moments.cumulative_moments(moments.compute_moments(df, ["x"], ["day"]), "day"),
        std=moments.SAMPLE_STD,
    )
    expected = [values[:size].std(ddof=1) for size in (300, 600, 900)]
    assert [
        row["std"] for row in cumulative_df.orderBy("day").collect()
    ] == pytest.approx(expected, rel=1e-6)
