"""Test operators against hand-computed values, covering ties, boundary values and empty bins."""

import math

import pytest

from churnkeel.operators import metrics, runs, segments
from churnkeel.operators.distances import drift_report
from churnkeel.operators.profile import Profile
from churnkeel.plans.frames import create_local_df
from churnkeel.schema import Features
from tests.support import assert_same_rows


def frame(spark, rows, **schema):
    return create_local_df(spark, (dict(zip(schema, row)) for row in rows), schema)


@pytest.fixture(scope="module")
def scored(spark):
    """Return five valid rows (three of them churners) and two rows missing a label or a score."""
    rows = [
        (1, "a", 1, 1.0),
        (3, "a", 1, 0.5),
        (2, "b", 0, 0.5),
        (4, "b", 1, 0.3),
        (5, None, 0, 0.0),
    ]
    rows += [(6, "a", None, 0.9), (7, "a", 1, math.nan)]
    return frame(
        spark,
        rows,
        customer_id="bigint",
        area="string",
        churn="bigint",
        proba_churn="double",
    )


@pytest.mark.parametrize(
    "threshold, counts", [(0.5, (2, 1, 1, 1)), (0.3, (3, 1, 1, 0)), (0.7, (1, 0, 2, 2))]
)
def test_threshold_is_inclusive_and_does_not_affect_auc(scored, threshold, counts):
    metrics_df = metrics.evaluate(scored, threshold=threshold).select(
        *metrics.CONFUSION_COLUMNS, "roc_auc", "pr_auc", "ks", "brier"
    )
    assert_same_rows(metrics_df, [(*counts, 4.5 / 6, 29 / 36, 0.5, 0.99 / 5)])


def test_pr_auc_drop(spark, scored):
    versions = frame(spark, [(1, 0.9)], model_version="bigint", pr_auc="double")
    result = runs.pr_auc_drop(
        scored.selectExpr("*", "'r' AS run_id", "1L AS model_version"), versions
    )
    assert_same_rows(result, [("r", 1, 5, 29 / 36, 0.9, 0.9 - 29 / 36, False)])


def test_segment_reports(scored):
    # Segment row counts include every row, and four of the six labelled rows are churners.
    expected_by_area = [("a", 4, 0.8, 1.0, 1.5), ("b", 2, 0.4, 0.5, 0.75)]
    assert_same_rows(
        segments.report_by_column(scored, "area").select(
            "area", *segments.SEGMENT_METRIC_COLUMNS
        ),
        expected_by_area,
    )
    # The score octiles are 0, .15, .3, .4, .5, .5, .5, .75 and 1; deduplicating these edges leaves six segments.
    sizes = segments.report_by_score_quantile(scored, segments=8).select(
        "segment_no", "row_count", "avg_proba"
    )
    assert_same_rows(
        sizes,
        [
            (1, 1, 0.0),
            (2, 1, 0.3),
            (3, 0, None),
            (4, 2, 0.5),
            (5, 0, None),
            (6, 1, 1.0),
        ],
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = frame(
        spark, zip([-1.5, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.5, None]), x="double"
    )
    assert_same_rows(
        Profile(df, Features(("x",))).statistics().select("q1", "q3", "outliers_count"),
        [(2.0, 4.0, 2)],
    )


def test_drift_distances(spark):
    baseline = frame(
        spark,
        [(0.0, "a"), (0.0, "a"), (4.0, "b"), (4.0, "b")],
        x="double",
        code="string",
    )
    current = frame(
        spark, [(4.0, "b"), (6.0, "c"), (None, None)], x="double", code="string"
    )
    report = drift_report(baseline, current, Features(("x",), ("code",))).select(
        "feature", "ks", "distance"
    )
    assert_same_rows(
        report,
        [
            ("x", 0.5, (4 * 0.5 + 2 * 0.5) / 2),
            ("code", None, math.sqrt(math.log(2) / 2)),
        ],
    )
