"""Test that the quality job computes value counts once and its reports match running the operators on raw rows."""

import pytest

from churnkeel.jobs.quality import compare_tables
from churnkeel.operators.distances import PairedCounts, drift_report
from churnkeel.operators.frequencies import coverage, value_counts
from churnkeel.plans.frames import with_columns
from tests.support import assert_same_rows


@pytest.fixture
def sides(spark):
    """Synthetic baseline and current tables with missing values, duplicates, and added, dropped or retyped columns."""

    def make_table(start: int, end: int, *extra_exprs: str):
        df = spark.range(start, end, 1, 1).selectExpr(
            "nullif(id % 90, 7) AS customer_id",
            "nullif(id % 3, 2) AS churn",
            "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN -0D ELSE id / 7 - 5 END AS amount",
            "array(1E-5D, 1E8D, -0D, 0D, NULL)[id % 5] AS rate",
            "9007199254740992 + id % 2 AS plan",
            "array('', ' ', 'a', NULL, string(id DIV 100))[id % 5] AS area",
            "nullif(string(id), '50') AS note",
            *extra_exprs,
        )
        return df.union(df.filter("churn = 1"))

    baseline_df = make_table(
        0, 120, "id % 3 AS lines", "double(id) AS days", "id AS dropped"
    )
    current_df = make_table(
        40,
        230,
        "double(id % 4) AS lines",
        "IF(id = 60, 'NaN', string(id)) AS days",
        "id % 2 AS added",
    )
    return baseline_df, current_df


def test_quality_job_scans_tables_once_when_column_types_match(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tables = [
        spark.range(0, size, 1, 2).selectExpr("id % 2 AS churn", "id", "id % 3 AS code")
        for size in (150, 100)
    ]
    compare_tables(*(df.mapInArrow(count_rows, df.schema) for df in tables), output)
    assert rows_read.value == 250


@pytest.mark.parametrize(
    "kept", [("false", "true"), ("true", "false")], ids=["baseline", "current"]
)
def test_paired_counts_match_value_counts_when_one_table_is_empty(sides, kept):
    baseline_df, current_df = (
        df.filter(condition) for df, condition in zip(sides, kept)
    )
    paired_counts = PairedCounts(baseline_df, current_df, baseline_df.columns)
    for df, get_counts in (
        (baseline_df, paired_counts.of_baseline),
        (current_df, paired_counts.of_current),
    ):
        expected_df = value_counts(df, df.columns)
        assert_same_rows(
            get_counts(df.columns).select(expected_df.columns), expected_df
        )


def test_compares_tables_when_all_column_types_differ(spark, output):
    baseline_df, current_df = (
        spark.range(10).selectExpr(f"{dtype}(id % 2) AS churn")
        for dtype in ("int", "double")
    )
    assert_same_rows(
        compare_tables(current_df, baseline_df, output),
        [("churn", "target", None, 0, 0.0, 2, None, None)],
    )
