from unittest import mock

import pytest

from churnkeel.operators import metrics
from churnkeel.operators.metrics import (
    cumulative_label_counts,
    aggregate_label_counts,
    materialize_label_counts,
)
from churnkeel.operators.segments import error_metrics
from churnkeel.plans import lineage
from churnkeel.plans.frames import aggregate, with_columns
from churnkeel.queries import segments, segments_sql
from tests.support import assert_same_rows, run_sql


def make_predictions(spark):
    """Build one partition of predictions with half the scores tied, the rest unique, and some null areas."""
    return spark.range(0, 12_000, 1, 1).selectExpr(
        "nullif(string(id % 3), '0') AS area",
        "pmod(hash(id), 2) AS churn",
        "IF(id % 2 = 0, 0.5D, id / 12000) AS proba_churn",
    )


def test_label_counts_of_large_partition_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(lineage, "ROWS_PER_TASK", 1000)
    df = make_predictions(spark)
    keys = ["area", "proba_churn"]
    counts_df = materialize_label_counts(df, keys)
    assert_same_rows(counts_df, aggregate_label_counts(df, keys))
    task_sizes_df = aggregate(
        with_columns(counts_df, task="input_file_name()"), ["task"], rows="count(*)"
    )
    assert max(row.rows for row in task_sizes_df.collect()) <= 1000


def test_sort_parallelism_scales_with_distinct_scores_without_changing_metrics(
    spark, monkeypatch
):
    df = make_predictions(spark)
    expected = error_metrics(df, ["area"]).collect()
    monkeypatch.setattr(lineage, "ROWS_PER_TASK", 400)
    assert cumulative_label_counts(df, ["area"]).rdd.getNumPartitions() > 10
    assert_same_rows(error_metrics(df, ["area"]), expected)


@pytest.mark.parametrize(
    ("score", "scans"),
    [("id / 12000", 2), ("IF(id % 5 = 0, 0.5D, id / 12000)", 3), ("id % 400 / 400", 3)],
    ids=["unique scores", "one hot score", "rounded scores"],
)
def test_only_frequent_scores_require_third_scan(spark, monkeypatch, score, scans):
    monkeypatch.setattr(lineage, "ROWS_PER_TASK", 1000)
    df = spark.range(0, 12_000, 1, 1).selectExpr(
        "id % 2 AS churn", f"{score} AS proba_churn"
    )
    keys = ["proba_churn"]
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    assert_same_rows(
        materialize_label_counts(df.mapInArrow(count_scans, df.schema), keys),
        aggregate_label_counts(df, keys),
    )
    assert scan_count.value == scans


def test_high_cardinality_scores_are_range_partitioned_without_sampling_scan(
    spark, monkeypatch
):
    monkeypatch.setattr(
        lineage, "ROWS_PER_TASK", 6000 // lineage.target_parallelism(spark)
    )
    with mock.patch.object(metrics, "running_totals") as mock_running_totals:
        cumulative_label_counts(make_predictions(spark), ["area"])
    assert mock_running_totals.call_args.kwargs["sample_from"].inputFiles() == []
    assert mock_running_totals.call_args.kwargs["most_rows"] == 8000


def test_edge_case_metrics_match_sql_with_many_partitions(spark, odd, monkeypatch):
    monkeypatch.setattr(lineage, "ROWS_PER_TASK", 40)
    expected = run_sql(segments_sql.SEGMENT_ERROR_METRICS, odd)[1]
    assert_same_rows(segments.segment_error_metrics(spark, odd), expected)


def test_error_metrics_are_empty_without_valid_labels(spark):
    assert error_metrics(
        with_columns(make_predictions(spark), churn="churn + 2"), ["area"]
    ).isEmpty()
