import math

import pandas as pd
import pytest

from churnkeel.operators import sampling
from churnkeel.queries import deliveries
from churnkeel.settings import Policy
from churnkeel.sources.tables import load, nan_to_null
from tests.support import assert_same_rows, read_pandas


def ids(df) -> set[int]:
    return {row.id for row in df.collect()}


def assert_representative(sample: pd.DataFrame, population: pd.DataFrame) -> None:
    tolerance = 2.5 / math.sqrt(len(sample))
    for column in ("churn", "area"):
        proportions = [
            pdf[column].value_counts() / len(pdf) for pdf in (sample, population)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() <= tolerance
    for cutoff in population.customer_id.quantile([0.1, 0.3, 0.5, 0.7, 0.9]):
        assert (
            abs(
                (sample.customer_id < cutoff).mean()
                - (population.customer_id < cutoff).mean()
            )
            <= tolerance
        )


@pytest.mark.parametrize(
    ("rows", "size"),
    [(0, 5), (1, 0), (7, 7), (7, 100), (100_000, 1), (100_000, 33_333)],
)
def test_sample_has_exact_size(spark, rows, size):
    assert sampling.sample_exact_size(spark.range(rows), size, "id").count() == min(
        rows, size
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5000)
    sample_ids = ids(sampling.sample_exact_fraction(df, 0.1, "id"))
    assert (
        ids(
            sampling.sample_exact_fraction(
                df.orderBy("id", ascending=False).repartition(3), 0.1, "id"
            )
        )
        == sample_ids
    )
    assert (
        len(ids(sampling.sample_exact_fraction(df, 0.1, "id", seed=1)) & sample_ids)
        < 100
    )


def test_sampling_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="does not identify rows"):
        sampling.sample_exact_size(spark.range(10).selectExpr("0 AS id"), 5, "id")


def test_split_sizes_round_half_up_per_class(spark):
    df = spark.range(43).selectExpr(
        "id AS customer_id", "CASE WHEN id < 5 THEN 1 WHEN id < 30 THEN 0 END AS churn"
    )
    sizes_df = sampling.stratified_split(df).groupBy("churn", "split").count()
    expected = [
        (1, "test", 1),
        (1, "valid", 1),
        (1, "train", 3),
        (0, "test", 5),
        (0, "valid", 3),
        (0, "train", 17),
    ]
    assert_same_rows(sizes_df, expected)
    with pytest.raises(ValueError, match="no training rows"):
        sampling.stratified_split(df, Policy(test_share=0.9))


def test_duplicate_customer_rows_are_assigned_to_same_split(spark):
    df = spark.range(3007).selectExpr("id DIV 3 AS customer_id", "1 AS churn")
    assignments = sampling.stratified_split(df).toPandas()
    assert assignments.groupby("customer_id").split.nunique().max() == 1
    assert (assignments.split == "test").sum() == pytest.approx(601, abs=2)


def test_splits_are_representative_of_labelled_customers(spark, data_dir):
    labelled = read_pandas(data_dir, "subscribers").query("churn in (0, 1)")
    assignments = (
        deliveries.stratified_split(spark, data_dir)
        .toPandas()
        .merge(labelled, on=["customer_id", "churn"])
    )
    assert sorted(assignments.customer_id) == sorted(labelled.customer_id)
    for _, split in assignments.groupby("split"):
        assert_representative(split, labelled)


def test_baseline_is_representative_20_percent_sample_of_unmodified_rows(
    spark, data_dir
):
    snapshot_df = deliveries.baseline_snapshot_job(spark, data_dir)
    source_df = load(spark, data_dir, "subscribers")
    assert snapshot_df.count() == int(source_df.count() / 5 + 0.5)
    assert snapshot_df.exceptAll(nan_to_null(source_df)).isEmpty()
    assert_representative(snapshot_df.toPandas(), read_pandas(data_dir, "subscribers"))


def test_report_sample_is_representative_of_daily_batches(spark, data_root):
    sample = deliveries.report_sample(spark, f"{data_root}/sf0.1").toPandas()
    batches = read_pandas(f"{data_root}/sf0.1", "daily_batches")
    assert len(sample) == sample.row_id.nunique() == 10_000
    for column in ("batch_date", "churn"):
        proportion_diffs = sample[column].value_counts() / len(sample) - batches[
            column
        ].value_counts() / len(batches)
        assert proportion_diffs.abs().max() <= 0.025
