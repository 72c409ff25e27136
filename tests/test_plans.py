from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from churnkeel.operators import sketches
from churnkeel.operators.frequencies import value_counts
from churnkeel.operators.quantiles import median_imputed_bounds, quantiles
from churnkeel.plans import joins, ordering
from churnkeel.plans.frames import (
    aggregate,
    collect_at_most,
    with_columns,
    create_local_df,
)
from churnkeel.plans.joins import Lookup
from churnkeel.plans.lineage import materialize, target_parallelism
from churnkeel.plans.tasks import run_concurrently
from churnkeel.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    segments,
    segments_sql,
)
from churnkeel.session import new_scratch_path, scratch_scope, get_checkpoint_dir
from churnkeel.sources import files
from churnkeel.sources.tables import load
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def skewed(spark):
    """Skewed data where one group holds half the rows and half of all rows tie on the first sort key."""
    return spark.range(20_000).selectExpr(
        "id",
        "IF(id % 2 = 0, -1, id % 37) AS g",
        "IF(id % 4 < 2, 0.5D, hash(id) / 1e9D) AS x",
        "id % 5 AS w",
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.mark.parametrize("rows_per_slice", [ordering.ROWS_PER_SLICE, 1])
def test_running_totals_match_window_function(skewed, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    expected_df = with_columns(
        skewed,
        w_through="sum(w) OVER (PARTITION BY g ORDER BY x DESC, id)",
        w_total="sum(w) OVER (PARTITION BY g)",
    )
    assert_same_rows(
        ordering.running_totals(skewed, ["g"], ["-x", "id"], ["w"]).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_running_totals_split_hot_key_across_slices(skewed):
    max_sizes = []

    def record_max_size(slices_df):
        max_sizes.append(aggregate(slices_df, [], rows="max(one_inside)").first().rows)
        return slices_df

    ordering.running_totals(
        with_columns(skewed, one="1L"),
        ["g"],
        ["-x", "id"],
        ["one"],
        per_slice=record_max_size,
    )
    assert max_sizes[0] < 20_000 / 10


def test_large_lookup_is_salted_and_matches_regular_join(
    spark, skewed, nothing_is_small
):
    summary_df = aggregate(skewed.filter("g < 30"), ["g"], size="count(*)")
    lookup = Lookup.of(summary_df)
    assert not lookup.small
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            lookup.attach(skewed, ["g"], how), skewed.join(summary_df, "g", how)
        )


def test_salted_join_distributes_hot_key_with_identical_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 40_000, numPartitions=64).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key"
    )
    joined_df = with_columns(
        joins.salted_join(df, df.distinct(), ["key"]), task="spark_partition_id()"
    )
    partition_sizes = [
        row.rows for row in aggregate(joined_df, ["task"], rows="count(*)").collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 20_000


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (drift.psi_by_area, drift_sql.PSI_BY_AREA),
        (evaluation.metrics_by_run, evaluation_sql.METRICS_BY_RUN),
        (segments.segment_by_column, segments_sql.SEGMENT_BY_COLUMN),
        (segments.segment_report_job, segments_sql.SEGMENT_REPORT_JOB),
    ],
    ids=["psi", "metrics", "segments", "deciles"],
)
def test_results_match_sql_above_broadcast_threshold(
    spark, odd, nothing_is_small, query, sql
):
    assert_same_rows(query(spark, odd), run_sql(sql, odd)[1])


def test_lookup_attaches_global_aggregate_without_join_keys(spark):
    df = spark.range(3)
    result_df = Lookup.of(aggregate(df, [], ids="sort_array(collect_list(id))")).attach(
        df, []
    )
    assert_same_rows(result_df, [(i, [0, 1, 2]) for i in range(3)])
    assert Lookup.of(spark.range(0).toDF("other")).attach(df, []).isEmpty()


def test_quantiles_match_numpy_across_sizes_and_missing_counts(spark):
    rng = np.random.default_rng(3)
    sizes = [
        (n_values, n_missing)
        for n_values in (1, 2, 3, 10, 11, 150)
        for n_missing in (0, 1, 5, 400)
    ]
    columns = [
        np.append(rng.integers(-9, 9, n_values) / 4, [np.nan] * n_missing)
        for n_values, n_missing in sizes
    ]
    rows = ({"g": g, "x": x} for g, column in enumerate(columns) for x in column)
    counts_df = materialize(
        value_counts(
            create_local_df(spark, rows, {"g": "int", "x": "double"}), ["x"], ["g"]
        )
    )

    probs = [Fraction(0), Fraction(1, 3), Fraction(7, 10), Fraction(1)]
    expected = [
        (g, np.nanquantile(column, np.array(probs, float)).tolist())
        for g, column in enumerate(columns)
    ]
    assert_same_rows(quantiles(counts_df, ["g"], probs), expected)

    imputed = [np.nan_to_num(column, nan=np.nanmedian(column)) for column in columns]
    expected = [
        (g, np.nanmedian(columns[g]), *np.quantile(x, [0.01, 0.99]))
        for g, x in enumerate(imputed)
    ]
    assert_same_rows(
        median_imputed_bounds(counts_df, ["g"], Fraction(1, 100), Fraction(99, 100)),
        expected,
    )


def test_collect_at_most_raises_above_limit(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_path = new_scratch_path(spark, "kept")
    files.write_text(spark, unscoped_path, "")
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
        assert get_checkpoint_dir(spark).removeprefix("file:") in scoped_path
    assert not files.exists(spark, scoped_path)
    assert files.exists(spark, unscoped_path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "work",
    [
        pytest.param(lambda df: Lookup.of(df).frame.count(), id="large lookup"),
        pytest.param(
            lambda df: sketches.approx_quantiles(df, ["proba_churn"], [0.5]).collect(),
            id="quantiles",
        ),
        pytest.param(
            lambda df: sketches.build_distinct_sketches(df, ["churn"], []).collect(),
            id="distinct values",
        ),
    ],
)
def test_input_is_scanned_once_with_one_task_per_partition(
    spark, nothing_is_small, work
):
    num_partitions = target_parallelism(spark) + 5
    partition_mask = spark.sparkContext.accumulator(0)

    def record_partition(batches):
        partition_mask.add(1 << TaskContext.get().partitionId())
        yield from batches

    df = spark.range(0, 500, 1, num_partitions).selectExpr(
        "id % 2 AS churn", "id / 500 AS proba_churn", "array(sin(id)) AS features"
    )
    work(df.mapInArrow(record_partition, df.schema))
    assert partition_mask.value == 2**num_partitions - 1


def test_load_does_not_modify_session_config(spark, odd):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    assert (
        load(session, odd, "subscribers").count()
        and session.conf.getAll == original_conf
    )
