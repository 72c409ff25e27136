import random

import pytest

from churnkeel.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from churnkeel.llm.queries import source_mix
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_frame,
    with_colliding_columns,
    words,
)
from tests.support import read_pandas


def make_doc_sizes_frame(spark, rows):
    return make_frame(spark, rows, doc_id="bigint", source="string", size="bigint")


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_doc_sizes_frame(
        spark, [(0, source) for source in (None, "b", "😀", "B", "", "\uffff", "b")]
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }


def test_capped_source_budget_is_redistributed_and_prefix_matches_weights(spark):
    rows = [
        (i, source, 10)
        for source, count in (("a", 20), ("b", 480), (None, 500))
        for i in range(count)
    ]
    docs_df = make_doc_sizes_frame(spark, rows)
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    totals = (
        mixed_df.toPandas()
        .fillna({"source": "none"})
        .groupby("source")
        .agg({"target": "max", "taken": "sum"})
    )
    assert totals.target.to_dict() == pytest.approx(
        {"a": 600, "b": 9400 * 2 / 3, "none": 9400 / 3}
    )
    assert (totals.taken - totals.target).abs().max() <= 10

    ordered_rows = explode_copies(mixed_df).orderBy("mix_offset").collect()
    assert [row.mix_offset for row in ordered_rows] == list(range(0, 10_000, 10))
    assert [
        sum(row.source == source for row in ordered_rows[:80])
        for source in ("a", "b", None)
    ] == [50, 20, 10]


def test_mix_is_independent_of_input_order_and_partitioning(spark):
    rng = random.Random(1)
    rows = [(i % 250, "abc"[i % 250 % 3], i % 250 % 17) for i in range(300)]
    weights_df = make_frame(
        spark, zip("abc", (3.0, 1.0, 0.5)), source="string", weight="double"
    )
    input_dfs = make_doc_sizes_frame(spark, rows), make_doc_sizes_frame(
        spark, rng.sample(rows, len(rows))
    ).repartition(5)
    first, second = (
        sorted(mix_sources(docs_df, weights_df, budget_share=0.7).collect())
        for docs_df in input_dfs
    )
    assert first == second


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, "a", 5),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "b", 0),
        (4, "unlisted", 10**9),
    ]
    weights_df = make_frame(
        spark,
        [("a", 1.0), ("b", 1.0), ("absent", 9.0)],
        source="string",
        weight="double",
    )
    mixed_rows = (
        mix_sources(
            with_colliding_columns(make_doc_sizes_frame(spark, rows)), weights_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.target, row.taken) for row in mixed_rows] == [(45, 15)] * 3 + [
        (45, 0),
        (0, 0),
        (0, 0),
    ]
    assert_colliding_columns_preserved(mixed_rows)
    empty_df = make_doc_sizes_frame(spark, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, (1,))).isEmpty()


def test_sample_source_totals_are_within_one_document_of_target(spark, small):
    mixed_pdf = (
        source_mix(spark, small).toPandas().merge(read_pandas(small, "documents"))
    )
    assert mixed_pdf["size"].tolist() == [len(words(text)) for text in mixed_pdf.text]
    assert (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()
    totals = mixed_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert totals.target.sum() == pytest.approx(mixed_pdf["size"].sum())
    assert (totals.taken - totals.target).abs().max() <= mixed_pdf["size"].max()
