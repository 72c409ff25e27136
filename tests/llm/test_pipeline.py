import random

import pytest

import corpus_pipeline
from churnkeel.llm.frames import checkpoint_to_storage
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_applies_its_filters(spark):
    rng = random.Random(1)
    texts = {i: make_random_text(rng, 100) for i in range(30)}
    texts |= {
        100: "too short",
        101: make_random_text(rng, 100).replace(" ", "### "),
        102: texts[0],
        103: f"{texts[1]}\n{(unique_line := make_random_text(rng, 100))}",
        104: texts[2].replace(" ", "\n", 50),
    }
    docs = documents(spark, [(i, text, "en", "ab"[i % 2]) for i, text in texts.items()])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, ""))
        stage_outputs[name] = docs.collect()
    injected_ids = {
        name: {row.doc_id for row in rows if row.doc_id >= 100}
        for name, rows in stage_outputs.items()
    }
    assert [
        injected_ids[name] for name in ("quality_rules", "line_dedup", "near_dedup")
    ] == [{102, 103, 104}, {103, 104}, {103}]
    assert (
        len(stage_outputs["near_dedup"]) == 31
        and (103, unique_line, "en", "b", len(unique_line))
        in stage_outputs["near_dedup"]
    )
    assert sum(row.source == "a" for row in stage_outputs["source_mixing"]) == round(
        31 * 5 / 7
    )
    assert sorted(row.doc_id for row in stage_outputs["packing"]) == sorted(
        row.doc_id for row in stage_outputs["source_mixing"]
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("near_dedup", [None, 1, 2, 3]),
        ("source_mixing", [None, 3, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_columns(spark, name, kept):
    rng = random.Random(2)
    docs = with_colliding_columns(
        documents(
            spark,
            [(None, make_random_text(rng, 30_000)), (1, None), (2, "")]
            + [(3, make_random_text(rng, 60))] * 2,
        )
    )
    result = STAGES[name](spark, docs.selectExpr("*", "0 AS kept", "0 AS size"), "")
    rows = (
        (result.filter("piece = 0") if name == "packing" else result)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows] == kept
    if name != "packing":
        assert result.columns == [*docs.columns, "kept", "size"] and {
            row[-2:] for row in rows
        } == {(0, 0)}
        assert_colliding_columns_preserved(rows)


def test_empty_input_returns_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
