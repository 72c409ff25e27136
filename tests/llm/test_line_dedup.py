import random
from functools import partial

import pytest

from churnkeel.llm import line_screen
from churnkeel.llm.line_dedup import dedup_lines
from churnkeel.llm.queries import deduplicated_lines
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    make_random_text,
    with_colliding_columns,
    words,
)
from tests.support import read_pandas


@pytest.fixture(params=[False, True], ids=["sql", "vectorised"])
def dedup(request):
    return partial(dedup_lines, vectorised=request.param)


def brute_force_line_dedup(rows, min_percent: int) -> dict[int, str]:
    seen, texts = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            tokens = frozenset(words(line.lower()))
            if not tokens or not any(
                (100 + min_percent) * len(tokens & other)
                >= min_percent * (len(tokens) + len(other))
                for other in seen
            ):
                retained_lines.append(line)
            seen.add(tokens)
        texts[doc_id] = "\n".join(retained_lines)
    return texts


@pytest.mark.parametrize(
    "min_percent, letters",
    [(80, (1, 3)), (55, (1, 2)), pytest.param(80, (1, 1), id="crowded")],
)
def test_candidate_filters_have_no_false_negatives(spark, dedup, min_percent, letters):
    rng = random.Random(min_percent)
    lines = [
        make_random_text(rng, rng.choice([1, 2, 4, 5, 9, 10, 20, 45, 300]), letters)
        for _ in range(150)
    ]
    for _ in range(1500):
        base_line = rng.choice(lines)
        lines.append(
            apply_random_edits(rng, base_line, rng.randint(0, 1 + len(base_line) // 9))
        )
    rng.shuffle(lines)
    rows = [(i * 7919 % 1000, "\n".join(lines[i::330])) for i in range(330)]
    deduped_df = dedup(documents(spark, rows), min_percent=min_percent)
    assert dict(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force_line_dedup(rows, min_percent)


def test_keeps_first_line_of_large_duplicate_cluster_across_partitions(
    spark, dedup, monkeypatch
):
    monkeypatch.setattr(line_screen, "POSTINGS_PER_TASK", 1000)
    base_line = make_random_text(random.Random(2), 20)
    docs_df = documents(
        spark, [(i, f"{base_line} number{i}") for i in range(5000)]
    ).repartition(7)
    assert [row.doc_id for row in dedup(docs_df).where("text != ''").collect()] == [0]


def test_inclusive_threshold_and_edge_cases(spark, dedup):
    long_line = make_random_text(random.Random(1), 60_000)
    cases = [
        ((None, "p q\nnew"), "new", [0]),
        ((1, "a b c d\n\n \nD\tc B a a\r\n"), "a b c d\n\n \n", [3]),
        ((2, "a b c d e\na b c d e f\na b c"), "a b c", [0, 1]),
        ((3, None), None, []),
        ((4, ""), "", []),
        ((5, "p q\na b c"), "p q", [1]),
        ((5, "p q\na b c"), "p q", [1]),
        ((6, long_line), long_line, []),
        ((7, f"{long_line} more"), "", [0]),
    ]
    deduped_rows = (
        dedup(with_colliding_columns(documents(spark, [row for row, *_ in cases])))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_lines) for row in deduped_rows] == [
        case[1:] for case in cases
    ]
    assert_colliding_columns_preserved(deduped_rows)
    assert dedup(documents(spark, [])).isEmpty()


def test_query_does_not_run_python_on_executors(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, [(1, "a b c d e\nf g"), (2, "a b c d\nh")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        type(docs_df), "mapInArrow", lambda *_: pytest.fail("a step runs in Python")
    )
    deduped_df = deduplicated_lines(spark, str(tmp_path))
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "a b c d e\nf g",
        2: "h",
    }


def test_sample_documents_match_brute_force(spark, tiny):
    docs_pdf = read_pandas(tiny, "documents")
    assert dict(
        deduplicated_lines(spark, tiny).select("doc_id", "text").collect()
    ) == brute_force_line_dedup(zip(docs_pdf.doc_id, docs_pdf.text), 80)
