import random
import re
from collections import Counter

import numpy as np
import pytest

from churnkeel.llm.quality_rules import (
    RELATIVE_ERROR,
    SIGNALS,
    apply_quality_rules,
    compute_text_stats,
    quantile_sketches,
    estimate_quartiles,
)
from churnkeel.llm.queries import quality_verdicts
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    make_frame,
    with_colliding_columns,
    words,
)
from tests.support import read_pandas

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\n",
        "😀 <é> a\xa0b #|",
        make_random_text(rng, 300_000, (1, 2)),
    ]
    texts += [
        "".join(rng.choices("ab \n\x0b#", k=rng.randrange(80))) for _ in range(200)
    ]
    stats = (
        compute_text_stats(documents(spark, enumerate(texts)))
        .select("doc_id", *BASE_COUNT_COLUMNS)
        .collect()
    )
    assert {row[0]: row[1:] for row in stats} == {
        i: brute_force_counts(text) for i, text in enumerate(texts)
    }
    assert brute_force_counts("a b c x a b c") == (7, 7, 0, 0, 6)


def test_merged_sketches_estimate_quartiles_within_relative_error(spark):
    values = np.random.default_rng(2).lognormal(size=4000)
    halves = (
        make_frame(
            spark,
            [(1, [x] * len(SIGNALS)) for x in part],
            peers="int",
            signals="array<double>",
        )
        for part in values.reshape(2, -1)
    )
    first, second = map(quantile_sketches, halves)
    merged = estimate_quartiles(first.union(second)).first()
    assert merged.total == 4000
    assert [merged.q1, merged.q3] == pytest.approx(
        np.quantile(values, [0.25, 0.75], method="inverted_cdf"), rel=RELATIVE_ERROR
    )


def test_thresholds_are_per_peer_group_and_small_groups_fall_back_to_language(spark):
    rng = random.Random(3)
    make_code = lambda: make_random_text(rng, 60).replace(" ", " && ")
    make_long_words = lambda: make_random_text(rng, 60, (11, 13))
    rows = [(i, make_random_text(rng, 60), "en", "news") for i in range(100)]
    rows += [(100 + i, make_code(), "en", None) for i in range(30)] + [
        (200 + i, make_long_words(), "de", "law") for i in range(30)
    ]
    rows += [
        (900, make_code(), "en", "news"),
        (901, make_long_words(), "de", "rare"),
        (902, make_long_words(), None, None),
    ]
    verdicts = apply_quality_rules(compute_text_stats(documents(spark, rows))).collect()
    assert {row.doc_id: row.outliers for row in verdicts if not row.kept} == {
        900: ["symbols"],
        902: ["word_length"],
    }


def test_handles_edge_case_rows_and_colliding_columns(spark):
    text = make_random_text(random.Random(4), 50)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, text.rpartition(" ")[0]),
        (5, f"{text} {text}"),
    ]
    verdicts = apply_quality_rules(
        compute_text_stats(
            with_colliding_columns(documents(spark, rows)).selectExpr("*", "0 AS KEPT")
        )
    ).collect()
    assert Counter(row.doc_id for row in verdicts if row.kept) == {None: 1, 1: 2}
    assert {row.doc_id for row in verdicts if row.base_failed} == {2, 3, 4, 5}
    assert_colliding_columns_preserved(verdicts)
    assert apply_quality_rules(compute_text_stats(documents(spark, []))).isEmpty()


def test_sample_document_counts_are_exact_and_verdicts_match_labels(spark, small):
    verdicts = (
        quality_verdicts(spark, small).toPandas().merge(read_pandas(small, "documents"))
    )
    assert list(verdicts[list(BASE_COUNT_COLUMNS)].itertuples(index=False)) == [
        brute_force_counts(text) for text in verdicts.text
    ]
    pass_rates = (
        verdicts[~verdicts.base_failed]
        .merge(read_pandas(small, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
