"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from churnkeel.llm.personal_data import DISCOVERED_KIND, find_personal_data, redact
from churnkeel.llm.queries import personal_data_spans
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_frame,
    with_colliding_columns,
)
from tests.support import read_pandas


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def collect_discovered_values(spark, texts, **options) -> set[str]:
    pii_rows = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).collect()
    return {
        row.text[span.start : span.end]
        for row in pii_rows
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    }


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        "-",
        "_",
        " ",
        "+",
        "+1 (55) ",
        "😀",
        "\n",
        "1",
        "007",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ] + ["a@b.c_d@e.f", "999.1.2.3.4"]
    pii_rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    assert {kind for text in texts for kind, _, _ in brute_force_spans(text)} == set(
        REFERENCE_PII_PATTERNS
    )
    for row in pii_rows:
        base_spans = [span[:3] for span in row.spans if span.kind != DISCOVERED_KIND]
        assert base_spans == brute_force_spans(row.text)
        assert not any(
            span.start < end and start < span.end
            for span in row.spans[len(base_spans) :]
            for _, start, end in base_spans
        )


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    first_pass_ids = [f"KX-{i}9041" for i in range(4)]
    second_pass_id = "zq_77_b"
    texts = [f"Please reach me at user{i}@example.org" for i in range(30)] + [
        f"or reach me at {name}" for name in first_pass_ids
    ]
    texts += [f"Her account: {name}" for name in (*first_pass_ids, second_pass_id)]
    texts += [f"See chapter 10.{i}.111" for i in range(9)] + [
        "See chapter 10.1.2.3"
    ] * 50
    assert collect_discovered_values(spark, texts, iterations=1) == set(first_pass_ids)
    assert collect_discovered_values(spark, texts) == {*first_pass_ids, second_pass_id}


def test_learns_context_patterns_from_seeds(spark):
    badges = [f"EMP{i}0042" for i in range(6)]
    seeds_df = make_frame(spark, zip(badges[:5]), value="string")
    assert collect_discovered_values(
        spark,
        [f"badge no. {badge}" for badge in badges] + ["model AB12345"],
        seeds=seeds_df,
    ) == set(badges)


def test_bootstrapping_follows_pattern_chain_to_convergence(spark):
    # Four addresses leave each pattern just below the reliability threshold, so it also needs the
    # identifier discovered by the previous pattern.
    emails = [f"user{i}@example.org" for i in range(4)]
    chain = ["first@example.org", *(f"KX-{i}9041" for i in range(5))]
    labels = ["alpha", "bravo", "charlie", "delta", "echo"]
    texts = [
        f"{label} {value}"
        for hop, label in enumerate(labels)
        for value in emails + chain[hop : hop + 2]
    ]
    assert collect_discovered_values(spark, texts) == set(chain[1:])


def test_detects_alphabetic_logins_and_short_codes_but_not_common_words(spark):
    emails = [f"user{i}@example.org" for i in range(8)]
    texts = [f"Your login: {name} is ready" for name in (*emails, "jdoe", "x7")]
    texts += [
        f"The {noun} is ready"
        for noun in "tea car room soup bath bill plan boat".split()
    ] + ["Ask zorblat"]
    assert collect_discovered_values(
        spark, texts, seeds=make_frame(spark, [("Zorblat",)], value="string")
    ) == {"jdoe", "x7", "zorblat"}
    assert collect_discovered_values(spark, texts, any_token=True) == {"jdoe", "x7"}


def test_redaction_handles_edge_cases_and_pathological_input(spark):
    pathological_text = " ".join(
        [
            "a" * 300_000 + "@",
            "1" * 300_000,
            "x",
            "1 " * 100_000,
            "x",
            "a." * 100_000,
            "+1" * 50_000,
            "x",
        ]
    )
    rows = [
        (None, "to a@b.cd."),
        (1, None),
        (2, ""),
        (3, "😀 1.2.3.4!"),
        (3, "😀 1.2.3.4!"),
        (3, "x"),
        (4, pathological_text + " a@b.cd"),
    ]
    redacted_rows = (
        redact(find_personal_data(with_colliding_columns(documents(spark, rows))))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in redacted_rows] == [
        "to [email].",
        None,
        "",
        "x",
        "😀 [ip]!",
        "😀 [ip]!",
        pathological_text + " [email]",
    ]
    assert_colliding_columns_preserved(redacted_rows)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_sample_span_digests_and_counts_match_brute_force(spark, small):
    for row in (
        personal_data_spans(spark, small)
        .toPandas()
        .merge(read_pandas(small, "documents"))
        .itertuples()
    ):
        serialized = ",".join(
            ":".join(map(str, span)) for span in brute_force_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            serialized.count(kind) for kind in REFERENCE_PII_PATTERNS
        ]
