"""Detect personal data (PII) with validated regexes and with context patterns bootstrapped from their matches.

Emails, IP addresses, card and phone numbers are matched by regex and serve as seeds. The words around them
become lexical patterns. Patterns and identifier-like strings form a bipartite graph that is scored iteratively,
following Snowball (Agichtein and Gravano, 2000): a pattern is scored by the confidence of the strings it matches,
and a string by the reliable patterns that match it. This discovers account numbers, logins and other identifiers
that have no predefined regex.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from churnkeel.functions.sql import array, literal
from churnkeel.llm.frames import (
    DOCUMENT_KEY,
    attach,
    nest_columns,
    unnest_columns,
    checkpoint_to_storage,
)
from churnkeel.plans.frames import aggregate, with_columns, project, union

DISCOVERED_KIND = "identifier"
# Smoothing prior: a pattern is scored as if it had also matched this many non-PII strings.
_PRIOR_MISSES = 1
_CONTEXT_CHARS = 80

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = (
    f"transform(regexp_extract_all(reverse({_DIGITS}), '.', 0), "
    "(digit, place) -> IF(place % 2 = 0, int(digit), 2 * int(digit) - IF(int(digit) > 4, 9, 0)))"
)


class PiiPattern(NamedTuple):
    """A regular expression, and an SQL condition that a matched ``value`` must meet."""

    pattern: str
    condition: str = "true"


# Possessive quantifiers and leading lookbehinds keep matching linear and avoid stack overflows on very long runs.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": PiiPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiPattern(
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({_DIGITS}) BETWEEN 16 AND 19, aggregate({_LUHN_TERMS}, 0, (a, b) -> a + b) % 10 = 0, false)",
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 8 AND 15"
    ),
}
# Candidate identifiers: six or more letters, digits and separators, including at least one digit, underscore or @.
_CANDIDATE_PATTERN = PiiPattern(
    r"(?<![\p{L}\w@./+-])(?=[A-Za-z./+-]*+[0-9_@])[+@]?\w++(?:[@./+-]\w++)*+(?!\p{L})",
    "length(value) >= 6",
)
_TOKEN_PATTERN = PiiPattern(r"[+@]?[\p{L}\p{M}\w]++(?:[@./+-][\p{L}\p{M}\w]++)*+")
PII_KINDS = (*PII_PATTERNS, DISCOVERED_KIND)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int | None = None,
    min_confidence: float = 0.6,
    min_support: int = 3,
    any_token: bool = False,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``confidence`` of each PII match in the full ``text``.

    Offsets are 0-based code points, ends are exclusive, and spans are ordered by ``PII_KINDS`` and then by start.
    Within each kind in ``PII_PATTERNS``, matches are leftmost and non-overlapping, and those that fail validation
    are dropped. Discovered spans never overlap other spans. A pattern is reliable once it has ``min_support``
    distinct trusted strings and a precision of ``min_confidence``, so duplicated passages count only once.
    ``seeds`` may supply known identifiers in a ``value`` column. Scoring repeats until no further string can
    become trusted, unless capped by ``iterations``.

    Candidates have six or more characters, including a digit, underscore or @. With ``any_token``, or if a seed is
    a token that does not fit this rule, every word is a candidate. This finds letter-only logins and short codes,
    at the cost of shuffling every word with its context.

    A null or empty text has no spans. Rows that share a ``doc_id``, null or not, are each scanned on their own text.
    """
    if seeds is not None and not any_token:
        normalised_seeds = project(seeds, value="lower(value)")
        any_token = not normalised_seeds.filter(
            f"{_full_match_condition(_TOKEN_PATTERN)} AND NOT {_full_match_condition(_CANDIDATE_PATTERN)}"
        ).isEmpty()
    mentions = checkpoint_to_storage(_extract_mentions(docs, any_token))
    pii_matches = mentions.filter(f"slot < {len(PII_PATTERNS)}")
    seed_dfs = [pii_matches.select("value")] + (
        [] if seeds is None else [project(seeds, value="lower(value)")]
    )
    trusted = _bootstrap_identifiers(
        mentions, union(seed_dfs), iterations, min_confidence, min_support
    )
    discovered = attach(
        mentions.filter(f"slot = {len(PII_PATTERNS)}"), trusted, ["value"]
    )

    doc_spans = aggregate(
        union([with_columns(pii_matches, confidence="1D"), discovered]),
        ["key"],
        found="sort_array(collect_list(struct(slot, start, end, confidence)))",
    )
    span_fn = f"s -> struct({literal(PII_KINDS)}[s.slot] AS kind, s.start AS start, s.end AS end, s.confidence AS confidence)"
    joined = attach(nest_columns(docs, key=DOCUMENT_KEY), doc_spans, ["key"], "left")
    return unnest_columns(
        joined, spans=f"transform(coalesce(found, array()), {span_fn})"
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with its kind in brackets; overlapping spans each get a placeholder."""
    merge_fn = (
        "(done, s) -> struct(concat(done.head, substr(text, done.place + 1, greatest(s.start - done.place, 0)), "
        "'[', s.kind, ']') AS head, greatest(done.place, s.end) AS place)"
    )
    sorted_spans = "sort_array(transform(spans, s -> struct(s.start AS start, s.end AS end, s.kind AS kind)))"
    finish_fn = "done -> concat(done.head, substr(text, done.place + 1))"
    return with_columns(
        docs,
        text=f"aggregate({sorted_spans}, struct('' AS head, 0 AS place), {merge_fn}, {finish_fn})",
    )


def _full_match_condition(rule: PiiPattern) -> str:
    return f"(value RLIKE {literal(f'^(?:{rule.pattern})$')} AND {rule.condition})"


def _extract_mentions(docs: DataFrame, any_token: bool) -> DataFrame:
    """Extract validated PII matches and the candidate identifiers that do not overlap them.

    Returns ``key``, ``slot`` (index into ``PII_KINDS``), ``start``, ``end``, ``value`` and ``patterns``. Spark does
    not return match offsets, so they are computed as a running sum of match and gap lengths.
    """
    rules = [
        *PII_PATTERNS.values(),
        _TOKEN_PATTERN if any_token else _CANDIDATE_PATTERN,
    ]
    patterns = literal([rule.pattern for rule in rules])
    texts = project(
        docs if any_token else docs.filter("text RLIKE '[0-9_@]'"),
        "text",
        key=DOCUMENT_KEY,
    )
    extract_expr = array(
        f"regexp_extract_all(text, {literal(rule.pattern)}, 0)" for rule in rules
    )
    matched = texts.selectExpr(
        "*", f"posexplode({extract_expr}) AS (slot, matches)"
    ).filter("size(matches) > 0")
    with_gaps = with_columns(matched, gaps=f"split(text, {patterns}[slot])")
    left_context = "gaps[i]"
    right_context = "gaps[i + 1]"
    if any_token:
        # Gaps between tokens contain no words, so the context must include the neighbouring matches.
        with_gaps = with_columns(
            with_gaps,
            pieces="zip_with(gaps, matches, (gap, value) -> concat_ws('', gap, value))",
        )
        context_tokens = _CONTEXT_CHARS // 2
        left_context = f"concat_ws('', slice(pieces, greatest(i - {context_tokens}, 0) + 1, least(i, {context_tokens})), gaps[i])"
        right_context = f"concat_ws('', slice(pieces, i + 2, {context_tokens}))"
    match_fn = (
        f"(value, i) -> struct(i AS place, value, length(gaps[i]) AS gap, "
        f"right({left_context}, {_CONTEXT_CHARS}) AS before, left({right_context}, {_CONTEXT_CHARS}) AS after)"
    )
    # Deduplicate repeated rows before the shuffle, so each window holds the matches of a single text.
    matches = with_gaps.selectExpr(
        "key", "slot", f"inline(transform(matches, {match_fn}))"
    ).distinct()
    with_offsets = with_columns(
        matches,
        end="int(sum(gap + length(value)) OVER (PARTITION BY key, slot ORDER BY place))",
    )
    validation_cases = " ".join(
        f"WHEN {slot} THEN {rule.condition}" for slot, rule in enumerate(rules)
    )
    valid = with_columns(with_offsets, start="end - length(value)").filter(
        f"CASE slot {validation_cases} END"
    )

    is_pii_match = f"slot < {len(PII_PATTERNS)}"
    doc_window = "PARTITION BY key ORDER BY"
    overlaps_pii = (
        f"max(IF({is_pii_match}, end, 0)) OVER ({doc_window} start) > start "
        f"OR min(IF({is_pii_match}, start, NULL)) OVER ({doc_window} start DESC) < end"
    )
    mentions = with_columns(valid, covered=overlaps_pii).filter(
        f"{is_pii_match} OR covered IS NOT TRUE"
    )
    return project(
        mentions,
        "key",
        "slot",
        "start",
        "end",
        value="lower(value)",
        patterns=_lexical_patterns(),
    )


def _lexical_patterns() -> str:
    """Build SQL for the context patterns, with punctuation: one word before, two before, two after, one on each side."""

    def extract_context(column: str, pattern: str) -> str:
        normalised = f"regexp_replace(regexp_replace(lower({column}), '[0-9]+', '0'), {literal(r'\s+')}, ' ')"
        return f"nullif(regexp_extract({normalised}, {literal(pattern)}, 0), '')"

    prev_word, prev_bigram = (
        extract_context("before", rf"(?:\p{{L}}++\P{{L}}*+){{{n}}}$") for n in (1, 2)
    )
    next_word, next_bigram = (
        extract_context("after", rf"^(?:\P{{L}}*+\p{{L}}++){{{n}}}") for n in (1, 2)
    )
    contexts = [
        (prev_word, "''"),
        (prev_bigram, "''"),
        ("''", next_bigram),
        (prev_word, next_word),
    ]
    return f"array_compact({array(f"concat({before}, '<>', {after})" for before, after in contexts)})"


def _bootstrap_identifiers(
    mentions: DataFrame,
    seed_values: DataFrame,
    iterations: int | None,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of the seeds and of every string discovered through reliable patterns."""
    edges = checkpoint_to_storage(
        project(mentions, "value", pattern="explode(patterns)").distinct()
    )
    frequent_patterns = aggregate(edges, ["pattern"], strings="count(*)").filter(
        f"strings > {min_support}"
    )
    edges = checkpoint_to_storage(attach(edges, frequent_patterns, ["pattern"]))
    trusted = with_columns(seed_values.distinct(), confidence="1D")
    for _ in count() if iterations is None else range(iterations):
        pattern_scores = aggregate(
            attach(edges, trusted, ["value"]),
            ["pattern"],
            support="count(*)",
            precision=f"round(sum(confidence) / (max(strings) + {_PRIOR_MISSES}), 9)",
            at_best=f"round(count(*) / (max(strings) + {_PRIOR_MISSES}), 9)",
        )
        pattern_scores = checkpoint_to_storage(
            pattern_scores.filter(
                f"support >= {min_support} AND at_best >= {min_confidence}D"
            )
        )
        is_reliable = f"precision >= {min_confidence}D"
        # A mention's patterns share words and are not independent evidence, so take the maximum confidence.
        discovered = project(
            attach(edges, pattern_scores.filter(is_reliable), ["pattern"]),
            "value",
            confidence="precision",
        )
        merged = union([with_columns(trusted, earlier="confidence"), discovered])
        merged = checkpoint_to_storage(
            aggregate(
                merged, ["value"], confidence="max(confidence)", earlier="max(earlier)"
            )
        )
        trusted = merged.drop("earlier")
        changes = aggregate(
            merged,
            [],
            new="count_if(earlier IS NULL)",
            raised="count_if(confidence > earlier)",
        ).first()
        # Even with no new strings, keep iterating while rising confidences could still make a pattern reliable.
        if not changes.new and (
            not changes.raised or pattern_scores.filter(f"NOT {is_reliable}").isEmpty()
        ):
            break
    return trusted
