"""Quality rules with thresholds that adapt to each language and source.

Typical values differ between corpora: German words are long, and source code is full of symbols. Each signal is
therefore summarised in a quantile sketch per language and source, and a document fails if it lies far outside
the quartiles of its peer group. Unlike a percentile cutoff, this rejects nothing from a clean source.

The sketch is DDSketch (Masson et al., 2019): counts in logarithmic buckets. Sketches merge by addition, so
the thresholds do not depend on partitioning or task retries.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from churnkeel.functions.sql import array, literal, ratio
from churnkeel.llm.frames import (
    attach,
    nest_columns,
    unnest_columns,
    checkpoint_to_storage,
)
from churnkeel.llm.words import WORD_PATTERN, extract_words
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import Lookup
from churnkeel.plans.reshape import melt

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)
REPEAT_WINDOW = 3
RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_SKETCH_VALUE = 1e-6


class Signal(NamedTuple):
    """A ratio of two counts. ``min_spread`` is a floor on the interquartile range (IQR) for low-variance groups."""

    numerator: str
    denominator: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.7, low_is_bad=True),
    "symbols": Signal("n_symbols", "word_chars", 0.02),
    "capitals": Signal("n_capitals", "word_chars", 0.08),
    "non_letters": Signal("n_marks", "word_chars", 0.1),
    "repeated_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.15),
}
_SIGNAL_EXPRS = [
    ratio(signal.numerator, signal.denominator, "0D") for signal in SIGNALS.values()
]


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` computed over the full ``text``, without a shuffle. All are 0 for a null or empty text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once. ``n_marks`` counts non-letter
    characters within words. Runs in O(n log n) time for a text of n words.
    """
    tokenized = nest_columns(
        docs,
        text="coalesce(text, '')",
        words=extract_words("text"),
        lines=f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    repeated_positions = f"flatten(transform(repeated, place -> sequence(place, place + {REPEAT_WINDOW - 1})))"
    char_classes = {
        "n_symbols": r"[#*$%&|<>]",
        "n_capitals": r"\p{Lu}",
        "n_marks": r"[^\p{L}\s\p{M}]",
    }
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({repeated_positions}))",
        "n_lines": "size(lines)",
        **{
            name: f"regexp_count(text, {literal(pattern)})"
            for name, pattern in char_classes.items()
        },
    }
    return unnest_columns(
        _with_repeated_ngrams(tokenized),
        **{name: f"bigint({count_exprs[name]})" for name in COUNT_COLUMNS},
    )


def _with_repeated_ngrams(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the start positions of the n-grams in ``words`` that occur more than once.

    Candidates are found quickly by sorting longs with the hash in the high bits and the position in the low bits.
    Their words are then compared to rule out hash collisions.
    """
    ngram = ", ".join(f"words[place + {offset}]" for offset in range(REPEAT_WINDOW))
    positions = f"IF(size(words) < {REPEAT_WINDOW}, array(), sequence(0, size(words) - {REPEAT_WINDOW}))"
    same_hash = "(h, i) -> (h ^ get(hashed, i - 1)) >> 32 = 0 OR (h ^ get(hashed, i + 1)) >> 32 = 0"
    candidates = f"transform(filter(hashed, {same_hash}), h -> int(h & {2**32 - 1}))"
    same_words = "(s, i) -> s.phrase = get(spelled, i - 1).phrase OR s.phrase = get(spelled, i + 1).phrase"
    column_exprs = {
        "hashed": f"sort_array(transform({positions}, place -> (bigint(hash({ngram})) << 32) | place))",
        "spelled": f"sort_array(transform({candidates}, place -> struct(concat_ws(' ', {ngram}) AS phrase, place)))",
        "repeated": f"filter(spelled, {same_words}).place",
    }
    for name, expr in column_exprs.items():
        df = with_columns(df, **{name: expr})
    return df


def apply_quality_rules(
    text_stats: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_peers: int = 30,
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (signal names) and ``kept`` to the output of :func:`compute_text_stats`.

    A document that is too short or too repetitive, including null and empty texts, is ``base_failed`` and does
    not affect the thresholds. Any other is kept unless a signal is more than ``iqr_multiplier`` IQRs outside the
    quartiles for its ``lang`` and ``source``; a value exactly on a threshold passes. Groups with fewer than
    ``min_peers`` such documents fall back to the merged sketch of the language, then of the corpus. A null language
    or source forms its own group. Duplicate rows are all counted and get the same result.
    """
    fails_base_rules = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    rows = checkpoint_to_storage(
        nest_columns(
            text_stats,
            peers="struct(lang, source)",
            base_failed=fails_base_rules,
            signals=array(_SIGNAL_EXPRS),
        )
    )
    sketches = checkpoint_to_storage(quantile_sketches(rows.filter("NOT base_failed")))
    with_thresholds = Lookup.stored(
        _compute_outlier_thresholds(sketches, iqr_multiplier, min_peers)
    ).attach(rows, ["peers"], "left")
    is_outlier = "(name, slot) -> signals[slot] < fences[slot].low OR signals[slot] > fences[slot].high"
    flagged = with_columns(
        with_thresholds, outliers=f"filter({literal(list(SIGNALS))}, {is_outlier})"
    )
    return unnest_columns(
        flagged,
        "base_failed",
        kept="NOT base_failed AND size(outliers) = 0",
        outliers="outliers",
    )


def quantile_sketches(rows: DataFrame) -> DataFrame:
    """Count the values (``n``) in each ``bucket``, per ``peers`` group and ``slot`` (index into ``signals``)."""
    values = melt(rows, [f"signals[{slot}]" for slot in range(len(SIGNALS))], ["peers"])
    buckets = with_columns(
        values,
        bucket=f"ceil(ln(greatest(value, {_MIN_SKETCH_VALUE}D)) / {math.log(_BUCKET_GROWTH_FACTOR)}D)",
    )
    return aggregate(buckets, ["peers", "slot", "bucket"], n="count(*)")


def estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Merge sketches by ``peers`` and return ``total``, with ``q1`` and ``q3`` estimated within ``RELATIVE_ERROR``.

    Each window partition has one row per bucket, so fewer than 2,000 rows.
    """
    cumulative_counts = with_columns(
        aggregate(sketches, ["peers", "slot", "bucket"], n="sum(n)"),
        through="sum(n) OVER (PARTITION BY peers, slot ORDER BY bucket)",
        total="sum(n) OVER (PARTITION BY peers, slot)",
        value=f"pow({_BUCKET_GROWTH_FACTOR}D, bucket) * {1 - RELATIVE_ERROR}D",
    )
    return aggregate(
        cumulative_counts,
        ["peers", "slot"],
        total="max(total)",
        q1="min(value) FILTER (WHERE 4 * through >= total)",
        q3="min(value) FILTER (WHERE 4 * through >= 3 * total)",
    )


def _compute_outlier_thresholds(
    sketches: DataFrame, iqr_multiplier: float, min_peers: int
) -> DataFrame:
    """Return a ``fences`` array per ``peers`` group, holding each signal's ``low`` and ``high`` Tukey fences."""
    scopes = [("peers.lang", "peers.source"), ("peers.lang", "NULL"), ("NULL", "NULL")]
    scopes_expr = array(
        f"struct({i} AS width, {lang} AS lang, {source} AS source)"
        for i, (lang, source) in enumerate(scopes)
    )
    scoped_sketches = with_columns(sketches, scope=f"explode({scopes_expr})")
    eligible_quartiles = estimate_quartiles(
        with_columns(scoped_sketches, peers="scope")
    ).filter(f"total >= {min_peers} OR peers.width = 2")
    candidate_quartiles = attach(
        scoped_sketches.select("peers", "scope", "slot").distinct(),
        eligible_quartiles.withColumnRenamed("peers", "scope"),
        ["scope", "slot"],
    )
    quartiles = aggregate(
        candidate_quartiles,
        ["peers", "slot"],
        q1="min_by(q1, scope.width)",
        q3="min_by(q3, scope.width)",
    )
    margin = f"{iqr_multiplier}D * greatest(q3 - q1, {literal([signal.min_spread for signal in SIGNALS.values()])}[slot])"
    lower_bound = f"IF({literal([signal.low_is_bad for signal in SIGNALS.values()])}[slot], q1 - {margin}, 0)"
    bounds = f"struct(slot, {lower_bound} AS low, q3 + {margin} AS high)"
    return project(
        aggregate(quartiles, ["peers"], fences=f"collect_list({bounds})"),
        "peers",
        fences="sort_array(fences)",
    )
