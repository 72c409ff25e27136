"""Remove near-duplicate lines using an exact set-similarity join.

The join is PPJoin (Xiao et al., 2008). When each line's tokens are sorted by ascending frequency, two similar
lines share a token among their first few, so only those *prefixes* are joined. Length, positional and bitmap
filters (Sandes et al., 2017) then prune pairs that cannot reach the threshold, and the remaining pairs are
verified against the full token sets. None of the filters produces false negatives.

One earlier match is enough to remove a line, so large clusters of similar lines are never expanded into all pairs.
Exact duplicates are merged first, and a semi-join finds the few postings that have a candidate. These are compared
with the earliest line for their token, and only lines that remain unmatched are compared with all their candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkeel.functions.sql import literal
from churnkeel.llm.frames import (
    attach,
    nest_columns,
    unnest_columns,
    checkpoint_to_storage,
    checkpoint_compacted,
    checkpoint_result,
)
from churnkeel.llm.line_screen import screen_sets
from churnkeel.llm.words import WORD_PATTERN
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.joins import Lookup
from churnkeel.session import session_options

# Tokens are counted in 2^20 hash buckets, so the frequency table is 1 MB regardless of corpus size.
FREQUENCY_HASH_BITS = 20

# A line's corpus position is (``doc``, ``spot``), where ``spot`` is the document's base offset ``top`` + line number.
_DOCUMENT_KEY_EXPRS = {
    "doc": f"coalesce(bigint(doc_id), {2**63 - 1}L)",
    "top": "xxhash64(text) << 31",
}
_POSITION_COLUMNS = ["doc", "spot"]
_TOP = "spot >> 31 << 31"
_LINE_NO = f"int(spot & {2**31 - 1})"

# Splitting on a literal space is three times as fast as a regex split, and few lines contain other whitespace.
_WHITESPACE_CHARS = "\t\x0b\x0c\r"
_NORMALIZED_LINE = (
    f"IF({' OR '.join(f'contains(line, {literal(char)})' for char in _WHITESPACE_CHARS)}, "
    f"regexp_replace(line, {literal(f'[{_WHITESPACE_CHARS}]')}, ' '), line)"
)
_WORDS = f"split(lower({_NORMALIZED_LINE}), ' ')"
_LINES = "split(text, '\\n')"
# For speed, use the JVM's case mapping instead of ICU and fit all buckets in the aggregation's first-level hash map.
_TOKENIZATION_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}
_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(FREQUENCY_HASH_BITS)
}


def dedup_lines(
    docs: DataFrame, *, min_percent: int = 80, vectorised: bool = False
) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to any earlier line is at least ``min_percent``.

    Lines are split on ``\\n`` and tokenized into distinct lowercase words, which are compared by hash. Lines are
    ordered by integer ``doc_id`` (nulls last, ties broken by a hash of the text), then by line number. An earlier
    line counts as a match even if it is itself removed. Adds ``removed_lines``, the zero-based removed line numbers.

    Lines without words are kept, null text stays null, and text with all its lines removed becomes empty. Rows
    with the same ID and text are treated as one document and get the same result. Line length is unlimited.

    By default, no Python runs on the executors. ``vectorised`` runs the initial candidate filtering in NumPy,
    which gives the same result with about 20% less CPU time.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    retained_df = checkpoint_result(
        docs.sparkSession, lambda: _find_retained_lines(docs, min_percent, vectorised)
    )
    joined_df = with_columns(
        attach(
            nest_columns(docs, **_DOCUMENT_KEY_EXPRS),
            retained_df,
            list(_DOCUMENT_KEY_EXPRS),
            "left",
        ),
        text="row.text",
    )
    line_nos_expr = "sequence(0, size(lines) - 1)"
    removed_expr = f"filter(array_except({line_nos_expr}, coalesce(line_nos, array())), n -> lines[n] RLIKE {WORD_PATTERN})"
    retained_expr = f"transform(array_except({line_nos_expr}, removed), n -> lines[n])"
    return unnest_columns(
        with_columns(
            with_columns(joined_df, lines=_LINES),
            removed=f"coalesce({removed_expr}, array())",
        ),
        text=f"IF(size(removed) = 0, text, concat_ws('\\n', {retained_expr}))",
        removed_lines="removed",
    )


def _find_retained_lines(
    docs: DataFrame, min_percent: int, vectorised: bool
) -> DataFrame:
    """Return each document's ``line_nos`` that contain a word and are not similar to any earlier line."""
    sets = _get_distinct_lines(docs)
    filter_candidates = screen_sets if vectorised else _filter_candidate_postings
    candidates_df = checkpoint_compacted(
        filter_candidates(sets, _estimate_token_frequencies(sets), min_percent)
    )
    duplicates_df = _find_duplicate_ids(
        candidates_df,
        checkpoint_compacted(sets.join(_ids(candidates_df), "id")),
        min_percent,
    )
    retained_df = with_columns(sets.join(_ids(duplicates_df), "id", "anti"), top=_TOP)
    return aggregate(
        retained_df.repartition(*_DOCUMENT_KEY_EXPRS),
        list(_DOCUMENT_KEY_EXPRS),
        line_nos=f"collect_list({_LINE_NO})",
    )


def _ids(df: DataFrame) -> DataFrame:
    """Return the distinct IDs for a join, with a broadcast hint if their measured size is small enough."""
    ids = Lookup.stored(df.select("id").distinct())
    return F.broadcast(ids.frame) if ids.small else ids.frame


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one row per distinct line, with an ``id``, the position of its first occurrence and its ``tokens``."""
    split_df = with_columns(
        project(docs, **_DOCUMENT_KEY_EXPRS, line=_LINES),
        spot="sequence(top, top + size(line) - 1)",
    )
    # The hash is the first grouping key only to avoid string comparisons in the aggregation.
    lines_df = with_columns(
        split_df.selectExpr("doc", "inline(arrays_zip(spot, line))"),
        hash="xxhash64(line)",
    )
    distinct_df = aggregate(lines_df, ["hash", "line"], first="min(struct(doc, spot))")
    tokens_expr = f"array_remove(array_distinct(transform({_WORDS}, word -> xxhash64(word))), xxhash64(''))"
    with session_options(docs.sparkSession, _TOKENIZATION_CONF):
        return checkpoint_to_storage(
            distinct_df.selectExpr(
                "monotonically_increasing_id() AS id",
                "first.*",
                f"{tokens_expr} AS tokens",
            )
        )


def _estimate_token_frequencies(sets: DataFrame) -> DataFrame:
    """Return one row with log bucket counts (``levels``), the ``total`` count and a hot-token threshold (``crowded``).

    Hash collisions overestimate token frequencies, but the join is exact under any fixed token order.
    A token is hot if its postings could fill half a task. This affects how it is processed, but not the result.
    """
    spark = sets.sparkSession
    buckets_df = project(
        project(sets, token="explode(tokens)"),
        id=f"token & {2**FREQUENCY_HASH_BITS - 1}",
    )
    counts_df = aggregate(buckets_df, ["id"], n="count(*)")
    all_buckets_df = spark.range(2**FREQUENCY_HASH_BITS).join(
        counts_df.hint("shuffle_hash"), "id", "left"
    )
    entries_expr = (
        "sort_array(collect_list(id << 8 | bigint(2 * log2(coalesce(n, 1)))))"
    )
    hot_threshold_expr = (
        f"sum(n) / {8 * int(spark.conf.get('spark.sql.shuffle.partitions'))}"
    )
    frequencies_df = aggregate(
        all_buckets_df,
        [],
        levels=f"transform({entries_expr}, entry -> tinyint(entry & 127))",
        total="coalesce(sum(n), 0)",
        crowded=f"int(2 * log2(greatest({hot_threshold_expr}, 2)))",
    )
    with session_options(spark, _AGGREGATION_CONF):
        return checkpoint_to_storage(frequencies_df)


def _build_prefix_postings(
    sets: DataFrame, rarity: DataFrame, min_percent: int
) -> DataFrame:
    """Build postings for each ``position`` in a set's prefix of rarest tokens, with the set's ``size`` and bitmap.

    A match starting at a given position needs an overlap between t * size and size - position. The overlap is the
    same for both lines, so its log2 bucket is included in the ``token`` join key, and lines of very different
    lengths are never compared. Hot tokens get position -1, which passes the positional filter.
    """
    hot_threshold = rarity.select("crowded").first().crowded
    # Reference ``levels`` only once so that Spark inlines the constant instead of copying it into every row.
    ranks_expr = f"transform(tokens, t -> coalesce(levels[t & {2**FREQUENCY_HASH_BITS - 1}] * {2**32}L | t >>> 32, 0L))"
    # Each token flips one of 128 bits, so the bitmaps' Hamming distance is at most the number of differing tokens.
    bitmap_template = "coalesce(aggregate(tokens, 0L, (bits, token) -> bits ^ ({} << hash(token))), 0L)"
    # These expressions must be non-nullable, or the join would evaluate them a second time for its null check.
    signatures_df = with_columns(
        sets.withColumn("levels", rarity.select("levels").scalar()),
        size="coalesce(size(tokens), 0)",
        either=bitmap_template.format("1L"),
        bits1=bitmap_template.format("(token & 1)"),
        prefix=f"slice(sort_array({ranks_expr}), 1, int(size(tokens) * {100 - min_percent}L div 100) + 1)",
    )
    min_bucket, max_bucket = (
        f"int(log2(greatest({n}, 1) + 0.5))"
        for n in (f"size * {min_percent}L div 100", "size")
    )
    exploded_df = with_columns(
        signatures_df, class_no=f"explode(sequence({min_bucket}, {max_bucket}))"
    ).selectExpr(
        "*", "posexplode(slice(prefix, 1, size - (1 << class_no) + 1)) AS (place, rank)"
    )
    return project(
        exploded_df,
        token="hash(rank, class_no)",
        size="size",
        bits0="either ^ bits1",
        bits1="bits1",
        position=f"IF(rank >> 32 >= {hot_threshold}, -1, place)",
        id="id",
    )


def _candidate_pair_condition(min_percent: int) -> str:
    """Build a SQL predicate for whether postings ``a`` and ``b`` can be the first common token of two similar sets.

    Each filter gives an upper bound on the overlap, which must be at least t / (1 + t) of the combined set sizes.
    """
    min_overlap = f"{min_percent}L * (a.size + b.size)"
    scale = f"{100 + min_percent}L"
    hamming_distance = "bit_count(a.bits0 ^ b.bits0) + bit_count(a.bits1 ^ b.bits1)"
    bitmap_filter = (
        f"{100 - min_percent}L * (a.size + b.size) >= {scale} * ({hamming_distance})"
    )
    length_filter = f"{scale} * least(a.size, b.size) >= {min_overlap}"
    positional_filter = (
        f"{scale} * least(a.size - a.position, b.size - b.position) >= {min_overlap}"
    )
    return f"a.token = b.token AND {bitmap_filter} AND {length_filter} AND {positional_filter}"


def _filter_candidate_postings(
    sets: DataFrame, rarity: DataFrame, min_percent: int
) -> DataFrame:
    """Return the postings that form a candidate pair with a posting from another set.

    A semi-join processes all postings for a key in one task. To avoid skew, each hot-token posting is salted
    with its own ID and passes the filter by matching itself.
    """
    toggle_salt_expr = "token ^ IF(position < 0, hash(id), 0)"
    salted_df = with_columns(
        _build_prefix_postings(sets, rarity, min_percent), token=toggle_salt_expr
    )
    # The condition must reference the columns in schema order for both sides to reuse the same shuffle.
    join_condition = F.expr(
        f"{_candidate_pair_condition(min_percent)} AND (a.id != b.id OR a.position < 0)"
    )
    candidates_df = salted_df.alias("a").join(
        salted_df.alias("b").hint("merge"), join_condition, "semi"
    )
    return with_columns(candidates_df, token=toggle_salt_expr)


def _find_duplicate_ids(
    candidates_df: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify the candidate postings and return the ``id`` of each set that is similar to an earlier one."""
    join_condition = F.expr(
        f"{_candidate_pair_condition(min_percent)} AND (b.doc < a.doc OR (b.doc = a.doc AND b.spot < a.spot))"
    )
    overlap_expr = f"{100 + min_percent}L * size(array_intersect(tokens, others))"

    def find_matching_ids(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        pairs_df = project(
            probe_df.alias("a").join(index_df.alias("b"), join_condition),
            id="a.id",
            other="b.id",
        ).distinct()
        pairs_df = attach(pairs_df, sets.select("id", "tokens"), ["id"])
        pairs_df = attach(
            pairs_df, project(sets, other="id", others="tokens"), ["other"]
        )
        return pairs_df.filter(
            f"{overlap_expr} >= {min_percent}L * (size(tokens) + size(others))"
        ).select("id")

    postings_df = checkpoint_to_storage(
        candidates_df.join(sets.select("id", *_POSITION_COLUMNS), "id")
    )
    earliest_aggs = {
        name: f"min_by({name}, doc)" for name in postings_df.columns if name != "token"
    }
    matched_df = _ids(
        find_matching_ids(
            postings_df,
            checkpoint_to_storage(aggregate(postings_df, ["token"], **earliest_aggs)),
        )
    )
    return union(
        [
            matched_df,
            find_matching_ids(postings_df.join(matched_df, "id", "anti"), postings_df),
        ]
    )
