"""Predefined queries, ``query(spark, data_dir)``, that run each corpus operator on its full input table."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import literal
from churnkeel.llm.frames import attach
from churnkeel.llm.line_dedup import dedup_lines
from churnkeel.llm.mixing import assign_cyclic_weights, mix_sources
from churnkeel.llm.near_duplicates import group_near_duplicates
from churnkeel.llm.neighbours import find_nearest_neighbours
from churnkeel.llm.packing import pack_pieces
from churnkeel.llm.personal_data import (
    DISCOVERED_KIND,
    PII_PATTERNS,
    find_personal_data,
)
from churnkeel.llm.quality_rules import apply_quality_rules, compute_text_stats
from churnkeel.llm.site_templates import extract_main_text
from churnkeel.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from churnkeel.llm.toxicity import fit_toxicity
from churnkeel.llm.url_filters import URL_PATH, Rule, filter_urls
from churnkeel.llm.words import word_count
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.sources.tables import table_path

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (word bigrams, similarity threshold 0.8) and flag the one kept per group."""
    grouped = group_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=2, min_percent=80
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels in the 20% ``held_out`` split are excluded from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, load(spark, data_dir, "labels").filter(f"NOT {_IS_HELD_OUT}")
    )
    return project(
        model.score(docs),
        "doc_id",
        held_out=_IS_HELD_OUT,
        score="score",
        predicted="int(score >= 0.5)",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines in the corpus and report each document's removed line numbers."""
    deduplicated = dedup_lines(
        load(spark, data_dir, "documents").select("doc_id", "text"), min_percent=80
    )
    return with_columns(deduplicated, n_removed="bigint(size(removed_lines))")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    The trailing number in a page's path is its ``doc_id``. A page is bad if that document is labelled
    toxic or low quality; ``bad`` is null if the document is unlabelled.
    """
    doc_id_expr = f"try_cast(regexp_extract({URL_PATH}, {literal(r'/([0-9]+)(/|[.]html)?$')}, 1) AS bigint)"
    pages = project(
        load(spark, data_dir, "pages"), "page_id", "url", doc_id=doc_id_expr
    )
    is_bad = "max(greatest(quality = 0, toxic = 1))"
    doc_labels = aggregate(
        load(spark, data_dir, "labels").dropna(subset="doc_id"), ["doc_id"], bad=is_bad
    )
    return filter_urls(attach(pages, doc_labels, ["doc_id"], "left"), URL_RULES).drop(
        "url", "doc_id", "bad"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed training sequences, with a checksum in place of its token ids."""
    docs = load(spark, data_dir, "documents")
    pieces = tokenize_pieces(
        docs,
        resolve_tokenizer_path(VOCABULARY),
        end_id=END_OF_DOCUMENT,
        capacity=SEQUENCE_TOKENS,
    )
    return pack_pieces(
        with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts per known format, a hash of those spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    return project(
        find_personal_data(load(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
            for kind in PII_PATTERNS
        },
        base_sha256=f"sha2({format_spans(f'filter(spans, s -> s.kind != {literal(DISCOVERED_KIND)})')}, 256)",
        spans=format_spans("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its site template removed."""
    extracted = extract_main_text(
        load(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    text_stats = compute_text_stats(
        load(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(text_stats.drop("text")).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with up to three epochs per source."""
    docs = project(
        load(spark, data_dir, "documents"), "doc_id", "source", size=word_count("text")
    )
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    ).drop("source")
