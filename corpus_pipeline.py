"""Convert raw documents into packed training sequences using the ``churnkeel.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnkeel.llm.frames import nest_columns, unnest_columns, checkpoint_result
from churnkeel.llm.line_dedup import dedup_lines
from churnkeel.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from churnkeel.llm.near_duplicates import drop_near_duplicates
from churnkeel.llm.packing import pack_pieces
from churnkeel.llm.quality_rules import apply_quality_rules, compute_text_stats
from churnkeel.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    VOCABULARY,
    load,
)
from churnkeel.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from churnkeel.llm.words import WORD_PATTERN, word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    stats_df = compute_text_stats(nest_columns(docs, "text", "lang", "source"))
    return unnest_columns(apply_quality_rules(stats_df.drop("text")).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    ``n_chars`` is recomputed. Duplicate rows and texts that were already null or empty are kept.
    """
    deduplicated_df = dedup_lines(nest_columns(docs, "doc_id", "text"), min_percent=80)
    return unnest_columns(
        deduplicated_df.filter(f"size(removed_lines) = 0 OR text RLIKE {WORD_PATTERN}"),
        "text",
        n_chars="bigint(length(text))",
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and one copy of duplicate rows. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each. Documents with no words are dropped."""
    word_counts_df = nest_columns(docs, "doc_id", "source", size=word_count("text"))
    return unnest_columns(
        explode_copies(
            mix_sources(
                word_counts_df,
                assign_cyclic_weights(docs, SOURCE_WEIGHTS),
                max_epochs=3,
            )
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with token ``ids`` and sequence position. Null text counts as empty."""
    chunks_df = tokenize_pieces(
        docs,
        resolve_tokenizer_path(VOCABULARY),
        end_id=END_OF_DOCUMENT,
        capacity=SEQUENCE_TOKENS,
    )
    packed_df = pack_pieces(chunks_df, SEQUENCE_TOKENS)
    return packed_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to the shared folder."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
