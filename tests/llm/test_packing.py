import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnkeel.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from churnkeel.llm.queries import VOCABULARY, packed_pieces
from churnkeel.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    make_frame,
    with_colliding_columns,
)
from tests.support import read_pandas


def brute_force_remaining_capacities(lengths, capacity: int) -> list[int]:
    """Pack chunks one at a time with best-fit decreasing and return the sorted remaining bin capacities."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if best_fit := min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=0,
        ):
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return sorted(remaining_capacities)


def brute_force_chunks(rows, vocabulary: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            chunks[doc_id, start // capacity, start, len(chunk), chunk.tobytes()] += 1
    return chunks


def get_remaining_capacities(packed_rows, capacity: int) -> list[int]:
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return sorted(capacity - length for length in sequence_lengths.values())


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    remaining_capacities = [
        layout.room
        for layout in plan_layouts(histogram, 40)
        for _ in range(layout.sequences)
    ]
    assert remaining_capacities == brute_force_remaining_capacities(
        Counter(histogram).elements(), 40
    )


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(plan_layouts({length: 10**12 // length for length in range(1, 4097)}, 4096))
        <= 2 * 4096
    )


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u0301",
        "e",
        "İ",
        "ΟΣ",
        "'s",
        "42",
        "?!",
        "😀",
        "한",
        "\u0344",
        "<|endoftext|>",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(1500)
    ]
    rows += [
        (None, "no id"),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
        (-3, make_random_text(rng, 40_000)),
    ]
    chunks_df = tokenize_pieces(
        with_colliding_columns(documents(spark, rows)),
        resolve_tokenizer_path(vocabulary),
        end_id=1,
        capacity=32,
    )
    assert Counter(map(tuple, chunks_df.collect())) == brute_force_chunks(
        rows, vocabulary, 32
    )


def test_packs_each_chunk_exactly_once_including_duplicates(spark):
    rng = random.Random(2)
    rows = [
        (length, rng.randbytes(4 * length))
        for length in rng.choices(range(1, 33), k=300)
    ] + [(3, b"same and so.")] * 200
    packed_df = pack_pieces(
        with_colliding_columns(
            make_frame(
                spark, [*rows, (0, b""), (None, None)], length="int", ids="binary"
            )
        ),
        32,
    )
    packed_rows = packed_df.where("sequence_id IS NOT NULL").collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert packed_df.count() == len(rows) + 2 and get_remaining_capacities(
        packed_rows, 32
    ) == brute_force_remaining_capacities([length for length, _ in rows], 32)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert_colliding_columns_preserved(packed_rows)


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert pack_pieces(
        tokenize_pieces(
            documents(spark, []), resolve_tokenizer_path(VOCABULARY), end_id=1
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(make_frame(spark, [(9,)], length="int"), 8)


def test_sample_documents_are_packed_by_best_fit(spark, small):
    docs_pdf = read_pandas(small, "documents")
    packed_rows = packed_pieces(spark, small).collect()
    expected = {
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in brute_force_chunks(
            zip(docs_pdf.doc_id, docs_pdf.text), VOCABULARY, 4096
        )
    }
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert get_remaining_capacities(
        packed_rows, 4096
    ) == brute_force_remaining_capacities([row.length for row in packed_rows], 4096)
