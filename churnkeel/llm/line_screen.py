"""NumPy implementation of the prefix, length, positional and bitmap filters for line deduplication.

Like the SQL version in :mod:`churnkeel.llm.line_dedup`, it has no false negatives, but it costs half as much:
postings are shuffled in blocks, sorted once, and compared only when they share a token and have similar lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnkeel.functions.sql import ddl
from churnkeel.plans.tasks import pickle_module_by_value

POSTINGS_PER_TASK = 500_000
# Tokens with at least this many postings bypass the filters, to avoid pairwise comparison of large line clusters.
MAX_COMPARED = 2048
_BATCH_TOKENS = 2**20
_POSTING_COLUMNS = {
    "token": "int",
    "size": "int",
    "position": "int",
    "bits0": "bigint",
    "bits1": "bigint",
    "id": "bigint",
}
_POSTING_DTYPE = np.dtype(
    [
        (name, "i4" if sql_type == "int" else "i8")
        for name, sql_type in _POSTING_COLUMNS.items()
    ]
)

pickle_module_by_value(__name__)


def screen_sets(sets: DataFrame, rarity: DataFrame, min_percent: int) -> DataFrame:
    """Return the postings that form a candidate pair with a posting from another set.

    Hot-token postings are spread across partitions and always pass.
    """
    raw_levels, total_tokens, hot_threshold = rarity.select(
        "levels", "total", "crowded"
    ).first()
    levels = np.array(raw_levels, np.uint8)
    num_partitions = 1 + total_tokens * (105 - min_percent) // 100 // POSTINGS_PER_TASK

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_size = max(
                1, len(batch) * _BATCH_TOKENS // len(batch["tokens"].flatten())
            )
            for start in range(0, len(batch), chunk_size):
                postings = _build_prefix_postings(
                    batch.slice(start, chunk_size), levels, hot_threshold, min_percent
                )
                partition_ids = (
                    np.where(
                        postings["position"] < 0, postings["id"], postings["token"]
                    )
                    % num_partitions
                )
                order = np.argsort(partition_ids)
                unique_partition_ids, starts = np.unique(
                    partition_ids[order], return_index=True
                )
                blocks = [
                    block.tobytes()
                    for block in np.split(postings.take(order), starts[1:])
                ]
                yield pa.record_batch({"part": unique_partition_ids, "block": blocks})

    blocks_df = (
        sets.filter("size(tokens) > 0")
        .select("id", "tokens")
        .mapInArrow(partition_postings, "part long, block binary")
    )
    return blocks_df.groupBy("part").applyInArrow(
        lambda part: _filter_candidate_postings(part, min_percent),
        ddl(_POSTING_COLUMNS),
    )


def _build_prefix_postings(
    sets: pa.RecordBatch, rarity: np.ndarray, crowded: int, min_percent: int
) -> np.ndarray:
    """Build one posting for each prefix position and each log2 bucket that a match's overlap could fall into."""
    tokens = sets["tokens"].flatten().to_numpy().view(np.uint64)
    sizes = np.diff(sets["tokens"].offsets).astype(int)
    starts = np.cumsum(sizes) - sizes
    row_indices = np.arange(len(sizes))
    bit_masks = 1 << (tokens & 63)
    combined_bits, bits1 = (
        np.bitwise_xor.reduceat(masks, starts)
        for masks in (bit_masks, bit_masks * (tokens >> 63))
    )
    levels = rarity[tokens.view(np.int64) & (len(rarity) - 1)].astype(np.uint64)
    ranks = np.sort(
        np.repeat(row_indices << 40, sizes).view(np.uint64)
        | (levels << 32)
        | (tokens >> 32)
    )

    set_indices, positions = _repeat_indices(sizes * (100 - min_percent) // 100 + 1)
    min_buckets = np.frexp(np.maximum(sizes * min_percent // 100, 1))[1][set_indices]
    prefix_indices, bucket_offsets = _repeat_indices(
        np.frexp(sizes[set_indices] - positions)[1] - min_buckets + 1
    )
    set_indices, positions = set_indices[prefix_indices], positions[prefix_indices]
    prefix_ranks = ranks[starts[set_indices] + positions]
    keys = prefix_ranks.astype(np.int32) ^ (
        min_buckets[prefix_indices] + bucket_offsets
    )
    positions = np.where((prefix_ranks >> 32) % 256 < crowded, positions, -1)
    set_columns = (
        column.view(np.int64)[set_indices]
        for column in (combined_bits ^ bits1, bits1, sets["id"].to_numpy())
    )
    return np.rec.fromarrays(
        [keys, sizes[set_indices], positions, *set_columns], _POSTING_DTYPE
    ).view(np.ndarray)


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, along with the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _filter_candidate_postings(part: pa.Table, min_percent: int) -> pa.Table:
    """Return the candidate postings in one partition.

    Postings are sorted by token and size, and each is compared with its successors until the length filter fails.
    """
    postings = np.frombuffer(b"".join(part["block"].to_pylist()), _POSTING_DTYPE)
    postings = postings.take(
        np.argsort((postings["token"].astype(int) << 31) | postings["size"])
    )
    token, size, position, bits0, bits1, _ = (
        postings[name].astype(int) for name in _POSTING_COLUMNS
    )
    suffix_size = size - position
    bits0 = bits0.view(np.uint64)
    bits1 = bits1.view(np.uint64)
    counts = np.searchsorted(token, token, "right") - np.searchsorted(token, token)
    is_candidate = (counts >= MAX_COMPARED) | (position < 0)

    max_size = np.minimum(size * 100 // min_percent, 2**31 - 1)
    ends = np.searchsorted((token << 31) | size, (token << 31) | max_size, "right")
    a, offset = np.flatnonzero(~is_candidate), 1
    while len(a := a[a + offset < ends[a]]):
        b, offset = a + offset, offset + 1
        hamming_distance = np.bitwise_count(bits0[a] ^ bits0[b]) + np.bitwise_count(
            bits1[a] ^ bits1[b]
        )
        bitmap_matches = np.flatnonzero(
            (100 - min_percent) * (size[a] + size[b])
            >= (100 + min_percent) * hamming_distance.astype(int)
        )
        left, right = a[bitmap_matches], b[bitmap_matches]
        positional_mask = (100 + min_percent) * np.minimum(
            suffix_size[left], suffix_size[right]
        ) >= min_percent * (size[left] + size[right])
        is_candidate[left[positional_mask]] = is_candidate[right[positional_mask]] = (
            True
        )
    return pa.table({name: postings[name][is_candidate] for name in _POSTING_COLUMNS})
