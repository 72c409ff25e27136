"""Best-fit packing of token pieces into sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing can run on counts (Krell et al., 2021). The
sizes of its input and plan are bounded by the sequence length, regardless of corpus size. Each piece is then
assigned to a slot by joining on its rank among pieces of the same length.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkeel.llm.frames import (
    nest_columns,
    unnest_columns,
    with_shuffled_cumsum,
    checkpoint_to_storage,
)
from churnkeel.plans.frames import aggregate, create_local_df, project

_SLOT_SCHEMA = dict.fromkeys(
    (
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ),
    "bigint",
)


class Layout(NamedTuple):
    """A count of ``sequences`` with the same ``runs`` of (length, piece count) and remaining capacity ``room``."""

    room: int
    sequences: int
    runs: tuple[tuple[int, int], ...]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Compute the best-fit-decreasing layouts for ``histogram[length]`` pieces of each length.

    A sequence that receives a piece remains the best fit as long as the next piece fits, so whole groups of
    sequences are filled at once. Each length adds at most two layouts.
    """
    layouts = [Layout(capacity, sum(histogram.values()), ())]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = layouts.pop(bisect.bisect_left(layouts, (length,)))
            per_sequence = min(best_fit.room // length, remaining)
            n_filled = min(best_fit.sequences, remaining // per_sequence)
            bisect.insort(
                layouts,
                Layout(
                    best_fit.room - per_sequence * length,
                    n_filled,
                    (*best_fit.runs, (length, per_sequence)),
                ),
            )
            if n_filled < best_fit.sequences:
                bisect.insort(
                    layouts, best_fit._replace(sequences=best_fit.sequences - n_filled)
                )
            remaining -= per_sequence * n_filled
    return [layout for layout in layouts if layout.runs]


def _slots(layouts: list[Layout]) -> Iterator[dict[str, int]]:
    """Yield the rank range, starting sequence and starting offset for each run of each layout."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * layout.sequences,
            )
            yield dict(
                zip(
                    _SLOT_SCHEMA,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += per_sequence * length
        sequence_id += layout.sequences


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, filling each sequence contiguously from offset 0.

    Pieces of equal length are assigned in shuffled order, which mixes sources and spreads out duplicates.
    Duplicate rows each get a slot. A row whose length is null or not positive uses no capacity and gets nulls.
    A length over ``capacity`` raises ``ValueError``; :func:`churnkeel.llm.tokenizing.tokenize_pieces` never emits one.
    """
    nested = checkpoint_to_storage(
        nest_columns(
            pieces,
            length="bigint(length)",
            draw="xxhash64(monotonically_increasing_id())",
        )
    )
    non_empty = nested.filter("length > 0")
    lengths = project(non_empty, length=f"least(length, {capacity + 1})")
    histogram = dict(aggregate(lengths, ["length"], n="count(*)").collect())
    if capacity + 1 in histogram:
        raise ValueError(f"pieces must not be longer than the capacity of {capacity}")
    slots = F.broadcast(
        create_local_df(
            pieces.sparkSession, _slots(plan_layouts(histogram, capacity)), _SLOT_SCHEMA
        )
    )

    ranked = project(
        with_shuffled_cumsum(non_empty, "length", "draw", "1L"),
        "row",
        "length",
        rank="through - 1",
    )
    packed = unnest_columns(
        ranked.join(slots, "length").filter("rank >= first_rank AND rank < end_rank"),
        sequence_id="first_sequence + (rank - first_rank) div per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    empty = nested.filter("length IS NULL OR length <= 0")
    return packed.union(
        unnest_columns(empty, sequence_id="bigint(NULL)", offset="bigint(NULL)")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``offsets`` where attention must reset."""
    grouped = aggregate(
        packed.dropna(subset="sequence_id"),
        ["sequence_id"],
        parts="collect_list(struct(offset, ids))",
    )
    concat_expr = (
        "aggregate(sort_array(parts).ids, binary(''), (head, ids) -> concat(head, ids))"
    )
    return project(
        grouped, "sequence_id", ids=concat_expr, offsets="sort_array(parts.offset)"
    )
