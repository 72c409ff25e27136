"""Mix data sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents that may be repeated for several epochs. A document copy has the
virtual finish time (cumulative tokens of its source) / (source weight). All copies are range-sorted by finish
time and truncated at the token budget. Any prefix of this order is itself a fair mix, and when a small source
is exhausted, its share is redistributed to the other sources by weight.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal
from churnkeel.llm.frames import (
    attach,
    nest_columns,
    unnest_columns,
    with_shuffled_cumsum,
    checkpoint_to_storage,
)
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import Lookup
from churnkeel.plans.ordering import with_row_number, running_totals


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return a ``weight`` for each ``source``, assigned round-robin in code point order with nulls last."""
    sources_df = with_row_number(
        checkpoint_to_storage(docs.select("source").distinct()),
        [],
        ["source IS NULL", "coalesce(source, '')"],
        "place",
    )
    weights_expr = literal([float(weight) for weight in weights])
    return project(
        sources_df,
        "source",
        weight=f"{weights_expr}[int((place - 1) % {len(weights)})]",
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, given its ``doc_id``, ``source`` and ``size`` in tokens.

    The token budget is ``budget_share`` of the total size, and ``weights_df`` gives each ``source`` a ``weight``.
    Adds ``source_size``; ``target``, the source's weighted share of the budget, capped at ``max_epochs`` times its
    size; ``taken``, the number of tokens sampled from the document; and ``mix_offsets``, the offset of each sampled
    copy in the mixed token stream. Documents are never split, so a source can miss its target by about one
    document. The budget is never exceeded.

    A null source is treated as a regular source, and a null size as 0. Documents of size 0 and sources without a
    positive weight are never sampled. Duplicate rows and rows without an ID count as separate documents. Ties in
    finish time are broken by a seeded hash of ID, source and size, so results are deterministic except among rows
    that match on all three.
    """
    nested_df = checkpoint_to_storage(
        nest_columns(
            docs,
            number="monotonically_increasing_id()",
            queue="struct(source)",
            size="greatest(bigint(size), 0)",
            draw=f"xxhash64({seed}, doc_id, source, size)",
        )
    )
    source_weights_df = aggregate(
        project(weights_df, "weight", queue="struct(source)"),
        ["queue"],
        weight="double(max(weight))",
    )
    source_sizes_df = attach(
        aggregate(nested_df, ["queue"], source_size="sum(size)"),
        source_weights_df,
        ["queue"],
        "left",
    )
    source_lookup = Lookup.stored(
        with_columns(source_sizes_df, weight="greatest(nanvl(weight, 0), 0)")
    )
    budget = budget_share * (
        aggregate(source_lookup.frame, [], total="sum(source_size)").first().total or 0
    )

    queued_df = _salt_duplicate_rows(
        nested_df.filter("size > 0").select("number", "queue", "size", "draw")
    )
    weighted_df = source_lookup.attach(
        with_shuffled_cumsum(queued_df, "queue", "draw", "size"), ["queue"]
    ).filter("weight > 0")
    copies_df = with_columns(
        weighted_df, epoch=f"explode(sequence(0, {max_epochs - 1}))"
    )
    finish_times_df = checkpoint_to_storage(
        project(
            copies_df,
            "number",
            "size",
            "draw",
            finish="(epoch * source_size + through) / weight",
        )
    )
    stream_df = running_totals(
        finish_times_df, [], ["finish", "draw"], ["size"]
    ).filter(f"size_through <= {literal(budget)}")
    offsets_df = aggregate(
        stream_df, ["number"], offsets="sort_array(collect_list(size_through - size))"
    )

    tokens_per_weight = literal(
        _solve_tokens_per_weight(source_lookup.frame, budget, max_epochs)
    )
    return unnest_columns(
        with_columns(
            source_lookup.attach(nested_df, ["queue"]).join(
                offsets_df, "number", "left"
            ),
            offsets="coalesce(offsets, array())",
        ),
        "size",
        "source_size",
        target=f"IF(weight > 0, least({max_epochs}D * source_size, {tokens_per_weight} * weight), 0D)",
        taken="size * size(offsets)",
        mix_offsets="offsets",
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Return one row per document copy sampled by :func:`mix_sources`. Read the result in ``mix_offset`` order."""
    return with_columns(mixed_df, mix_offset="explode(mix_offsets)").drop("mix_offsets")


def _salt_duplicate_rows(df: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash with each row's occurrence number so that duplicates neither cluster nor cause skew."""
    numbered_df = with_shuffled_cumsum(df, "draw", "xxhash64(number)", "1L")
    return checkpoint_to_storage(
        with_columns(numbered_df, draw="xxhash64(draw, through)").drop("through")
    )


def _solve_tokens_per_weight(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> float:
    """Return the tokens per unit of weight at which the targets sum to the budget, or infinity if they never do."""
    tokens_per_weight = 0.0
    while True:
        is_capped = (
            f"{max_epochs} * source_size <= {literal(tokens_per_weight)} * weight"
        )
        capped_tokens, uncapped_weight = aggregate(
            sources_df.filter("weight > 0"),
            [],
            used=f"sum(IF({is_capped}, {max_epochs} * source_size, 0))",
            weight=f"double(sum(CAST(IF({is_capped}, 0, weight) AS decimal(38, 18))))",
        ).first()
        if not uncapped_weight:
            return math.inf
        if (
            next_estimate := (budget - capped_tokens) / uncapped_weight
        ) <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate
