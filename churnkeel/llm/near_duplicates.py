"""Group near-duplicate documents with HyperMinHash LSH, verifying candidate pairs by exact Jaccard similarity.

Documents with identical shingle sets collapse into one node. Nodes that match on a band of registers share a
bucket, and any two in a bucket are a candidate pair. Only connected components matter, so most pairs are skipped:

1. Each node is compared with the anchor (most central node) of each of its buckets, which connects clusters of copies.
2. If a bucket still spans several components, all cross-component pairs are compared, so no connection is missed.

Both steps split their groups into tiles of bounded size, and each tile emits only edges that merge components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from churnkeel.llm.components import connected_components
from churnkeel.llm.frames import (
    DOCUMENT_KEY,
    attach,
    nest_columns,
    unnest_columns,
    checkpoint_to_storage,
    checkpoint_compacted,
)
from churnkeel.llm.hyperminhash import (
    BAND_REGISTERS,
    BANDS,
    estimate_jaccard,
    jaccard_lower_bound,
    build_shingle_sets,
    sketch,
)
from churnkeel.llm.words import Words, iter_text_slices
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.lineage import spread
from churnkeel.plans.tasks import pickle_module_by_value

# Approximate number of shingles per side of a tile (4 MB). Each node counts as at least 2,048 shingles.
BLOCK_SHINGLES = 2**19
_NODE_SHINGLES = 2048

pickle_module_by_value(__name__)


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``) and ``kept`` (true for that document).

    Two texts are connected if their sets of ``shingle_words``-word shingles, after ASCII lowercasing, have a Jaccard
    similarity of at least ``min_percent``. The LSH bands are tuned for thresholds of 80 and above. Texts are never
    truncated, and shingles are compared by their 64-bit hashes.

    A text with fewer words forms a single shingle. A text that is null or has no words matches nothing and is kept.
    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text are treated
    as one document and all get the same result.
    """
    if not 80 <= min_percent <= 100:
        raise ValueError("min_percent must be from 80 to 100")
    texts = project(spread(docs.select("doc_id", "text")), "text", key=DOCUMENT_KEY)
    sketches = checkpoint_to_storage(_compute_sketches(texts, shingle_words))
    distinct_sets = aggregate(
        sketches.filter("size > 0"), ["digest", "size", "sketch"], key="min(key)"
    )
    nodes = checkpoint_to_storage(
        with_columns(distinct_sets, node="monotonically_increasing_id()")
    )
    members = checkpoint_compacted(_find_bucket_collisions(nodes))
    candidates = nodes.join(members.select("node").distinct(), "node")
    node_shingles = checkpoint_to_storage(
        _compute_node_shingles(attach(texts, candidates, ["key"]), shingle_words)
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        tiles = attach(
            _assign_tiles(checkpoint_to_storage(groups), block_shingles),
            node_shingles,
            ["node"],
        ).groupBy("group", "low", "high")
        return checkpoint_compacted(
            tiles.applyInArrow(
                lambda tile: _link_tile(tile, min_percent), "a long, b long"
            )
        )

    anchored = checkpoint_to_storage(_with_anchors(members))
    components = connected_components(find_edges(_group_by_anchor(anchored)))
    cross_edges = find_edges(
        _group_across_components(anchored.filter("node != anchor"), components)
    )
    if not cross_edges.isEmpty():
        components = connected_components(
            union([project(components, a="node", b="component"), cross_edges])
        )

    labelled = _with_component(nodes.select("node", "digest", "key"), components)
    canonical_keys = attach(
        labelled, aggregate(labelled, ["component"], first="min(key)"), ["component"]
    )
    distinct_docs = sketches.select("key", "size", "digest").distinct()
    results = attach(
        distinct_docs, canonical_keys.select("digest", "first"), ["digest"], "left"
    )
    return unnest_columns(
        attach(nest_columns(docs, key=DOCUMENT_KEY), results, ["key"]),
        n_shingles="size",
        component_id="coalesce(first, key).id",
        kept="coalesce(first, key) = key",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return one unchanged row per :func:`group_near_duplicates` group, also removing exact duplicates."""
    grouped = group_near_duplicates(nest_columns(docs, "doc_id", "text"), **options)
    canonical_docs = unnest_columns(grouped.filter("kept"))
    return unnest_columns(
        nest_columns(canonical_docs, key=DOCUMENT_KEY).dropDuplicates(["key"])
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in iter_text_slices(batches):
        yield batch, build_shingle_sets(
            Words.of(pc.ascii_lower(batch["text"])), shingle_words
        )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's ``key`` with the ``size``, 128-bit ``digest`` and ``sketch`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_batches(batches, shingle_words):
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": [
                        sketch(shingles).tobytes() if len(shingles) else b""
                        for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {dict(texts.dtypes)['key']}, size long, digest binary, sketch binary",
    )


def _compute_node_shingles(candidates: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``sketch`` and full set of ``shingles`` for each ``node``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_batches(batches, shingle_words):
            yield batch.select(["node", "sketch"]).append_column(
                "shingles", [shingles.tobytes() for shingles in shingle_sets]
            )

    texts = candidates.select("node", "sketch", "text").distinct()
    return texts.mapInArrow(
        shingle_batches, "node long, sketch binary, shingles binary"
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return each member's ``node`` and ``size`` for every ``bucket`` with a member count (``crowd``) above one."""
    registers = f"substring(sketch, band * {BAND_REGISTERS} + 1, {BAND_REGISTERS})"
    bands = with_columns(nodes, band=f"explode(sequence(0, {BANDS - 1}))")
    members = project(
        bands,
        "node",
        "size",
        bucket=f"(xxhash64({registers}) div {2 * BANDS}) * {BANDS} + band",
    )
    return attach(
        members,
        checkpoint_to_storage(
            aggregate(members, ["bucket"], crowd="count(*)").filter("crowd > 1")
        ),
        ["bucket"],
    )


def _with_anchors(members: DataFrame) -> DataFrame:
    """Add each bucket's ``anchor``: the member with the largest sum of bucket sizes, often the original document."""
    with_centrality = members.join(
        aggregate(members, ["node"], company="sum(crowd)"), "node"
    )
    anchors = aggregate(
        with_centrality, ["bucket"], anchor="max(struct(company, node)).node"
    )
    return attach(members, anchors, ["bucket"]).drop("crowd")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        df.join(components, "node", "left"), component="coalesce(component, node)"
    )


def _group_by_anchor(anchored: DataFrame) -> DataFrame:
    """Build one group per anchor. Non-anchor members are marked ``settled`` and not compared with each other."""
    groups = project(
        anchored,
        "node",
        "size",
        group="anchor",
        component="node",
        settled="node != anchor",
        band="0",
    )
    return groups.distinct()


def _group_across_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build one group per multi-component bucket, marking members of its largest component as ``settled``."""
    labelled = _with_component(members, components)
    component_sizes = aggregate(labelled, ["bucket", "component"], n="count(*)")
    bucket_stats = aggregate(
        component_sizes,
        ["bucket"],
        parts="count(*)",
        largest="max(struct(n, component)).component",
    )
    return project(
        attach(labelled, bucket_stats.filter("parts > 1"), ["bucket"]),
        "node",
        "size",
        "component",
        group="bucket",
        settled="component = largest",
        band=f"int(pmod(bucket, {BANDS}))",
    )


def _assign_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group into blocks and replicate each ``block`` to the tiles (``low``, ``high``) that need it.

    Unsettled blocks are numbered first and paired with every block. Settled blocks are paired only with unsettled ones.
    """
    node_weight = f"greatest(size, {_NODE_SHINGLES})"
    counts = aggregate(
        groups,
        ["group"],
        unsettled="count_if(NOT settled)",
        front=f"ceil(sum(IF(settled, 0, {node_weight})) / {block_shingles})",
        back=f"ceil(sum(IF(settled, {node_weight}, 0)) / {block_shingles})",
    )
    partitioned = with_columns(
        attach(
            groups, with_columns(counts, front="least(front, unsettled)"), ["group"]
        ),
        block="IF(settled, front + pmod(xxhash64(node), back), pmod(xxhash64(node), front))",
    )
    block_pairs = with_columns(
        partitioned, other="explode(sequence(0, IF(settled, front, front + back) - 1))"
    )
    required_pairs = block_pairs.filter("block != other OR unsettled > 1")
    return project(
        required_pairs,
        "group",
        "band",
        "block",
        "node",
        "component",
        low="least(block, other)",
        high="greatest(block, other)",
    )


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return verified edges between the two blocks of a tile, omitting those that would not merge components."""
    nodes, blocks, labels = (
        tile[name].to_numpy().copy() for name in ("node", "block", "component")
    )
    low, high, band = (tile[name][0].as_py() for name in ("low", "high", "band"))
    registers = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), BANDS, -1
    )
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    right_indices = np.flatnonzero(blocks == high)
    edges = []
    for i in np.flatnonzero(blocks == low):
        candidates = right_indices[
            (labels[right_indices] != labels[i]) & ((low != high) | (right_indices > i))
        ]
        register_matches = registers[candidates] == registers[i]
        is_likely = estimate_jaccard(
            register_matches.sum((1, 2)), sizes[i], sizes[candidates]
        ) >= jaccard_lower_bound(min_percent / 100)
        # Verify each pair only in its first matching band to avoid duplicate comparisons.
        for j in candidates[is_likely][
            ~register_matches[is_likely, :band].all(2).any(1)
        ]:
            if labels[j] != labels[i] and _meets_jaccard_threshold(
                shingle_sets[i], shingle_sets[j], min_percent
            ):
                labels[labels == labels[j]] = labels[i]
                edges.append((nodes[i], nodes[j]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
