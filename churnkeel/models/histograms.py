"""Executor-side boosting routines: feature binning, tree traversal, and residual aggregation by node and bin."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from churnkeel.models.forest import input_columns
from churnkeel.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A tree is an array of nodes. A row is routed to node ``left + 1`` if low < its value in ``column`` <= high,
# and to ``left`` otherwise. A leaf's ``left`` points to itself and its range is empty. ``value`` is in log-odds.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("column", "left", "depth", "split")]
    + [(name, "f8") for name in ("low", "high", "value", "rows", "gain")]
)
# Bins by column, labels, sampling hashes, and each fit's log-odds as of the last checkpoint.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, Mapping[int, np.ndarray]]

_CHUNK_ROWS = 1024
_CHUNKS_PER_BLOCK = 64
_TOP_NODES = 63
_OBJECT_COUNT_THRESHOLD = 20_000
_RETAINED_BYTES = 30 << 20
# Maximum cells in a multi-column joint histogram, and minimum rows per node for one to be worthwhile.
_JOINT_CELLS = 4096
_JOINT_ROWS = 8192


class HistogramRequest(NamedTuple):
    """A request for histograms of ``nodes`` in a fit's current ``tree``. ``recent`` trees are not yet applied to blocks."""

    fit: int
    recent: Sequence[np.ndarray]
    tree: np.ndarray
    nodes: np.ndarray
    stir: int
    subsample: float


def bin_rows(
    edges: Sequence[np.ndarray], record: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin numeric features and serialize rows into binary chunks. Trailing category indices are left unchanged."""
    for batch in filter(len, batches):
        columns, rows = input_columns(batch["inputs"]), np.empty(len(batch), record)
        numeric_bins = [
            column_edges.searchsorted(column)
            for column_edges, column in zip(edges, columns)
        ]
        rows["bins"] = np.array(
            [*numeric_bins, *columns[len(edges) :]], record["bins"].base
        ).T
        rows["label"], rows["draw"] = (
            batch["label"].to_numpy(),
            batch["draw"].to_numpy(),
        )
        chunks = [
            rows[start : start + _CHUNK_ROWS].tobytes()
            for start in range(0, len(rows), _CHUNK_ROWS)
        ]
        yield pa.record_batch({"piece": chunks})


def to_blocks(record: np.dtype, pieces: Iterable[Row]) -> Iterator[Block]:
    for chunks in batched(pieces, _CHUNKS_PER_BLOCK):
        rows = np.frombuffer(b"".join(row.piece for row in chunks), record)
        yield rows["bins"].T.copy(), rows["label"].copy(), rows["draw"].copy(), {}


def reached(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Near the root, whole-column comparisons are faster than per-row node lookups."""
    split_columns = tree["column"].astype(np.intp)
    left = tree["left"].astype(np.intp)
    low = tree["low"].astype(columns.dtype)
    high = tree["high"].astype(columns.dtype)
    dtype_max = np.iinfo(columns.dtype).max if columns.dtype.kind == "u" else np.inf
    internal_nodes = np.flatnonzero(left > np.arange(len(tree)))
    destinations = {0: np.zeros(columns.shape[1], np.uint8)}
    for node in reversed(internal_nodes[left[internal_nodes] < _TOP_NODES].tolist()):
        values = columns[split_columns[node]]
        child = int(left[node])
        right_mask = values > low[node]
        if high[node] < dtype_max:
            right_mask &= values <= high[node]
        left_dest = destinations.pop(child, child)
        right_dest = destinations.pop(child + 1, child + 1)
        destinations[node] = left_dest + right_mask.view(np.uint8) * (
            right_dest - left_dest
        )
    node_ids = destinations[0].astype(np.intp)
    depths = tree["depth"][internal_nodes[left[internal_nodes] >= _TOP_NODES]]
    if len(depths):
        starts = split_columns * len(node_ids)
        offsets = np.arange(len(node_ids))
        for _ in range(depths.min(), depths.max() + 1):
            values = columns.take(starts.take(node_ids) + offsets)
            node_ids = left.take(node_ids) + (
                (values > low.take(node_ids)) & (values <= high.take(node_ids))
            )
    return node_ids


def add_tree_margins(
    margins: np.ndarray, trees: Iterable[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    """Return ``margins`` plus each tree's log-odds contribution."""
    return sum(
        (tree["value"].take(reached(tree, columns), mode="clip") for tree in trees),
        margins,
    )


def catch_up(requests: Sequence[HistogramRequest], block: Block) -> Block:
    bins, labels, hashes, margins = block
    zeros = np.zeros(len(labels))
    return (
        bins,
        labels,
        hashes,
        {
            req.fit: add_tree_margins(margins.get(req.fit, zeros), req.recent, bins)
            for req in requests
        },
    )


def sum_histograms(
    starts: np.ndarray,
    scale: float,
    requests: Sequence[HistogramRequest],
    blocks: Iterable[Block],
) -> np.ndarray:
    """Build one histogram per requested node from its tree's sampled rows. Column i's cells begin at ``starts[i]``.

    Cells are complex numbers, so one addition updates both the residual sum (real) and the row count (imaginary).
    Residuals are quantized to multiples of 1 / ``scale``, making the sums exact and order-independent. With enough
    rows, one addition also covers several columns by updating a joint histogram that is marginalized at the end.
    """
    # Python workers run garbage collection after every task, and scanning imported modules takes longer than a pass.
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.freeze()
    # Freeing an array this large makes glibc reuse memory between blocks instead of calling mmap for each one.
    np.empty(_RETAINED_BYTES, np.uint8)
    request_offsets = np.cumsum([0, *(len(req.nodes) for req in requests)])
    blocks = iter(blocks)
    head = list(islice(blocks, 1))
    use_joint = any(
        len(labels) * len(requests) >= _JOINT_ROWS * request_offsets[-1]
        for _, labels, _, _ in head
    )
    shapes = _joint_shapes(np.diff(starts).tolist(), _JOINT_CELLS if use_joint else 0)
    cell_offsets = np.cumsum([0, *map(math.prod, shapes)])
    sums = np.zeros(request_offsets[-1] * cell_offsets[-1], complex)
    for bins, labels, hashes, margins in chain(head, blocks):
        for req, request_offset in zip(requests, request_offsets):
            offsets = np.full(len(req.tree), -1)
            offsets[req.nodes] = (
                request_offset + np.arange(len(req.nodes))
            ) * cell_offsets[-1]
            # All indices are in range, but clipping is twice as fast as bounds checking.
            offsets = offsets.take(reached(req.tree, bins), mode="clip")
            row_indices = np.flatnonzero(
                (offsets >= 0)
                & (hashes * np.uint32(req.stir) <= int(req.subsample * (2**32 - 1)))
            )
            sampled_bins = bins.take(row_indices, axis=1, mode="clip")
            offsets = offsets.take(row_indices)
            base_margins = (
                margins[req.fit].take(row_indices)
                if margins
                else np.zeros(len(row_indices))
            )
            residuals = (
                labels.take(row_indices)
                - 0.5
                - np.tanh(add_tree_margins(base_margins, req.recent, sampled_bins) / 2)
                / 2
            )
            weights = np.rint(residuals * scale) + 1j
            for start, joint_indices in zip(
                cell_offsets.tolist(), _joint_bins(shapes, iter(sampled_bins))
            ):
                np.add.at(sums[start:], offsets + joint_indices, weights)
    sums = sums.reshape(request_offsets[-1], -1)
    return (
        np.hstack(
            list(
                map(_marginalize_histogram, shapes, np.hsplit(sums, cell_offsets[1:-1]))
            )
        )
        if use_joint
        else sums
    )


def _joint_shapes(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group consecutive bin counts so each product is at most ``max_cells``. An oversized column gets its own group."""
    shapes: list[list[int]] = []
    for n_bins in bin_counts:
        if not shapes or math.prod(shapes[-1]) * n_bins > max_cells:
            shapes.append([])
        shapes[-1].append(n_bins)
    return shapes


def _joint_bins(
    shapes: Sequence[Sequence[int]], columns: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the rows' flattened joint histogram indices for each column group."""
    for shape in shapes:
        joint_indices = next(columns)
        for n_bins in shape[1:]:
            joint_indices = joint_indices * np.uint16(n_bins) + next(columns)
        yield joint_indices


def _marginalize_histogram(shape: Sequence[int], joint: np.ndarray) -> np.ndarray:
    """Reduce each node's joint histogram to per-column histograms."""
    views = (
        joint.reshape(len(joint), math.prod(shape[:i]), n_bins, -1)
        for i, n_bins in enumerate(shape)
    )
    return np.hstack([view.sum(axis=(1, 3)) for view in views])


def predict_margins(trees: Sequence[np.ndarray], batch: pa.Array) -> pa.Array:
    return pa.array(
        add_tree_margins(
            np.zeros(len(batch)), trees if len(batch) else (), input_columns(batch)
        )
    )


def sum_losses(
    trees: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's total log loss after every boosting round."""
    for batch in filter(len, batches):
        columns = input_columns(batch["inputs"])
        signs = 1.0 - 2 * batch["label"].to_numpy()
        margins, losses = np.zeros(len(batch)), []
        for tree in trees:
            margins = add_tree_margins(margins, [tree], columns)
            losses.append(
                (
                    np.maximum(signs * margins, 0) + np.log1p(np.exp(-np.abs(margins)))
                ).sum()
            )
        yield pa.record_batch(
            {
                "tree": np.arange(len(trees)),
                "n": np.full(len(trees), len(batch)),
                "loss": losses,
            }
        )
