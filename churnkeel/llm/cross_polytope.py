"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015).

Each hash randomly rotates a unit vector and returns the nearest signed axis. The rotation is approximated in
O(d log d) by three rounds of random sign flips, each followed by a fast Hadamard transform.
"""

import math
from dataclasses import dataclass

import numpy as np

from churnkeel.plans.tasks import pickle_module_by_value

_NUM_ROTATIONS = 3
# With fewer dimensions, the Hadamard rounds produce too few distinct rotations.
_MIN_WIDTH = 32
_MAX_BUFFER_ELEMENTS = 2**20

pickle_module_by_value(__name__)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(width >> level + 1, 2, count << level).swapaxes(
            0, 1
        )
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, count) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables whose bucket IDs combine several hashes. Hash ``h`` selects from the first ``axes[h]`` axes."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, num_buckets: float, num_tables: int, seed: int
    ) -> "CrossPolytopeTables":
        """Create random tables, each with roughly ``num_buckets`` buckets and at least one full cross-polytope."""
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        axes = [width]
        while (
            remaining_factor := num_buckets / math.prod(2 * count for count in axes)
        ) >= 2:
            axes.append(min(width, int(remaining_factor / 2)))
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (num_tables, len(axes), _NUM_ROTATIONS, width, 1)
            ),
            tuple(axes),
        )

    @property
    def buckets(self) -> int:
        return math.prod(2 * count for count in self.axes)

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest bucket IDs for each vector and table.

        The vector's own bucket comes first. Bucket IDs are unique across tables.
        """
        width = self.signs.shape[-2]
        num_probes = min(num_probes, self.buckets)
        bucket_ids = np.empty((len(vectors), len(self.signs), num_probes), np.int64)
        batch_size = max(1, _MAX_BUFFER_ELEMENTS // (2 * width * max(num_probes, 16)))
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            unit_vectors = np.pad(
                batch / np.linalg.norm(batch, axis=1, keepdims=True),
                ((0, 0), (0, width - batch.shape[1])),
            ).T
            for table in range(len(self.signs)):
                bucket_ids[start : start + batch_size, table] = self._nearest(
                    unit_vectors, table, num_probes
                )
        return bucket_ids

    def _nearest(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return the top buckets, scored by the sum of the vector's projections onto their axes.

        A beam search of width ``num_probes`` gives the exact result.
        """
        num_vectors = unit_vectors.shape[1]
        bucket_ids = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1))
        for rotation_signs, num_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            sums = (scores[:, :, None] + projections[:, None, :]).reshape(
                num_vectors, -1
            )
            best = (
                sums.argmax(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(-sums, kind="stable")[:, :num_probes]
            )
            scores = np.take_along_axis(sums, best, 1)
            bucket_ids = np.take_along_axis(
                bucket_ids, best // (2 * num_axes), 1
            ) * 2 * num_axes + best % (2 * num_axes)
        return bucket_ids
