"""Random samples and splits of an exact size, without sorting or shuffling the rows.

Each row gets a 64-bit hash of its key and the seed, so the result depends on neither row order
nor partitioning. A sample of k rows takes the k lowest hashes. The cutoff is found by radix
selection, counting rows per hash prefix 12 bits at a time; the sample is then a plain filter.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from churnkeel.functions.scores import HAS_VALID_LABEL
from churnkeel.functions.sql import literal, quote
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.schema import ID, TARGET
from churnkeel.settings import DEFAULT_POLICY, Policy

_BITS_PER_PASS = 12


def sample_exact_size(
    df: DataFrame, size: int, key: str, seed: int = DEFAULT_POLICY.seed
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer. ``key`` must be unique."""
    return _sample(df, key, seed, lambda row_count: min(size, row_count))


def sample_exact_fraction(
    df: DataFrame, fraction: float, key: str, seed: int = DEFAULT_POLICY.seed
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounded to the nearest row."""
    return _sample(
        df, key, seed, lambda row_count: _nearest(_to_fraction(fraction) * row_count)
    )


def stratified_split(
    dataset: DataFrame, policy: Policy = DEFAULT_POLICY, key: str = ID
) -> DataFrame:
    """Return the labelled rows with ``split`` set to 'train', 'valid' or 'test', stratified by label.

    Rows with the same label and key go to the same split, so sizes may be off by up to one such group.
    """
    test_fraction = _to_fraction(policy.test_share)
    valid_fraction = _to_fraction(policy.valid_share)
    if test_fraction + valid_fraction >= 1:
        raise ValueError("the test and validation shares leave no training rows")

    def compute_cumulative_sizes(row_count: int) -> list[int]:
        test_size = _nearest(test_fraction * row_count)
        return [
            test_size,
            test_size
            + _nearest(valid_fraction / (1 - test_fraction) * (row_count - test_size)),
        ]

    labelled = dataset.filter(HAS_VALID_LABEL)
    hash_expr = _sampling_hash_expr(key, policy.seed, "split")
    cases = [
        f"WHEN {TARGET} = {label} AND {hash_expr} <= {literal(cutoff)} THEN '{name}'"
        for label, cutoffs in _find_hash_cutoffs(
            labelled,
            hash_expr,
            f"int({TARGET})",
            compute_cumulative_sizes,
            allow_repeats=True,
        ).items()
        for name, cutoff in zip(("test", "valid"), cutoffs)
    ]
    return with_columns(
        labelled,
        split=f"CASE {' '.join(cases)} ELSE 'train' END" if cases else "'train'",
    )


def _sample(
    df: DataFrame, key: str, seed: int, size_fn: Callable[[int], int]
) -> DataFrame:
    hash_expr = _sampling_hash_expr(key, seed, "sample")
    (cutoff,) = _find_hash_cutoffs(
        df, hash_expr, "0", lambda row_count: [size_fn(row_count)]
    ).get(0, [None])
    return df.filter(f"{hash_expr} <= {literal(cutoff)}")


def _sampling_hash_expr(key: str, seed: int, salt: str) -> str:
    """Build the SQL hash of ``key``. The salt keeps a sample and a split with the same seed independent."""
    return f"xxhash64({literal(f'{salt} {seed}')}, {quote(key)})"


def _to_fraction(value: float) -> Fraction:
    if not 0 <= value <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {value}")
    return Fraction(str(value))


def _nearest(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


@dataclass
class _CutoffSearch:
    """Search state for one cutoff: ``wanted`` more rows are needed from the hashes that start with ``prefix``."""

    stratum: int
    wanted: int
    prefix: int | None = None
    cutoff: int | None = None

    def narrow(
        self, buckets: Sequence[tuple[int, int]], new_bits: int, shift: int
    ) -> None:
        for bucket, row_count in buckets:
            if self.prefix is not None and bucket >> new_bits != self.prefix:
                continue
            if row_count > self.wanted:
                self.prefix = bucket
                return
            self.wanted -= row_count
            self.cutoff = ((bucket + 1) << shift) - 1


def _find_hash_cutoffs(
    df: DataFrame,
    hash_expr: str,
    stratum_expr: str,
    sizes_fn: Callable[[int], list[int]],
    allow_repeats: bool = False,
) -> dict[int, list[int | None]]:
    """Find each stratum's inclusive hash cutoff for every size in ``sizes_fn(row_count)``; None for size 0."""
    hashes = project(df, stratum=stratum_expr, draw=hash_expr)
    shift = 64 - _BITS_PER_PASS
    buckets = _count_prefixes(hashes, shift)
    searches = {
        stratum: [
            _CutoffSearch(stratum, size)
            for size in sizes_fn(sum(row_count for _, row_count in counts))
        ]
        for stratum, counts in buckets.items()
    }
    pending, new_bits = [
        search for group in searches.values() for search in group
    ], _BITS_PER_PASS
    while True:
        for search in pending:
            search.narrow(buckets[search.stratum], new_bits, shift)
        pending = [search for search in pending if search.wanted]
        if not pending or (shift == 0 and allow_repeats):
            return {
                stratum: [search.cutoff for search in group]
                for stratum, group in searches.items()
            }
        if shift == 0:
            raise ValueError(
                "the key does not identify rows: equal keys lie on both sides of the cutoff"
            )
        prefixes = ", ".join(literal(search.prefix) for search in pending)
        candidates = hashes.filter(f"shiftright(draw, {shift}) IN ({prefixes})")
        new_bits = min(_BITS_PER_PASS, shift)
        shift -= new_bits
        buckets = _count_prefixes(candidates, shift)


def _count_prefixes(hashes: DataFrame, shift: int) -> dict[int, list[tuple[int, int]]]:
    """Collect ascending (prefix, row count) pairs per stratum, at most 4,096 for each pending search."""
    prefix_counts = aggregate(
        with_columns(hashes, prefix=f"shiftright(draw, {shift})"),
        ["stratum", "prefix"],
        n="count(*)",
    )
    buckets = defaultdict(list)
    for stratum, prefix, row_count in sorted(prefix_counts.collect()):
        buckets[stratum].append((prefix, row_count))
    return buckets
