"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with one byte per bucket.

Each bucket stores its minimum hash in a floating-point encoding: the number of leading zeros and the first bits
after the leading one. Different minima can produce equal registers, so the estimator corrects for collisions.
"""

import math

import numpy as np
import xxhash

from churnkeel.llm.words import Words
from churnkeel.plans.tasks import pickle_module_by_value

# Sets with similarity 0.8 share no band with probability (1 - 0.8^7)^64 = 3e-7; at 0.85 it is 2e-11.
BANDS, BAND_REGISTERS = 64, 7
NUM_REGISTERS = BANDS * BAND_REGISTERS
MAX_ZEROS, MANTISSA_BITS = 15, 4
_VALUE_BITS = 32
_VALUE_MASK = 2**_VALUE_BITS - 1
_EMPTY_REGISTER = np.iinfo(np.uint64).max

pickle_module_by_value(__name__)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_shingle_sets(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    vocab_bytes = words.vocabulary.cast("binary").to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    shingle_sets = []
    for word_hashes in np.split(hashes, words.bounds[1:-1]):
        num_shingles = max(
            len(word_hashes) - shingle_size + 1, min(len(word_hashes), 1)
        )
        shingles = word_hashes[:num_shingles]
        for offset in range(1, min(shingle_size, len(word_hashes))):
            shingles = (
                _splitmix64(shingles) + word_hashes[offset : offset + num_shingles]
            )
        shingles = np.sort(shingles)
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the HyperMinHash registers of a non-empty shingle set.

    A small set leaves buckets empty, which would cause spurious band collisions with other small sets. The set is
    rehashed with new seeds until all buckets are filled, and earlier rounds take precedence (Dahlgaard et al., 2017).
    """
    minima = np.full(NUM_REGISTERS, _EMPTY_REGISTER)
    rounds = np.arange(math.ceil(7 * NUM_REGISTERS / len(shingles)), dtype=np.uint64)[
        :, None
    ]
    while minima.max() == _EMPTY_REGISTER:
        hashes = _splitmix64(shingles + rounds * 0x9E3779B97F4A7C15)
        buckets = (hashes >> _VALUE_BITS) * NUM_REGISTERS >> _VALUE_BITS
        ranks = (rounds << _VALUE_BITS) | (hashes & _VALUE_MASK)
        np.minimum.at(minima, buckets.view(np.int64).ravel(), ranks.ravel())
        rounds = rounds + len(rounds)
    values = minima & _VALUE_MASK
    leading_zeros = np.minimum(_VALUE_BITS - np.frexp(values)[1], MAX_ZEROS).astype(
        np.uint64
    )
    mantissas = (
        values >> (_VALUE_BITS - 1 - MANTISSA_BITS - leading_zeros)
    ) % 2**MANTISSA_BITS
    return (leading_zeros << MANTISSA_BITS | mantissas).astype(np.uint8)


def estimate_jaccard(
    equal_registers: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from the set sizes and the number of equal registers, correcting for collisions.

    The minima of a and of b uniform values lie within a relative distance d with probability about
    d a b / ((a + b)(a + b - 1)), and a register's relative width is 2^-mantissa / (2 ln 2) on average.
    """
    # Expected number of values in a bucket in the first round in which it is non-empty.
    a, b = (
        size / NUM_REGISTERS / -np.expm1(-size / NUM_REGISTERS)
        for size in (sizes, other_sizes)
    )
    collision_prob = (
        a * b / ((a + b) * (a + b - 1)) / (2**MANTISSA_BITS * 2 * math.log(2))
    )
    return (equal_registers / NUM_REGISTERS - collision_prob) / (1 - collision_prob)


def jaccard_lower_bound(similarity: float) -> float:
    """Return a lower bound on the estimate, six standard errors below the true similarity.

    An estimate below this bound is about as unlikely as the sets sharing no band.
    """
    return (
        similarity
        - 6 * math.sqrt(similarity * (1 - similarity) / NUM_REGISTERS)
        - 1 / NUM_REGISTERS
    )
