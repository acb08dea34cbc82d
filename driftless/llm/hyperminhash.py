"""HyperMinHash sketches (Yu and Weber, 2017) for sets of 64-bit hashes.

The top bits of a hash select a bucket. Each bucket stores the minimum of the remaining bits as a
compact floating-point value: the number of leading zeros and the bits after the first set bit. The
16-bit register layout is ``densified flag (1) | leading zeros (5) | mantissa (10)``.

An empty bucket copies the register of an occupied one, found by a fixed random probe sequence
(optimal densification, Shrivastava 2017), so that LSH bands of short texts collide with the
expected probability. Densified registers are excluded from similarity estimates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from driftless.llm.words import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 31
DENSIFIED_FLAG = 1 << 15
REGISTER_DTYPE = np.dtype("<u2")

_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << (64 - BUCKET_BITS)


def sketch_sets(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per hash array. Each array must be sorted and non-empty."""
    minima = np.empty((len(hash_sets), BUCKETS), np.uint64)
    for row, hashes in enumerate(hash_sets):
        minima[row] = hashes.take(np.searchsorted(hashes, _BUCKET_STARTS), mode="clip")
    occupied = minima >> (64 - BUCKET_BITS) == np.arange(BUCKETS)
    registers = _compress(minima << BUCKET_BITS)

    rows, buckets = np.nonzero(~occupied)
    for probes in _lending_orders():
        if not len(rows):
            break
        can_fill = occupied[rows, probes[buckets]]
        fill_idx = rows[can_fill], buckets[can_fill]
        registers[fill_idx] = (
            registers[fill_idx[0], probes[fill_idx[1]]] | DENSIFIED_FLAG
        )
        rows = rows[~can_fill]
        buckets = buckets[~can_fill]
    return registers


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one set and several others.

    Returns the estimates and the number of buckets each is based on. Truncated registers can
    collide by chance, so the expected number of collisions is subtracted from the matches.
    """
    matches = np.count_nonzero(
        (other_sketches == sketch) & (sketch < DENSIFIED_FLAG), axis=1
    )
    n_occupied = np.count_nonzero((other_sketches & sketch) < DENSIFIED_FLAG, axis=1)
    return (
        np.maximum(matches - expected_collisions(size, other_sizes), 0) / n_occupied,
        n_occupied,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed, with a rate of the set size per bucket. Two
    minima collide if they fall into the same quantization interval, and all intervals with the
    same number of leading zeros have equal width.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    bin_edges = 0.5 ** np.arange(MAX_LEADING_ZEROS + 2)
    joint_density = (
        rate
        * other_rates
        / (rate + other_rates)
        * np.diff(np.exp(-(rate + other_rates) * bin_edges))
    )
    return BUCKETS * joint_density @ (bin_edges[1:] / (1 << MANTISSA_BITS))


def _compress(remainders: np.ndarray) -> np.ndarray:
    """Encode left-aligned 64-bit fractions as registers."""
    _, bit_length = np.frexp(remainders >> (64 - MAX_LEADING_ZEROS))
    leading_zeros = (MAX_LEADING_ZEROS - bit_length).astype(np.uint64)
    mantissas = remainders << (leading_zeros + 1) >> (64 - MANTISSA_BITS)
    return (leading_zeros << MANTISSA_BITS | mantissas).astype(REGISTER_DTYPE)


@cache
def _lending_orders() -> np.ndarray:
    """Return the probe table: row ``i`` is each bucket's ``i``-th probe; columns are permutations."""
    sort_keys = mix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64))
    return sort_keys.reshape(BUCKETS, BUCKETS).argsort(axis=0)
