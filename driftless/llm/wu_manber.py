"""Multi-pattern matching (Wu and Manber, 1994), with words as the alphabet."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftless.llm.words import Words, hash_sequences

BLOCK_WORDS = 2

# The scan is vectorised over many cursors, each covering this many word positions.
LANE_WORDS = 128

# Shift table slots per pattern. With fewer, hash collisions between blocks shorten the shifts.
SLOTS_PER_PATTERN = 8


class PatternSet:
    """A set of distinct, equal-length patterns, given as rows of indices into ``vocabulary``."""

    def __init__(
        self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray
    ) -> None:
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._vocabulary = vocabulary
        self._block = min(BLOCK_WORDS, self.length)
        self._slot_bits = max(12, (SLOTS_PER_PATTERN * len(patterns)).bit_length())

        # Shift table: how far a window can advance, given its last block, without missing a match.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(lambda i: hashes[patterns[:, i]], end)] = (
                self.length - end
            )

        keys = self._bucket_keys(lambda i: hashes[patterns[:, i]])
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches as parallel (start position, pattern id) arrays. None spans two texts."""
        starts = self._unskippable(words)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(lambda i: words.hashes(starts + i))
        key_idx, stop = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        while (active := key_idx < stop).any():
            starts, key_idx, stop = starts[active], key_idx[active], stop[active]
            pattern_ids = self._order[key_idx]
            is_match = self._equal(words, starts, pattern_ids)
            yield starts[is_match], pattern_ids[is_match]
            key_idx = key_idx + 1

    def _unskippable(self, words: Words) -> np.ndarray:
        """Return the starts of candidate windows, whose last block hashes to a zero shift."""
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, LANE_WORDS)
        stops = np.minimum(cursors + LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            slots = self._slots(
                lambda i, starts=cursors: words.hashes(starts + i), self.length
            )
            shifts = self._shifts[slots]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < stops
            cursors, stops = cursors[active], stops[active]
        return np.concatenate(candidates)

    def _slots(self, get_hashes: Callable[[int], np.ndarray], end: int) -> np.ndarray:
        """Return the shift table slot of the block ending before word ``end`` of each window."""
        block_hashes = hash_sequences(map(get_hashes, range(end - self._block, end)))
        return block_hashes >> (64 - self._slot_bits)

    def _bucket_keys(self, get_hashes: Callable[[int], np.ndarray]) -> np.ndarray:
        """Build sort keys of (suffix bucket, sequence hash) to allow binary search in a bucket."""
        sequence_hashes = (
            hash_sequences(map(get_hashes, range(self.length))) >> self._slot_bits
        )
        return (
            self._slots(get_hashes, self.length) << (64 - self._slot_bits)
            | sequence_hashes
        )

    def _equal(
        self, words: Words, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidates byte for byte, so that hash collisions cannot cause false matches."""
        is_match = np.ones(len(starts), bool)
        for i in range(self.length):
            expected = self._vocabulary.take(self._patterns[pattern_ids, i])
            is_match &= pc.equal(words.take(starts + i), expected).to_numpy(
                zero_copy_only=False
            )
        return is_match
