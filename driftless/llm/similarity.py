"""Near-duplicate criteria and pairwise comparison of candidates within a task.

A *tile* is a bounded list of rows, each assigning a text to the ``left`` side, the ``right`` side
or both. Only left-right pairs are compared. Rows with the same ``group`` are already known to be
in the same connected component.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from driftless.llm.hyperminhash import (
    BUCKETS,
    REGISTER_DTYPE,
    estimate_jaccard,
    sketch_sets,
)
from driftless.llm.shingles import exact_sets, hashed_sets
from driftless.llm.words import Words

# Prune a pair if its Jaccard estimate is more than this many standard errors below the threshold.
PRUNING_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH banding parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their word shingles is at least ``min_percent``.
    Candidate pairs agree on all registers of at least one band. With the defaults, the false
    negative rate is about one in a million at the threshold, and far lower for more similar pairs.
    Lower thresholds need more and narrower bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_registers: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_registers, self.min_percent)
            < 1
        ):
            raise ValueError("All parameters of a similarity must be positive")
        if self.bands * self.band_registers > BUCKETS or self.min_percent > 100:
            raise ValueError(
                f"Bands cover {BUCKETS} registers at most, and sets share 100% at most"
            )

    def sketch(
        self, texts: Sequence[bytes]
    ) -> list[tuple[int, bytes | None, bytes | None]]:
        """Return (shingle count, digest, sketch) per text, or (0, None, None) for an empty set."""
        shingle_sets = hashed_sets(Words(texts), self.shingle_words)
        sketches = iter(
            sketch_sets([shingles for shingles in shingle_sets if len(shingles)])
        )
        return [
            (
                (
                    len(shingles),
                    blake2b(shingles, digest_size=16).digest(),
                    next(sketches).tobytes(),
                )
                if len(shingles)
                else (0, None, None)
            )
            for shingles in shingle_sets
        ]


class Tile:
    """Compares one tile's rows, skipping pairs that match in any of the first ``settled_bands``."""

    def __init__(self, rows: Sequence[dict], config: SimilarityConfig) -> None:
        self._seats, self._similarity = rows, config
        sketches = b"".join(row["sketch"] for row in rows)
        self._sketches = np.frombuffer(sketches, REGISTER_DTYPE).reshape(-1, BUCKETS)
        self._sizes = np.array([row["n_shingles"] for row in rows])
        group_ids = {}
        self._groups = np.array(
            [group_ids.setdefault(str(row["group"]), len(group_ids)) for row in rows]
        )

    def promising_seats(self) -> list[dict]:
        """Return the rows whose sketches indicate a possible match; only their texts are needed."""
        is_candidate = np.zeros(len(self._seats), bool)
        for left_idx, right_indices in self._candidates():
            is_candidate[left_idx] = is_candidate[right_indices] = True
        return [self._seats[idx] for idx in np.flatnonzero(is_candidate)]

    def links(self) -> Iterator[tuple[dict, dict]]:
        """Yield verified pairs of rows that form a spanning forest of the tile's matches."""
        words = Words([row["text"] for row in self._seats])
        shingle_sets = exact_sets(words, self._similarity.shingle_words)
        in_left_set = np.zeros(len(words), bool)
        for left_idx, right_indices in self._candidates():
            in_left_set[shingle_sets[left_idx]] = True
            for right_idx in right_indices.tolist():
                if self._groups[right_idx] == self._groups[left_idx]:
                    continue
                intersection = np.count_nonzero(in_left_set[shingle_sets[right_idx]])
                union = (
                    len(shingle_sets[left_idx])
                    + len(shingle_sets[right_idx])
                    - intersection
                )
                if 100 * intersection >= self._similarity.min_percent * union:
                    self._groups[self._groups == self._groups[right_idx]] = (
                        self._groups[left_idx]
                    )
                    yield self._seats[left_idx], self._seats[right_idx]
            in_left_set[shingle_sets[left_idx]] = False

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left index with the right indices in other groups that pass sketch pruning."""
        threshold = self._similarity.min_percent / 100
        band_width = self._similarity.band_registers
        prior_bands = self._sketches[:, : self._seats[0]["settled_bands"] * band_width]
        prior_bands = prior_bands.reshape(len(self._seats), -1, band_width)
        is_right = np.array([row["right"] for row in self._seats])
        for left_idx in (idx for idx, row in enumerate(self._seats) if row["left"]):
            is_right[left_idx] = False
            candidates = np.flatnonzero(
                is_right & (self._groups != self._groups[left_idx])
            )
            if not len(candidates):
                continue
            estimates, buckets = estimate_jaccard(
                self._sketches[left_idx],
                self._sizes[left_idx],
                self._sketches[candidates],
                self._sizes[candidates],
            )
            std_error = np.sqrt(threshold * (1 - threshold) / buckets)
            candidates = candidates[
                estimates + 0.5 / buckets
                >= threshold - PRUNING_STANDARD_ERRORS * std_error
            ]
            candidates = candidates[
                ~(prior_bands[candidates] == prior_bands[left_idx])
                .all(axis=2)
                .any(axis=1)
            ]
            if len(candidates):
                yield left_idx, candidates
