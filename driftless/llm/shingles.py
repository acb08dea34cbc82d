"""Word shingle sets: hashed for sketching, and exact for verifying similarity.

A text's set contains its distinct n-grams of ``size`` words. A shorter text has a single shingle
made of all its words, and a text with no words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from driftless.llm.words import Words, enumerate_runs, hash_sequences


def hashed_sets(words: Words, size: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes that are stable across batches."""
    return _sets(hash_sequences(_columns(words, words.hashes(), size)), words, size)


def exact_sets(words: Words, size: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted, collision-free ids, valid only within this batch."""
    word_ids, vocabulary = words.numbered()
    shingle_ids = np.int64(0)
    for column in _columns(words, word_ids + 1, size):
        _, shingle_ids = np.unique(
            shingle_ids * (len(vocabulary) + 1) + column, return_inverse=True
        )
    return _sets(shingle_ids, words, size)


def _counts(words: Words, size: int) -> np.ndarray:
    return np.maximum(words.counts - size + 1, words.counts > 0)


def _columns(words: Words, values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the values of all shingles at each word position, zero-padded past a text's end."""
    text_idx, offset = enumerate_runs(_counts(words, size))
    starts = words.bounds[text_idx] + offset
    word_counts = words.counts[text_idx]
    for position in range(size):
        yield values.take(starts + position, mode="clip") * (position < word_counts)


def _sets(shingles: np.ndarray, words: Words, size: int) -> list[np.ndarray]:
    def deduplicate(values: np.ndarray) -> np.ndarray:
        values.sort()
        return np.append(values[:1], values[1:][values[1:] != values[:-1]])

    return [
        deduplicate(values)
        for values in np.split(shingles, np.cumsum(_counts(words, size)))[:-1]
    ]
