"""Vectorised tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# Word separator bytes. Both sets are ASCII, so they never split a multi-byte UTF-8 character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per sequence, given one array of word hashes for each word position."""
    combined = np.uint64(0)
    for hashes in columns:
        combined = mix64(combined + hashes + _ODD_MULTIPLIER)
    return combined


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset in that run, for consecutive runs of ``sizes``."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(sizes) - sizes)[run_idx]


def byte_ranges(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words of a batch of UTF-8 texts, ASCII-lowercased and indexed across the whole batch.

    Text ``i`` spans word positions ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> None:
        # Pad the buffer so that every word can be read eight bytes at a time.
        data = b" ".join([b"", *texts, b" " * 8]).lower()
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._words_and_gaps = byte_ranges(data, np.append(boundaries, len(data)))
        self._eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``positions`` (default: all words)."""
        positions = np.arange(len(self)) if positions is None else positions
        return self._words_and_gaps.take(2 * positions)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.take().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the words at ``positions`` (default: all words).

        Hashes are stable across batches.
        """
        starts = self._starts[positions]
        sizes = self._ends[positions] - starts
        word_idx, chunk_idx = enumerate_runs((sizes + 7) // 8)
        remaining = (sizes[word_idx] - 8 * chunk_idx).astype(np.uint64)
        chunks = self._eight_bytes[starts[word_idx] + 8 * chunk_idx] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        chunk_hashes = mix64(chunks + remaining * _ODD_MULTIPLIER)
        return np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))
