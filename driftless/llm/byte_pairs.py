"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession

from driftless.llm.tasks import broadcast_model, make_arrow_udf, utf8_bytes
from driftless.llm.words import byte_ranges

# Pre-tokenization pattern for GPT-2 style rank files. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a pre-token always ends, regardless of context: before whitespace that follows
# non-whitespace, and between a letter or digit and punctuation. Only long-established code points
# are listed, so the boundaries hold for any Unicode version that tiktoken was built with.
SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=[ \t\r\n])"
    r"|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])(?=[!-/:-@\[-`{-~、。，！？])"
)

CHUNK_CHARS = 1 << 16


class BytePairCodec:
    """Column functions that encode and decode with the vocabulary in a ``.tiktoken`` rank file.

    The file is read on the driver and broadcast, so executors do not need a local copy. There are
    no special tokens: ``<|endoftext|>`` is encoded as ordinary text. Both functions operate row by
    row without a shuffle, so duplicate rows and other columns do not affect them.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path) -> None:
        ranks = broadcast_model(spark, Path(rank_file).read_bytes())
        self._encode = make_arrow_udf(
            spark,
            lambda texts: _load_vocabulary(ranks.value).encode_all(texts.to_pylist()),
            "array<int>",
        )
        self._decode = make_arrow_udf(
            spark,
            lambda rows: [
                _load_vocabulary(ranks.value).decode(ids.values) for ids in rows
            ],
            "binary",
        )

    def encode(self, text: Column) -> Column:
        """Encode text of any length to the same token ids that tiktoken produces.

        Null or empty text yields an empty array. Invalid UTF-8 bytes are encoded as U+FFFD.
        """
        return self._encode(utf8_bytes(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to raw bytes, which may start or end mid-character.

        The result is null if the array is null or contains a null or unknown id.
        """
        return self._decode(ids)


class Vocabulary:
    """An in-process tokenizer built from the contents of a rank file."""

    def __init__(
        self, rank_file_content: bytes, chunk_chars: int = CHUNK_CHARS
    ) -> None:
        entries = filter(None, map(bytes.split, rank_file_content.splitlines()))
        self._ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._chunk_chars = chunk_chars

    def encode_all(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode a batch, splitting texts at spaces so that repeated words are encoded only once."""
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        byte_values = np.frombuffer(data, np.uint8)
        is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
        # A pre-token starts at every space that is adjacent to a visible ASCII character.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (byte_values[1:-1] == 0x20) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[text_starts[1:] - 1] = False
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        parts = byte_ranges(data, boundaries).dictionary_encode()
        ids_per_part = [
            self.encode(p.decode(errors="replace"))
            for p in parts.dictionary.to_pylist()
        ]
        encoded = pa.array(ids_per_part, pa.list_(pa.int32())).take(parts.indices)
        offsets = encoded.offsets.take(np.searchsorted(boundaries, text_starts))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def encode(self, text: str) -> list[int]:
        """Encode a single text, in chunks if it is long."""
        if len(text) <= self._chunk_chars:
            return self._splitting.encode_ordinary(text)
        ids = []
        for chunk in safe_chunks(text, self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                ids += self._splitting.encode_ordinary(chunk)
                continue
            # tiktoken's own pre-tokenizer overflows its stack on very long runs of whitespace.
            for match in regex.finditer(SPLIT_PATTERN, chunk):
                ids += self._not_splitting.encode_ordinary(match[0])
        return ids

    def decode(self, ids: pa.Array | None) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is null or unknown."""
        if ids is None or ids.null_count:
            return None
        try:
            return self._splitting.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    @cached_property
    def _not_splitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def safe_chunks(text: str, min_chars: int) -> Iterator[str]:
    """Split at the first safe boundary after every ``min_chars`` characters, preserving token ids."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@lru_cache(maxsize=1)
def _load_vocabulary(rank_file_content: bytes) -> Vocabulary:
    return Vocabulary(rank_file_content)
