"""Detect and remove evaluation benchmark contamination in a training corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name
from driftless.llm.tasks import broadcast_model, make_arrow_udf, utf8_bytes
from driftless.llm.words import NOT_ALPHANUMERIC, Words, enumerate_runs
from driftless.llm.wu_manber import PatternSet
from driftless.workspace import Workspace

OVERLAP_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>,"
    " spans: array<struct<start: bigint, end: bigint>>>"
)

Item = tuple[str | None, bytes]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    output_col: str = "overlap",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add or replace ``output_col`` with a struct describing each document's benchmark overlap.

    Text is split into words on ASCII punctuation, control characters and spaces, and A-Z is
    lowercased. Every n-gram of ``window`` words in an item is a search pattern; shorter items are
    matched in full. The struct contains ``n_words``; ``n_hit``, the number of words covered by a
    match; ``spans``, the merged ranges of matched word positions (end exclusive); and ``items``,
    the matching item ids as sorted strings.

    The corpus is not shuffled. Items are indexed in blocks of ``block_bytes`` to bound the
    broadcast size; each additional block requires another pass over the corpus.

    Null and empty texts have no words, so such items never match. Items that share an id count
    as one; an item with a null id can match but is omitted from ``items``. Each row of ``docs``,
    including duplicates, is evaluated independently on its full text. Other columns are preserved.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    overlap_col = make_unique_name("overlap", docs.columns)
    items = benchmark.select(
        column(item_id_col).cast("string").alias("id"),
        utf8_bytes(column(item_text_col)).alias("text"),
    )
    overlap_df = docs.withColumn(overlap_col, F.lit(None).cast(OVERLAP_SCHEMA))
    prev_workspace = None
    for block_idx, block in enumerate(_blocks(items, block_bytes)):
        if block_idx:
            # Materialize each pass so that executors hold only one block in memory at a time.
            workspace = Workspace(spark)
            overlap_df = workspace.store(overlap_df, "searched")
            if prev_workspace:
                prev_workspace.clear()
            prev_workspace = workspace
        index = broadcast_model(spark, BenchmarkIndex(block, window))
        search_udf = make_arrow_udf(
            spark, partial(_search_block, index), OVERLAP_SCHEMA
        )
        udf_input = F.struct(
            utf8_bytes(column(text_col)).alias("text"),
            F.col(overlap_col).alias("earlier"),
        )
        overlap_df = overlap_df.withColumn(overlap_col, search_udf(udf_input))
    result_df = overlap_df if overlap_col == output_col else overlap_df.drop(output_col)
    return result_df.withColumnRenamed(overlap_col, output_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which ``find_benchmark_overlap`` finds no match."""
    overlap_col = make_unique_name("overlap", docs.columns)
    overlap_df = find_benchmark_overlap(
        docs, benchmark, output_col=overlap_col, **options
    )
    return overlap_df.filter(F.col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Item]]:
    """Yield the non-empty items in blocks of at most ``block_bytes``.

    An oversized item gets its own block. At least one block is always yielded, even if empty.
    """
    items = items.filter(F.length("text") > 0)
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    block, current_bytes = [], 0
    for item_id, text in items.repartition(
        total_bytes // block_bytes + 1
    ).toLocalIterator():
        if block and current_bytes + len(text) > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, bytes(text)))
        current_bytes += len(text)
    yield block


class BenchmarkIndex:
    """Inverted index from distinct word n-grams to the benchmark items that contain them.

    Each pattern length has its own tables, so short items do not reduce the Wu-Manber shift
    distances for longer patterns.
    """

    def __init__(self, items: Sequence[Item], window: int) -> None:
        self._ids = np.array([item_id for item_id, _ in items], object)
        self._tables = []
        words = Words([text for _, text in items], NOT_ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        hashes = np.empty(len(vocabulary), np.uint64)
        hashes[word_ids] = words.hashes()
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_idx, offset = enumerate_runs(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            sliding_windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            ngrams = sliding_windows[words.bounds[item_idx] + offset]
            patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_idx, item_idx = np.divmod(
                np.unique(pattern_idx * len(items) + item_idx), len(items)
            )
            item_offsets = np.searchsorted(pattern_idx, np.arange(len(patterns) + 1))
            self._tables.append(
                (PatternSet(patterns, vocabulary, hashes), item_offsets, item_idx)
            )

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, set[str | None]]]:
        """Return a mask of matched words and the matching item ids, keyed by text index."""
        is_hit = np.zeros(len(words), bool)
        items_by_text = defaultdict(set)
        for patterns, item_offsets, item_indices in self._tables:
            for starts, pattern_indices in patterns.occurrences(words):
                for offset in range(patterns.length):
                    is_hit[starts + offset] = True
                text_indices = words.text_of(starts).tolist()
                for text_idx, pattern_idx in set(
                    zip(text_indices, pattern_indices.tolist(), strict=True)
                ):
                    matched_items = item_indices[
                        item_offsets[pattern_idx] : item_offsets[pattern_idx + 1]
                    ]
                    items_by_text[text_idx].update(self._ids[matched_items])
        return is_hit, items_by_text


def _search_block(
    index: Broadcast[BenchmarkIndex], given: pa.StructArray
) -> list[dict]:
    """Match texts against one block of items and merge with the results of previous blocks."""
    words = Words(given.field("text").to_pylist(), NOT_ALPHANUMERIC)
    is_hit, items_by_text = index.value.search(words)
    overlaps = [
        previous or {"n_words": n_words, "n_hit": 0, "items": [], "spans": []}
        for previous, n_words in zip(
            given.field("earlier").to_pylist(), words.counts, strict=True
        )
    ]
    for text_idx, item_ids in items_by_text.items():
        overlap = overlaps[text_idx]
        hits = is_hit[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        for span in overlap["spans"]:
            hits[span["start"] : span["end"]] = True
        span_bounds = np.flatnonzero(
            np.diff(hits, prepend=False, append=False)
        ).reshape(-1, 2)
        overlap["spans"] = [{"start": start, "end": end} for start, end in span_bounds]
        overlap["n_hit"] = hits.sum()
        overlap["items"] = sorted(item_ids.union(overlap["items"]) - {None})
    return overlaps
