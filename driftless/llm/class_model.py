"""A class-based bigram language model (Brown et al., 1992) for scoring documents.

``P(word | previous) = P(class of word | class of previous) * P(word | its class)``. Text is split
on ASCII whitespace with A-Z lowercased, and one end token is appended to each text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column
from driftless.llm.tasks import broadcast_model, make_arrow_udf, map_slices, utf8_bytes
from driftless.llm.word_classes import (
    MERGE_THRESHOLD,
    PACKED_CONTEXTS_SCHEMA,
    Bigrams,
    Clustering,
    exchange_clustering,
    gather_contexts,
    pack_bigrams,
    pack_contexts,
    unpack_bigrams,
)
from driftless.llm.words import Words
from driftless.operators.ordering import number_rows
from driftless.workspace import Workspace

# Words too rare to cluster individually are bucketed by suffix hash and clustered together.
SUFFIX_BYTES = 3
NUM_SUFFIX_BUCKETS = 2048

# Approximate number of tokens whose contexts are aggregated by one task.
TOKENS_PER_BLOCK = 1 << 20

# Maximum vocabulary size per task for which a shuffle hash join is used.
MAX_HASHED_BYTES = 32 << 20

# Sentinel label for a word that is not in the lexicon and must be joined to the vocabulary.
_OUT_OF_LEXICON = -1

# An out-of-lexicon word, its neighbours' labels, and the next word if also out of lexicon.
_RARE_BIGRAM_SCHEMA = (
    "word: binary, before: int, after: int, next: binary, times: bigint"
)

_PARTIAL_SCORE_SCHEMA = (
    "struct<n_words: bigint, n_known: bigint, log_counts: double, log_classes: double,"
    f" rare: array<struct<{_RARE_BIGRAM_SCHEMA}>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, their counts and labels (unit ids in training, then class ids)."""

    words: pa.Array
    counts: np.ndarray
    labels: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's label and count, or ``_OUT_OF_LEXICON`` and 0 if it is not found."""
        words = words.cast(pa.large_binary())
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        return (
            np.append(self.labels, np.int32(_OUT_OF_LEXICON))[indices],
            np.append(self.counts, 0)[indices],
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model, with a vocabulary table of ``word``, count ``n`` and class ``label``."""

    vocabulary: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    words_per_class: np.ndarray
    smoothing: float
    vocabulary_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_col: str = "text",
        classes: int = 64,
        min_count: int = 2,
        tolerance: float = 0.001,
        smoothing: float = 0.1,
        lexicon_bytes: int = 2 << 20,
    ) -> ClassBigramModel:
        """Count all words and bigrams in ``docs`` and learn word classes by exchange clustering.

        Words seen at least ``min_count`` times are clustered individually, with no limit on their
        number. Rarer words are clustered by suffix bucket, which also determines the class of
        unseen words. Every word keeps its own count. ``smoothing`` is added to every transition
        and emission count, including that of one unknown word per class. ``lexicon_bytes`` limits
        the size of the frequent-word lexicon that is broadcast instead of joined, and does not
        affect the model. Clustering stops once a full pass gains at most ``tolerance`` nats per
        token.

        A null text is treated as empty and contributes one end token; duplicate rows are each
        counted. Empty input produces a uniform model.
        """
        spark = docs.sparkSession
        scratch = Workspace(docs.sparkSession)
        texts = docs.select(utf8_bytes(column(text_col)).alias("text"))
        partial_counts = map_slices(texts, _count_words, "word binary, n bigint")
        counts, totals = scratch.store_measured(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
            "counts",
            tokens=F.zeroifnull(F.sum("n")),
            exchanged=F.count_if(F.col("n") >= min_count),
            bytes=F.zeroifnull(F.sum(2 * F.length("word").cast("bigint") + 96)),
        )
        units = _with_units(counts, min_count, scratch)
        lexicon = _build_lexicon(units, lexicon_bytes)
        num_blocks = 1 + totals["tokens"] // TOKENS_PER_BLOCK
        contexts = _contexts(
            texts, units, totals["bytes"], lexicon, num_blocks, scratch
        )
        num_units = 1 + NUM_SUFFIX_BUCKETS + totals["exchanged"]
        clustering = exchange_clustering(contexts, num_units, classes, tolerance)

        classes_bc = broadcast_model(spark, clustering.classes)
        class_udf = make_arrow_udf(
            spark, lambda unit: classes_bc.value[unit.to_numpy()], "int"
        )
        labelled = units.withColumn("label", class_udf("label"))
        vocabulary = Workspace(spark).store(labelled, "vocabulary")
        scratch.clear()
        class_sizes = dict(vocabulary.groupBy("label").count().collect())
        words_per_class = np.array(
            [class_sizes.get(class_id, 0) for class_id in range(classes + 1)]
        )
        lexicon = replace(
            lexicon, labels=clustering.classes[lexicon.labels].astype(np.int32)
        )
        return cls(
            vocabulary, lexicon, clustering, words_per_class, smoothing, totals["bytes"]
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.clustering.transitions.sum())

    def log_class_factors(self) -> np.ndarray:
        """Return log10 P(word | previous) per class pair, excluding the word's smoothed count."""
        counts = self.clustering.transitions
        smoothing = self.smoothing
        transition_probs = (counts + smoothing) / (counts + smoothing).sum(
            axis=1, keepdims=True
        )
        emission_totals = counts.sum(axis=0) + smoothing * (self.words_per_class + 1)
        # Class 0 emits only the end token.
        return np.log10(transition_probs / np.append(1, emission_totals[1:]))

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each row of ``docs``, returning its id as ``doc_id`` with document-level metrics.

        ``score`` is the model's log10 probability and ``perplexity`` the per-token inverse
        probability. ``base_score`` is the score of a unigram baseline with the same smoothing.
        ``n_tokens`` includes the end token, and ``n_known`` counts tokens seen in training.

        Frequent words are scored map-side. Only rare words, once per document and context, are
        joined to the vocabulary, so common words never become skewed shuffle keys.

        A null text is treated as empty and has only the end token. Null and duplicate ids are
        passed through, with each row scored separately; other columns are ignored.
        """
        spark = docs.sparkSession
        smoothing = self.smoothing
        factors = self.log_class_factors()
        tables = (self.lexicon, factors)
        partial_score_udf = make_arrow_udf(
            spark,
            partial(_score_frequent_words, broadcast_model(spark, tables), smoothing),
            _PARTIAL_SCORE_SCHEMA,
        )
        partial_scores = docs.select(
            column(id_col).alias("doc_id"),
            partial_score_udf(utf8_bytes(column(text_col))).alias("p"),
        )
        # Materialize immediately so that row ids stay stable across task retries.
        with_row_ids = partial_scores.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "p.*"
        )
        partial_scores = Workspace(spark).store(with_row_ids, "partial-scores")

        def class_factor(from_col: str, to_col: str) -> Column:
            return F.get(
                _array_literal(factors.ravel()),
                F.col(from_col) * len(factors) + F.col(to_col),
            )

        suffix_classes = _array_literal(
            self.clustering.classes[: 1 + NUM_SUFFIX_BUCKETS]
        )
        rare_words = _join_labels(
            partial_scores.select("row", F.inline("rare")),
            self.vocabulary,
            self.vocabulary_bytes,
            lambda word: F.get(suffix_classes, _suffix_bucket(word)).cast("int"),
        )
        incoming = F.when(
            F.col("before") != _OUT_OF_LEXICON, class_factor("before", "label")
        ).otherwise(0)
        rare_scores = rare_words.groupBy("row").agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.zeroifnull("n") + smoothing)).alias(
                "rare_log_counts"
            ),
            F.sum(F.col("times") * (incoming + class_factor("label", "after"))).alias(
                "rare_log_classes"
            ),
        )
        num_end_tokens = int(self.clustering.transitions[0].sum())
        vocab_size = int(self.words_per_class.sum()) + (num_end_tokens > 0)
        log_total = float(np.log10(self.train_tokens + smoothing * (vocab_size + 1)))
        log_end = float(np.log10(num_end_tokens + smoothing))
        n_tokens = F.col("n_words") + 1
        log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
        score = log_counts + F.col("log_classes") + F.zeroifnull("rare_log_classes")
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_known") + F.zeroifnull("rare_known") + int(num_end_tokens > 0)
            ).alias("n_known"),
            (log_counts + log_end - n_tokens * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def _suffix_bucket(word: Column) -> Column:
    """Hash a word's suffix to a bucket from 1 to ``NUM_SUFFIX_BUCKETS``."""
    return 1 + F.pmod(
        F.hash(F.substring(word, -SUFFIX_BYTES, SUFFIX_BYTES)),
        F.lit(NUM_SUFFIX_BUCKETS),
    )


def _with_units(counts: DataFrame, min_count: int, work: Workspace) -> DataFrame:
    """Give frequent words their own unit id by descending count, and rare words a suffix bucket."""
    frequent = counts.filter(F.col("n") >= min_count).withColumn("rarity", -F.col("n"))
    frequent = number_rows(
        frequent, "label", ["rarity", "word"], work, start_after=NUM_SUFFIX_BUCKETS
    )
    bucketed = counts.filter(F.col("n") < min_count).withColumn(
        "label", _suffix_bucket(F.col("word"))
    )
    return work.store(
        bucketed.union(frequent.select("word", "n", F.col("label").cast("int"))),
        "units",
    )


def _join_labels(
    rare: DataFrame,
    vocabulary: DataFrame,
    size: int,
    fallback_label: Callable[[Column], Column],
) -> DataFrame:
    """Join each word's ``n`` and ``label`` to ``_RARE_BIGRAM_SCHEMA`` rows and resolve ``after``.

    ``size`` is the estimated size in bytes of the vocabulary as a hash table. A shuffle hash join
    avoids sorting the much larger ``rare`` side, but cannot spill to disk.
    """
    num_partitions = int(rare.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if size <= num_partitions * MAX_HASHED_BYTES:
        vocabulary = vocabulary.hint("shuffle_hash")
    next_labels = vocabulary.select(F.col("word").alias("next"), "label")
    pairs = rare.filter(F.col("after") == _OUT_OF_LEXICON).join(
        next_labels, "next", "left"
    )
    pairs = pairs.withColumn(
        "after", F.coalesce("label", fallback_label(F.col("next")))
    ).drop("label")
    rare = (
        rare.filter(F.col("after") != _OUT_OF_LEXICON).unionByName(pairs).drop("next")
    )
    joined = rare.join(vocabulary, "word", "left")
    return joined.withColumn(
        "label", F.coalesce("label", fallback_label(F.col("word")))
    )


def _contexts(
    texts: DataFrame,
    units: DataFrame,
    size: int,
    lexicon: Lexicon,
    num_blocks: int,
    work: Workspace,
) -> DataFrame:
    """Count all bigrams: in-lexicon bigrams map-side, and the rest after a vocabulary join."""

    def to_packed_contexts(
        df: DataFrame, read_bigrams: Callable[[Iterator], Iterator[Bigrams]]
    ) -> DataFrame:
        return map_slices(
            df,
            lambda batches: pack_contexts(read_bigrams(batches), num_blocks),
            PACKED_CONTEXTS_SCHEMA,
        )

    lexicon_bc = broadcast_model(work.spark, lexicon)
    scratch = Workspace(work.spark)
    bigrams = map_slices(
        texts,
        partial(_find_bigrams, lexicon_bc),
        f"struct<{_RARE_BIGRAM_SCHEMA}, contexts: binary>",
    )
    bigrams = scratch.store(bigrams, "bigrams")
    frequent = bigrams.select("contexts").dropna()
    rare = bigrams.drop("contexts").dropna(subset="word")
    rare = _join_labels(rare, units, size, _suffix_bucket).select(
        "before", "label", "after", "times"
    )
    packed = to_packed_contexts(frequent, unpack_bigrams).union(
        to_packed_contexts(rare, partial(map, _rare_bigrams))
    )
    contexts = gather_contexts(packed, num_blocks, work)
    scratch.clear()
    return contexts


def _build_lexicon(vocabulary: DataFrame, max_bytes: int) -> Lexicon:
    """Collect the most frequent words that fit in ``max_bytes``, using a histogram for the cutoff."""
    entry_bytes = F.length("word") + 16
    histogram = vocabulary.groupBy(F.floor(16 * F.log2("n"))).agg(
        F.min("n"), F.sum(entry_bytes)
    )
    is_frequent = F.lit(False)
    for _, bin_min_count, bin_bytes in sorted(histogram.collect(), reverse=True):
        if (max_bytes := max_bytes - bin_bytes) < 0:
            break
        is_frequent = F.col("n") >= bin_min_count
    entries = vocabulary.filter(is_frequent).toArrow()
    words = entries["word"].cast(pa.large_binary()).combine_chunks()
    return Lexicon(words, entries["n"].to_numpy(), entries["label"].to_numpy())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Pre-aggregate word counts across batches to reduce the data sent back to the JVM."""

    def flush(pending: list[pa.StructArray]) -> dict:
        words = pa.chunked_array(
            [batch_counts.field("values") for batch_counts in pending]
        )
        # The default memory pool would retain the old allocation each time the hash table grows.
        words = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
        distinct_words = words.chunk(0).dictionary
        totals = np.zeros(len(distinct_words), np.int64)
        for chunk, batch_counts in zip(words.chunks, pending, strict=True):
            totals[chunk.indices.to_numpy()] += batch_counts.field("counts").to_numpy()
        pending.clear()
        return {"word": distinct_words, "n": totals}

    pending = []
    for batch in batches:
        if words := Words(batch["text"].to_pylist()):
            pending.append(words.take().value_counts())
        if sum(map(len, pending)) >= MERGE_THRESHOLD:
            yield flush(pending)
    if pending:
        yield flush(pending)
    # Python workers are reused, and later stages cannot use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


class _Tokens:
    """Word labels for a batch of texts, with a boundary before the first text and after each."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon) -> None:
        self.words = Words(texts.to_pylist())
        word_ids, self._distinct = self.words.numbered()
        labels, self.counts = (
            values[word_ids] for values in lexicon.look_up(self._distinct)
        )
        self.labels = np.insert(labels, self.words.bounds, 0)
        self._numbers = np.insert(word_ids, self.words.bounds, 0)

    def listed_bigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions and both labels of bigrams with no out-of-lexicon word."""
        in_lexicon = self.labels != _OUT_OF_LEXICON
        positions = np.flatnonzero(in_lexicon[:-1] & in_lexicon[1:])
        return positions, self.labels[positions], self.labels[positions + 1]

    def rare(self, group_ids: np.ndarray) -> tuple[np.ndarray, dict]:
        """Return sorted group ids and their ``_RARE_BIGRAM_SCHEMA`` fields, counted per group."""
        positions = np.flatnonzero(self.labels == _OUT_OF_LEXICON)
        keys = {
            "group": group_ids[positions],
            "word": self._numbers[positions],
            "before": self.labels[positions - 1],
            "after": self.labels[positions + 1],
            "next": pa.array(
                self._numbers[positions + 1],
                mask=self.labels[positions + 1] != _OUT_OF_LEXICON,
            ),
        }
        grouped = pa.table(keys).group_by(list(keys), use_threads=False)
        aggregated = grouped.aggregate([([], "count_all")]).sort_by("group")
        fields = {name: aggregated[name].combine_chunks() for name in keys}
        fields["times"] = aggregated["count_all"].combine_chunks()
        for name in "word", "next":
            fields[name] = self._distinct.take(fields[name]).cast(pa.binary())
        return fields.pop("group").to_numpy(), fields


def _find_bigrams(
    lexicon: Broadcast[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield ``_RARE_BIGRAM_SCHEMA`` rows and one ``contexts`` row of in-lexicon bigrams per batch."""
    for batch in batches:
        tokens = _Tokens(batch["text"], lexicon.value)
        group_ids, rare = tokens.rare(np.zeros_like(tokens.labels))
        yield rare | {"contexts": pa.nulls(len(group_ids), pa.binary())}
        _, first, second = tokens.listed_bigrams()
        yield {name: [None] for name in rare} | {
            "contexts": [pack_bigrams(first, second)]
        }
    pa.default_memory_pool().release_unused()


def _rare_bigrams(batch: pa.RecordBatch) -> Bigrams:
    """Expand rare-word rows to bigrams; two adjacent rare words count once, under the first."""
    before, labels, after, counts = (values.to_numpy() for values in batch.columns)
    prev_in_lexicon = before != _OUT_OF_LEXICON
    field_pairs = zip((before, labels, counts), (labels, after, counts), strict=True)
    return tuple(
        np.append(incoming[prev_in_lexicon], outgoing)
        for incoming, outgoing in field_pairs
    )


def _score_frequent_words(
    tables: Broadcast[tuple], added: float, texts: pa.Array
) -> pa.Array:
    """Compute the part of each text's score that does not need rare-word counts or classes."""
    lexicon, log_class_factors = tables.value
    tokens = _Tokens(texts, lexicon)
    words, counts = tokens.words, tokens.counts
    word_text_ids = np.repeat(np.arange(len(texts)), words.counts)
    token_text_ids = np.repeat(np.arange(len(texts)), words.counts + 1)
    positions, first, second = tokens.listed_bigrams()
    rare_text_ids, rare = tokens.rare(token_text_ids)

    in_lexicon = counts > 0
    fields = {
        "n_words": words.counts,
        "n_known": np.bincount(word_text_ids[in_lexicon], minlength=len(texts)),
        "log_counts": np.bincount(
            word_text_ids, in_lexicon * np.log10(counts + added), len(texts)
        ),
        "log_classes": np.bincount(
            token_text_ids[positions], log_class_factors[first, second], len(texts)
        ),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_text_ids, np.arange(len(texts) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(list(rare.values()), list(rare)),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
