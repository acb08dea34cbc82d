"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftless.functions.names import column
from driftless.llm.tasks import (
    MAX_MODEL_BYTES,
    broadcast_model,
    make_arrow_udf,
    iter_rows,
    map_slices,
    hash_uniform,
    utf8_bytes,
)
from driftless.operators.lookup import broadcast_if_small
from driftless.workspace import CountedRows, Workspace

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "struct<language: string, nearest: string, score: double, rejected: boolean>"
)

MAX_NGRAM_ORDER = 3
DIMENSION_BITS = 15
DIMENSIONS = 1 << DIMENSION_BITS

# Chunk size, in characters, for counting n-grams in long texts.
PIECE_CHARS = 1 << 20

KMEANS_ITERATIONS = 10

# Rejection threshold, as a fraction of the 5th-percentile similarity in a language's sample.
REJECTION_RATIO = 0.5

# A cluster is mislabelled if it is at least this similar to another language and less so to its own.
MISLABELLED_SIMILARITY = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalised centroids, one per column, each with a language and a cosine threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    floors: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        text_col: str = "text",
        language_col: str = "lang",
        centroids_per_language: int = 4,
        texts_per_language: int = 512,
    ) -> LanguageModel:
        """Fit character n-gram IDF weights on all labelled rows and cluster a sample per language.

        Up to ``texts_per_language`` distinct full texts are sampled by hash, so a dominant
        language or a heavily duplicated text does not cause skew. Rows with a null language or no
        letters are ignored; a model with no usable training data predicts ``und`` for every text.
        """
        spark = labelled_df.sparkSession
        rows = labelled_df.select(
            column(language_col).cast("string").alias("language"),
            utf8_bytes(column(text_col)).alias("text"),
        ).filter(F.col("language").isNotNull() & (F.length("text") > 0))
        distinct_count = F.approx_count_distinct("text").alias("texts")
        text_counts = Workspace(spark).store_counted(
            rows.groupBy("language").agg(distinct_count), "languages"
        )
        if text_counts.size * centroids_per_language * DIMENSIONS * 4 > MAX_MODEL_BYTES:
            raise ValueError(
                f"The centroids of {text_counts.size} languages would not fit in a worker"
            )

        idf = _inverse_document_frequencies(rows.select("text"))
        idf_broadcast = broadcast_model(spark, idf)
        clusters = (
            _sample_per_language(rows, text_counts, texts_per_language)
            .groupBy("language")
            .applyInArrow(
                lambda sample: _spherical_kmeans(
                    sample, idf_broadcast.value, centroids_per_language
                ),
                "language string, cluster bigint, total array<float>, floor double",
            )
            .toArrow()
            .sort_by([("language", "ascending"), ("cluster", "ascending")])
        )
        languages = np.array(clusters["language"].to_pylist(), object)
        cluster_sums = (
            clusters["total"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, DIMENSIONS)
        )
        is_valid = ~_find_mislabelled_clusters(cluster_sums, languages)
        centroids = np.ascontiguousarray(_l2_normalise(cluster_sums[is_valid]).T)
        return cls(
            idf,
            centroids,
            list(languages[is_valid]),
            clusters["floor"].to_numpy()[is_valid],
        )

    def predict(self, text: bytes) -> tuple[str, str, float, bool]:
        """Predict the language of one text and return the ``PREDICTION_SCHEMA`` fields."""
        indices, weights = _tfidf_vector(text, self.idf)
        if not len(indices) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids[indices]
        best = similarities.argmax()
        nearest = self.languages[best]
        rejected = bool(similarities[best] < self.floors[best])
        score = min(float(similarities[best]), 1.0)
        return UNDETERMINED if rejected else nearest, nearest, score, rejected


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    output_col: str = "identified",
) -> DataFrame:
    """Add or replace ``output_col`` with a struct holding the predicted language of each text.

    ``nearest`` is the language of the closest centroid (the first one on a tie), and ``score`` is
    the cosine similarity to it. A text is ``rejected`` if it scores far below that language's
    training texts, which is typical of unknown languages and very short texts. ``language`` is
    ``und`` for rejected texts and equals ``nearest`` otherwise. Null texts and texts with no
    letters get ``und`` in both fields and a score of 0. Each prediction depends only on the row's
    full text. Other columns are preserved.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predict_udf = make_arrow_udf(
        docs.sparkSession, partial(_predict_batch, model_broadcast), PREDICTION_SCHEMA
    )
    return docs.withColumn(output_col, predict_udf(utf8_bytes(column(text_col))))


def _predict_batch(model: Broadcast[LanguageModel], texts: pa.Array) -> list[tuple]:
    return [model.value.predict(text) for text in texts.to_pylist()]


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The extra last entry counts the documents with at least one n-gram.
        doc_freqs = np.zeros(DIMENSIONS + 1, np.int64)
        for row in iter_rows(batches):
            indices, _ = ngram_counts(row["text"])
            doc_freqs[indices] += 1
            doc_freqs[-1] += len(indices) > 0
        nonzero_indices = np.flatnonzero(doc_freqs)
        yield {"dimension": nonzero_indices, "texts": doc_freqs[nonzero_indices]}

    partial_counts = map_slices(
        texts, count_doc_freqs, "dimension bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("dimension").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(DIMENSIONS + 1)
    doc_freqs[totals["dimension"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    rows: DataFrame, text_counts: CountedRows, sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    Rows are pre-filtered at twice the target sampling rate to reduce the shuffle.
    """
    sample_key = hash_uniform("text")
    candidates = rows.join(broadcast_if_small(text_counts), "language")
    candidates = candidates.filter(
        sample_key * F.col("texts") <= 2 * sample_size
    ).select("language", "text")
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(sample_key, "text")
    )
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )


def _spherical_kmeans(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Cluster one language's sample; return each cluster's vector sum and rejection threshold."""
    vectors = np.zeros((len(sample), DIMENSIONS), np.float32)
    for row, text in enumerate(sample.sort_by("place")["text"]):
        indices, weights = _tfidf_vector(text.as_py(), idf)
        vectors[row, indices] = weights
    has_features = vectors.any(axis=1)
    cluster_sums, threshold = vectors[:0], 0.0
    if has_features.any():
        cluster_sums = _seeds(vectors, has_features, num_clusters)
        for _ in range(KMEANS_ITERATIONS):
            assignments = (vectors @ _l2_normalise(cluster_sums).T).argmax(axis=1)
            membership = has_features & (
                assignments == np.unique(assignments[has_features])[:, None]
            )
            cluster_sums = membership.astype(np.float32) @ vectors
        similarities = (vectors @ _l2_normalise(cluster_sums).T).max(axis=1)
        threshold = REJECTION_RATIO * float(
            np.quantile(similarities[has_features], 0.05)
        )
    return pa.table(
        {
            "language": sample["language"][: len(cluster_sums)],
            "cluster": np.arange(len(cluster_sums)),
            "total": pa.array(list(cluster_sums), pa.list_(pa.float32())),
            "floor": np.full(len(cluster_sums), threshold),
        }
    )


def _seeds(vectors: np.ndarray, is_valid: np.ndarray, num_clusters: int) -> np.ndarray:
    """Sample k-means++ seeds, weighting vectors by cosine distance to the nearest existing seed."""
    rng = np.random.default_rng(0)
    seed_indices = []
    distances = is_valid.astype(float)
    while len(seed_indices) < num_clusters and distances.max() > 1e-4:
        seed_indices.append(rng.choice(len(vectors), p=distances / distances.sum()))
        distances = np.clip(1 - vectors @ vectors[seed_indices[-1]], 0, distances)
    return vectors[seed_indices]


def _find_mislabelled_clusters(
    cluster_sums: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    """Return a mask of the clusters that would misclassify texts from another language."""
    same_language = (languages[:, None] == languages).astype(np.float32)
    sim_to_means = (
        _l2_normalise(cluster_sums) @ _l2_normalise(same_language @ cluster_sums).T
    )
    max_other_sim = np.where(same_language, 0, sim_to_means).max(axis=1, initial=0)
    return (max_other_sim >= MISLABELLED_SIMILARITY) & (
        max_other_sim > sim_to_means.diagonal() + 1e-4
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _tfidf_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's L2-normalised TF-IDF vector in sparse form, as (indices, weights)."""
    indices, counts = ngram_counts(text)
    return indices, _l2_normalise((1 + np.log(counts, dtype=np.float32)) * idf[indices])


def ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return (indices, counts) for the hashed character n-grams of a text's lowercased words."""
    decoded = f" {text.decode(errors='replace')} "
    if not any(map(str.isalpha, decoded)):
        return np.empty(0, int), np.empty(0, int)
    codepoints = _build_case_fold_table().take(
        np.frombuffer(decoded.encode("utf-32-le"), np.uint32), mode="clip"
    )
    is_letter = codepoints != ord(" ")
    codepoints = codepoints[np.append(True, is_letter[1:] | is_letter[:-1])]
    counts = None
    for start in range(0, len(codepoints), PIECE_CHARS):
        hashes = np.zeros(min(PIECE_CHARS, len(codepoints)), np.uint32)
        buckets = []
        for offset in range(MAX_NGRAM_ORDER):
            next_chars = codepoints[start + offset : start + offset + PIECE_CHARS]
            hashes = (hashes[: len(next_chars)] ^ next_chars) * np.uint32(0x9E3779B1)
            buckets.append(hashes >> (32 - DIMENSION_BITS))
        chunk_counts = np.bincount(np.concatenate(buckets), minlength=DIMENSIONS)
        counts = chunk_counts if counts is None else counts + chunk_counts
    indices = np.flatnonzero(counts > 0)
    return indices, counts[indices]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space.

    Only the first four Unicode planes are included, since the others contain no letters.
    """
    characters = map(chr, range(4 << 16))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)
