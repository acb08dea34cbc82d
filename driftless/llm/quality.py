"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, in pure Spark SQL."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name
from driftless.operators.lookup import split_by_keys
from driftless.workspace import Workspace

SYMBOL = r"[#*$%&|<>]"

# Weights are fixed-point integers (millionths of a nat), so sums are exact and deterministic.
UNITS_PER_NAT = 1_000_000

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class LikelihoodRatio:
    """Hashed unigram and bigram model with weights log P(bucket | target) - log P(bucket | raw)."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        *,
        text_col: str = "text",
        buckets: int = 8192,
        raw_share: float = 0.01,
    ) -> LikelihoodRatio:
        """Fit the weights from n-gram counts of the trusted ``target`` texts and the ``raw`` texts.

        Each task emits at most ``buckets`` counts. The raw distribution uses add-one smoothing.
        The target distribution is smoothed towards it in two ways: a prior worth one count per
        bucket shrinks the weights for a small target (to zero for an empty one), and interpolation
        by ``raw_share`` bounds the penalty for a single n-gram. Null texts are ignored. Both inputs
        are deduplicated, so a text's score does not depend on its number of duplicates.
        """
        target_counts = _bucket_counts(target, text_col, buckets)
        raw_counts = _bucket_counts(raw, text_col, buckets)
        target_total = sum(target_counts) + buckets
        raw_total = sum(raw_counts) + buckets
        weights = []
        for target_count, raw_count in zip(target_counts, raw_counts, strict=True):
            p_raw = (raw_count + 1) / raw_total
            p_target = (target_count + buckets * p_raw) / target_total
            ratio = (1 - raw_share) * p_target / p_raw + raw_share
            weights.append(round(UNITS_PER_NAT * math.log(ratio)))
        return cls(tuple(weights))

    def score(self, text: Column) -> Column:
        """Return the log-likelihood ratio in nats per n-gram, or 0 for a text with no tokens."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<bigint>")

        def mean_weight(hashes: Column) -> Column:
            total = F.aggregate(
                hashes,
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + F.get(weights, F.pmod(x, len(self.weights))),
            )
            return total / F.greatest(F.size(hashes), F.lit(1)) / UNITS_PER_NAT

        return _evaluate_once(_ngram_hashes(text), mean_weight)


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    text_col: str = "text",
    output_col: str = "quality",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_score: float = -0.2,
) -> DataFrame:
    """Add or replace ``output_col``, a struct of per-document quality metrics and filter flags.

    Words are split on ASCII whitespace. ``n_words`` and ``word_chars`` count words and their code
    points, ``n_symbols`` the characters matching ``SYMBOL``, ``n_dup_lines`` the non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` the words in any trigram that occurs
    more than once. ``base_failed`` flags texts that are too short or too repetitive. The rest are
    flagged ``kept`` if their ``score`` is at least ``min_score``; the default rejects texts whose
    n-grams are on average about 20% less frequent in trusted text than in the corpus.

    Null and empty texts have no words, so their metrics are 0 and they fail the rules. The result
    depends only on the row's text, so duplicates get the same result. Other columns pass through.
    """
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))

    def add_filter_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > max_repeated_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < min_words) | is_repetitive
        is_kept = ~base_failed & (metrics.score >= min_score)
        return metrics.withField("base_failed", base_failed).withField("kept", is_kept)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": _repeated_lines(text),
            "n_repeat_words": _repeated_words(words),
        }
        count_cols = [
            count.cast("bigint").alias(name) for name, count in counts.items()
        ]
        return F.struct(*count_cols, model.score(text).alias("score"))

    quality = _evaluate_once(
        _evaluate_once(_words(text), compute_metrics), add_filter_flags
    )
    # Use explode to evaluate this once; the optimizer would inline a plain column into each filter.
    return docs.withColumn(output_col, F.explode(F.array(quality)))


def drop_low_quality(docs: DataFrame, model: LikelihoodRatio, **options) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``."""
    quality_col = make_unique_name("quality", docs.columns)
    scored_df = score_quality(docs, model, output_col=quality_col, **options)
    return scored_df.filter(F.col(quality_col)["kept"]).drop(quality_col)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), func)[0]


def _words(text: Column) -> Column:
    """Split on ASCII whitespace; a fixed delimiter is several times faster than matching words."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _ngram_hashes(text: Column) -> Column:
    """Return the unigram and bigram hashes, padding the last bigram with an empty string.

    Case is preserved and punctuation runs are separate tokens, as both help detect low quality.
    """

    def hash_ngrams(tokens: Column) -> Column:
        def hash_bigram(token: Column, next_token: Column) -> Column:
            return F.hash(token, F.coalesce(next_token, F.lit("")))

        unigrams = F.transform(tokens, lambda token: F.hash(token))
        return F.concat(unigrams, _zip_with_next(tokens, hash_bigram))

    text = F.coalesce(text.cast("string"), F.lit(""))
    return _evaluate_once(
        _words(F.regexp_replace(text, r"\p{Punct}+", " $0 ")), hash_ngrams
    )


def _zip_with_next(
    elements: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the next one; the last is combined with null."""
    return F.zip_with(elements, F.slice(elements, 2, F.size(elements)), combine)


def _distinct_texts(docs: DataFrame, text_col: str, workspace: Workspace) -> DataFrame:
    """Deduplicate texts, detecting duplicates by digest to avoid shuffling the unique ones."""
    texts = docs.select(column(text_col).cast("string").alias("text"))
    # Use explode so the digest is not recomputed for each reference in a join.
    texts = texts.withColumn("digest", F.explode(F.array(F.unhex(F.sha2("text", 256)))))
    duplicate_digests = workspace.store_counted(
        texts.groupBy("digest").count().filter("count > 1"), "repeated"
    )
    [unique_df], [duplicates_df] = split_by_keys(
        [texts], duplicate_digests, ["digest"], "count"
    )
    return unique_df.select("text").union(duplicates_df.select("text").distinct())


def _bucket_counts(docs: DataFrame, text_col: str, buckets: int) -> list[int]:
    workspace = Workspace(docs.sparkSession)
    texts = _distinct_texts(docs, text_col, workspace)
    hashes = texts.select(F.explode(_ngram_hashes(F.col("text"))).alias("hash"))
    counts = dict(hashes.groupBy(F.pmod("hash", buckets)).count().collect())
    workspace.clear()
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _repeated_lines(text: Column) -> Column:
    non_blank = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        non_blank, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _repeated_words(words: Column, n: int = 3) -> Column:
    """Count the words covered by repeated n-grams, using sorting to scale to long texts.

    N-grams are first sorted as integers, with the hash in the high bits and the position in the
    low bits. Only those with matching hashes are then sorted and compared as strings.
    """

    def encode_ngram(ngram: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(ngram), _POSITION_BITS).bitwiseOR(
            start.cast("bigint")
        )

    def same_hash(first: Column, second: Column) -> Column:
        return F.shiftright(first.bitwiseXOR(second), _POSITION_BITS) == 0

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(_POSITION_MASK).cast("int")
        text = F.concat_ws(" ", *[F.get(words, start + i) for i in range(n)])
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = _zip_with_next(
            starts, lambda start, next_start: F.least(F.lit(n), next_start - start)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.arrays_zip(
        *[F.slice(words, i + 1, F.size(words) - n + 1) for i in range(n)]
    )
    candidates = F.array_distinct(
        _alike_neighbours(F.transform(ngrams, encode_ngram), same_hash)
    )
    repeats = _alike_neighbours(
        F.transform(candidates, decode_ngram), lambda a, b: a.text == b.text
    )
    return F.when(
        F.size(words) > n,
        _evaluate_once(F.sort_array(repeats.start), count_covered_words),
    ).otherwise(0)


def _alike_neighbours(
    elements: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return both elements of each adjacent pair that satisfies ``is_match``."""

    def pair_matches(sorted_elements: Column) -> Column:
        return _zip_with_next(
            sorted_elements, lambda a, b: F.when(is_match(a, b), F.array(a, b))
        )

    return F.flatten(
        F.array_compact(_evaluate_once(F.sort_array(elements), pair_matches))
    )
