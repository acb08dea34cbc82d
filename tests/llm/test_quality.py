"""Test quality metrics against a Python reference and the likelihood ratio on synthetic noise."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from driftless.llm.quality import LikelihoodRatio, drop_low_quality, score_quality
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, table

CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(60)]
NOISY_TEXTS = [
    generate_text(seed, 120).replace(" ", noise)
    for seed, noise in enumerate([" | ", "### ", "!! "] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return LikelihoodRatio.fit(
        documents([*CLEAN_TEXTS[:25], None]),
        documents(CLEAN_TEXTS + NOISY_TEXTS + EDGE_CASE_TEXTS),
    )


def brute_force_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force_on_edge_case_and_long_texts(model):
    rng = Random(0)
    random_texts = [
        " ".join(rng.choices(["a", "A", "b#", "🙂", "\n", "\r\n"], k=n))
        for n in range(90)
    ]
    unique_words = [f"w{n}" for n in range(40)]
    half_repeated = " ".join([*unique_words[:39], *unique_words[:13]])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        half_repeated,
        "a " * 100_000,
        generate_text(1, 100_000),
    ]
    for text, metrics in zip(
        texts,
        collect_by_doc_id(score_quality(documents(texts), model), "quality"),
        strict=True,
    ):
        assert (*metrics[:5], metrics.base_failed) == brute_force_quality_metrics(text)
        assert not (metrics.base_failed and metrics.kept)


def test_score_is_mean_log_ratio_of_hashed_ngrams(spark):
    target_texts = ["a b", "a"]
    raw_texts = ["a b", "a", "c!! c!!"]
    num_buckets = 64
    ngrams = [
        ["a"],
        ["b"],
        ["c"],
        ["!!"],
        ["a", "b"],
        ["b", ""],
        ["a", ""],
        ["c", "!!"],
        ["!!", "c"],
        ["!!", ""],
    ]
    hashes = (
        spark.range(1).select([F.hash(*map(F.lit, ngram)) for ngram in ngrams]).first()
    )
    bucket_by_ngram = {
        tuple(ngram): value % num_buckets
        for ngram, value in zip(ngrams, hashes, strict=True)
    }

    def extract_features(*texts):
        tokens = [re.findall(r"\w+|!+", text) for text in texts]
        bigrams = [
            bigram for t in tokens for bigram in zip(t, [*t[1:], ""], strict=True)
        ]
        return [
            bucket_by_ngram[ngram]
            for bigram in bigrams
            for ngram in (bigram[:1], bigram)
        ]

    def log_ratio(feature):
        p_raw = (extract_features(*raw_texts).count(feature) + 1) / (
            len(extract_features(*raw_texts)) + num_buckets
        )
        p_target = (
            extract_features(*target_texts).count(feature) + num_buckets * p_raw
        ) / (len(extract_features(*target_texts)) + num_buckets)
        return math.log(0.99 * p_target / p_raw + 0.01)

    fitted_model = LikelihoodRatio.fit(
        documents(target_texts), documents(raw_texts), buckets=num_buckets
    )
    scores = collect_by_doc_id(
        documents(raw_texts).withColumn("score", fitted_model.score(F.col("text"))),
        "score",
    )
    expected = [
        sum(map(log_ratio, extract_features(text))) / len(extract_features(text))
        for text in raw_texts
    ]
    assert scores == pytest.approx(expected, abs=1e-5)


def test_drops_noisy_rows_and_preserves_unlabelled_clean_rows(model):
    clean_rows = [
        *enumerate(CLEAN_TEXTS[25:]),
        (0, CLEAN_TEXTS[25]),
        (None, CLEAN_TEXTS[26]),
    ]
    filtered_df = drop_low_quality(
        with_clashing_columns(table(DOCS_SCHEMA, *clean_rows, *enumerate(NOISY_TEXTS))),
        model,
    )
    assert bag(filtered_df) == bag(
        with_clashing_columns(table(DOCS_SCHEMA, *clean_rows))
    )


def test_duplicates_do_not_affect_weights(model):
    target_texts = CLEAN_TEXTS[:25] + CLEAN_TEXTS[:1] * 50
    raw_texts = (
        CLEAN_TEXTS + NOISY_TEXTS * 2 + EDGE_CASE_TEXTS * 2 + CLEAN_TEXTS[-1:] * 500
    )
    assert LikelihoodRatio.fit(documents(target_texts), documents(raw_texts)) == model


def test_empty_target_corpus_applies_only_heuristic_rules(spark):
    neutral_model = LikelihoodRatio.fit(table(DOCS_SCHEMA), documents(NOISY_TEXTS))
    assert (
        set(neutral_model.weights)
        == set(LikelihoodRatio.fit(table(DOCS_SCHEMA), table(DOCS_SCHEMA)).weights)
        == {0}
    )
    assert (
        collect_by_doc_id(
            drop_low_quality(documents([*NOISY_TEXTS, "short"]), neutral_model), "text"
        )
        == NOISY_TEXTS
    )
    assert drop_low_quality(table(DOCS_SCHEMA), neutral_model).collect() == []


def test_filter_runs_in_one_pass_without_shuffle_or_python_udfs(
    spark, data_dirs, model, capsys
):
    drop_low_quality(
        spark.read.parquet(f"{data_dirs['sf0.001']}/documents.parquet"), model
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("arrays_zip") == 1
