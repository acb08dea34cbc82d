"""Test class bigram scores against brute-force counts, and clustering against a known grammar."""

import math
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftless.llm import class_model, word_classes
from driftless.llm.class_model import ClassBigramModel, _suffix_bucket
from driftless.llm.word_classes import Clustering, exchange_gains
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import table

END_TOKEN = " "
GRAMMAR = [[f"{pos}{n}" for n in range(6)] for pos in ("Article", "noun", "verb")]


def sentences(seed, count):
    rng = Random(seed)
    return " ".join(
        rng.choice(pos_words) for _ in range(count) for pos_words in GRAMMAR
    )


TRAINING_TEXTS = [
    *(sentences(seed, 20) for seed in range(30)),
    *[generate_text(1, 40)] * 2,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a lexicon so small that rarer words must be looked up with a join."""
    docs_df = with_clashing_columns(documents(TRAINING_TEXTS))
    return ClassBigramModel.fit(docs_df, classes=6, lexicon_bytes=520)


def get_word_classes(model, words):
    words_df = table("word binary", *[(word.encode(),) for word in set(words)])
    joined_df = words_df.join(model.vocabulary, "word", "left")
    joined_df = joined_df.select("word", "label", _suffix_bucket(F.col("word")))
    class_by_word = {
        word.decode(): label or int(model.clustering.classes[bucket])
        for word, label, bucket in joined_df.collect()
    }
    return [class_by_word[word] for word in words]


def brute_force_scores(get_class, text):
    tokenized_texts = [words_of(text) for text in TRAINING_TEXTS]
    word_counts = Counter(
        word for words in tokenized_texts for word in [*words, END_TOKEN]
    )
    transitions = Counter(
        pair for w in tokenized_texts for pair in pairwise([0, *map(get_class, w), 0])
    )
    class_counts = Counter(first for first, _ in transitions.elements())
    class_vocab_sizes = Counter(map(get_class, word_counts.keys() - {END_TOKEN}))
    tokens, score = [*words_of(text), END_TOKEN], 0
    for token, (prev_class, curr_class) in zip(
        tokens, pairwise([0, *map(get_class, tokens[:-1]), 0]), strict=True
    ):
        score += math.log10(
            (transitions[prev_class, curr_class] + 0.1)
            / (class_counts[prev_class] + 0.1 * 7)
        )
        if curr_class:
            score += math.log10(
                (word_counts[token] + 0.1)
                / (class_counts[curr_class] + 0.1 * (class_vocab_sizes[curr_class] + 1))
            )
    smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)
    base_score = sum(
        math.log10((word_counts[token] + 0.1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in word_counts for token in tokens), base_score, score


def test_scores_match_brute_force(model):
    assert len(model.lexicon.words) < model.vocabulary.count()
    texts = [*TRAINING_TEXTS[28:], "unseen unseen noun1", generate_text(2, 100_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[2])]
    scored_rows = model.score(
        with_clashing_columns(table(DOCS_SCHEMA, *rows))
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    words = words_of(" ".join(filter(None, TRAINING_TEXTS + texts)))
    get_class = dict(zip(words, get_word_classes(model, words), strict=True)).get
    for row in scored_rows:
        assert row[1:5] == pytest.approx(
            brute_force_scores(get_class, dict(rows)[row.doc_id]), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_classes_match_grammar_and_penalize_reversed_word_order(model):
    articles, nouns, verbs = (
        set(get_word_classes(model, words_of(" ".join(pos_words))))
        for pos_words in GRAMMAR
    )
    assert not (articles & nouns or nouns & verbs or verbs & articles)
    held_out_text = sentences(99, 50)
    reversed_text = " ".join(reversed(held_out_text.split()))
    original_row, reversed_row = sorted(
        model.score(documents([held_out_text, reversed_text])).collect()
    )
    assert reversed_row.score < original_row.base_score < original_row.score


def test_repeated_words_are_clustered_by_context(spark):
    """The nouns and verbs share a suffix, and none of them fits in the lexicon."""
    nouns, verbs = ([f"{pos}{n}ing" for n in range(5000)] for pos in "nv")
    texts = [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs, strict=True)]
    fitted_model = ClassBigramModel.fit(
        documents(texts * 2), classes=8, lexicon_bytes=100
    )
    swapped_texts = [
        f"the {verb} will {noun}" for noun, verb in zip(nouns, verbs, strict=True)
    ]
    original_scores, swapped_scores = np.reshape(
        collect_by_doc_id(
            fitted_model.score(documents(texts + swapped_texts)), "score"
        ),
        (2, -1),
    )
    assert np.mean(original_scores > swapped_scores + 1) > 0.99


def test_exchange_algorithm_converges_to_local_optimum(spark):
    words = words_of(generate_text(3, 3000, syllables="ba di fu"))
    assert min(Counter(words).values()) > 1
    fitted_model = ClassBigramModel.fit(
        documents([" ".join(words)]), classes=5, tolerance=0
    )
    vocabulary, tokens = np.unique([END_TOKEN, *words], return_inverse=True)
    bigrams = np.zeros((len(vocabulary), len(vocabulary)))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.array([0, *get_word_classes(fitted_model, vocabulary[1:])])
    for word_id, target in product(range(1, len(classes)), range(1, 6)):
        membership = np.eye(6)[
            np.where(np.arange(len(classes)) == word_id, target, classes)
        ]
        candidate = Clustering(classes, membership.T @ bigrams @ membership)
        assert candidate.log_likelihood <= fitted_model.clustering.log_likelihood + 1e-5


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    bigrams = np.zeros((9, 9))
    tokens = np.append(rng.integers(9, size=400), 0)
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes, unit = np.arange(9) % 4, 5

    def build_clustering(target):
        membership = np.eye(4)[np.where(np.arange(9) == unit, target, classes)]
        return Clustering(classes, membership.T @ bigrams @ membership)

    context_counts = (
        bigrams[:, unit] @ np.eye(4)[classes],
        bigrams[unit] @ np.eye(4)[classes],
    )
    gains = exchange_gains(
        build_clustering(1).transitions, 1, *context_counts, bigrams[unit, unit]
    )
    likelihoods = np.array(
        [build_clustering(target).log_likelihood for target in range(4)]
    )
    assert gains - gains[1] == pytest.approx(likelihoods - likelihoods[1])


@pytest.mark.parametrize("scale", [1, 10**6])
def test_batched_exchange_gains_are_exact_and_vectorized_over_classes(
    monkeypatch, scale
):
    tokens = np.random.default_rng(1).zipf(1.2, size=1500) % 90
    bigrams = np.zeros((90, 90))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), scale)
    assignments = np.arange(90) % 33

    def build_clustering(classes):
        return Clustering(
            classes, np.eye(33)[classes].T @ bigrams @ np.eye(33)[classes]
        )

    calls = []
    original_x_log_x = word_classes._x_log_x
    context_counts = (
        bigrams.T @ np.eye(33)[assignments],
        bigrams @ np.eye(33)[assignments],
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            word_classes,
            "_x_log_x",
            lambda n: calls.append(n.shape) or original_x_log_x(n),
        )
        gains = exchange_gains(
            build_clustering(assignments).transitions,
            assignments,
            *context_counts,
            bigrams.diagonal(),
        )
    for unit, unit_gains in enumerate(gains):
        candidates = (
            np.where(np.arange(90) == unit, target, assignments) for target in range(33)
        )
        deltas = [
            build_clustering(candidate).log_likelihood
            - build_clustering(assignments).log_likelihood
            for candidate in candidates
        ]
        assert unit_gains - unit_gains[assignments[unit]] == pytest.approx(
            deltas, abs=1e-9 * scale
        )
    assert len(calls) < 33


def test_class_bigram_counting_reads_only_one_context_side(spark, monkeypatch):
    bytes_read = {}
    original_collect = word_classes._collect

    def collect_spy(contexts, compute, state, returns):
        num_bytes = sum(len(packed) for row in contexts.collect() for packed in row)
        bytes_read["moving" if isinstance(state, Clustering) else "counting"] = (
            num_bytes
        )
        return original_collect(contexts, compute, state, returns)

    monkeypatch.setattr(word_classes, "_collect", collect_spy)
    fitted_model = ClassBigramModel.fit(
        documents([sentences(0, 200)]), classes=3, tolerance=10
    )
    assert fitted_model.train_tokens == 601
    assert bytes_read["counting"] < 0.6 * bytes_read["moving"]


def test_training_scans_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents([sentences(0, 20), "one rare word"])
    ClassBigramModel.fit(
        docs_df.mapInArrow(count_rows, docs_df.schema), classes=3, tolerance=10
    )
    assert rows_read.value == 4


def test_rare_word_lookup_uses_hash_join_unless_vocabulary_is_too_large(
    model, as_if_large, monkeypatch, capsys
):
    docs_df = documents(TRAINING_TEXTS[28:])
    hash_join_df = model.score(docs_df)
    monkeypatch.setattr(class_model, "MAX_HASHED_BYTES", 1)
    sort_merge_df = model.score(docs_df)
    for scores_df, expected_hash_joins in (hash_join_df, 2), (sort_merge_df, 0):
        scores_df.explain()
        assert capsys.readouterr().out.count("ShuffledHashJoin") == expected_hash_joins
    assert collect_by_doc_id(hash_join_df, "score") == pytest.approx(
        collect_by_doc_id(sort_merge_df, "score"), rel=1e-12
    )


def test_handles_empty_input(spark, model):
    assert model.score(table(DOCS_SCHEMA)).collect() == []
    empty_model = ClassBigramModel.fit(table(DOCS_SCHEMA), classes=9)
    [row] = empty_model.score(documents(["two words"])).collect()
    assert (empty_model.train_tokens, *row[1:5]) == pytest.approx((0, 3, 0, 0, -3))
