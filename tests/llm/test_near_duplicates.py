"""Test near-duplicate clusters against an all-pairs comparison, and HyperMinHash accuracy."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftless.llm import hyperminhash, near_duplicates
from driftless.llm.components import connected_components
from driftless.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from driftless.llm.similarity import SimilarityConfig
from driftless.operators import lookup
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, table


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts, shingle_size):
    words = list(map(words_of, texts))
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    labels = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def edited(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["this", "that"])
    return " ".join(words)


BROADCAST_LIMITS = {
    "as_usual": {},
    "nothing": {"MAX_BROADCAST_BYTES": 0},
    "hot_keys": {
        "MAX_BROADCAST_BYTES": 2000,
        "MAX_BROADCAST_KEYS": 3,
        "MIN_HOT_ROWS": 10,
    },
}


@pytest.mark.parametrize("broadcast", BROADCAST_LIMITS)
def test_clusters_match_brute_force(spark, monkeypatch, request, broadcast):
    if limits := BROADCAST_LIMITS[broadcast]:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(
            near_duplicates,
            "BLOCK_SHINGLES",
            12 * near_duplicates.SHINGLES_PER_TILE_ENTRY,
        )
    for name, limit in limits.items():
        monkeypatch.setattr(lookup, name, limit)
    rng = Random(0)
    unique_words = [f"w{n}" for n in range(400)]
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["A b", "a\nB", "a b c", "É b", "é b"],
        *[edited(generate_text(1, 100), rng, rng.randint(0, 5)) for _ in range(120)],
        *[
            f"{generate_text(2, 60)} {generate_text(seed, rng.randint(1, 30))}"
            for seed in range(10, 50)
        ],
        *[
            " ".join(unique_words[start : start + 93])
            for start in [*range(0, 100, 10), 101]
        ],
        *[
            long_text,
            f"{generate_text(4, 1000)} {long_text}",
            f"{long_text[:50_000]} {generate_text(5, 20_000)}",
        ],
    ]
    rng.shuffle(texts)
    clusters_df = find_near_duplicates(
        documents(texts), SimilarityConfig(shingle_words=4)
    )
    assert bag(clusters_df) == bag(brute_force_clusters(texts, 4))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    expected_rows = [(1, a), (1, b), (None, c), (9, d), (5, None), (6, None)]
    duplicate_rows = [(1, a), (2, f"{a} more"), (None, c), (None, d), (5, None)]
    docs_df = with_clashing_columns(table(DOCS_SCHEMA, *duplicate_rows, *expected_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df) == bag(
        with_clashing_columns(table(DOCS_SCHEMA, *expected_rows))
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(table(DOCS_SCHEMA)).collect() == []


def test_connected_components_of_path_and_star_graphs(spark, work):
    path = Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(999, n) for n in range(100, 200)],
        (500, 500),
    ]
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    roots_df = connected_components(table("a int, b int", *edges), work)
    assert bag(roots_df) == bag(
        (node, root) for node, root in labels.items() if node != root
    )


def test_large_component_is_distributed_across_tasks(
    spark, work, monkeypatch, as_if_large
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 5)
    monkeypatch.setattr(lookup, "MIN_HOT_ROWS", 100)
    roots_df = connected_components(
        spark.range(1, 2001).selectExpr("id AS a", "0L AS b"), work
    )
    assert bag(roots_df) == bag((node, 0) for node in range(1, 2001))
    assert max(bag(roots_df.select(F.input_file_name())).values()) < 1000


def sketches(rng, num_shared, num_unique):
    shared_hashes = rng.integers(1 << 64, size=num_shared, dtype=np.uint64)
    hash_sets = [
        np.append(
            shared_hashes, rng.integers(1 << 64, size=num_unique, dtype=np.uint64)
        )
        for _ in range(2)
    ]
    return hyperminhash.sketch_sets([np.sort(hashes) for hashes in hash_sets])


@pytest.mark.parametrize("own", [1, 20, 1000])
def test_pairs_at_threshold_have_unbiased_jaccard_estimates_and_share_lsh_band(own):
    rng = np.random.default_rng(own)
    set_size = 9 * own
    estimates = []
    for _ in range(200):
        pair = sketches(rng, 8 * own, own)
        estimates.append(
            hyperminhash.estimate_jaccard(
                pair[0], set_size, pair[1:], np.array([set_size])
            )[0]
        )
        assert (pair[0] == pair[1])[:200].reshape(40, 5).all(axis=1).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_random_collision_rate_matches_expected():
    rng = np.random.default_rng(0)
    collisions = [
        np.count_nonzero(np.equal(*sketches(rng, 0, 3000))) for _ in range(3000)
    ]
    [expected] = hyperminhash.expected_collisions(3000, np.array([3000]))
    assert np.mean(collisions) == pytest.approx(expected, rel=0.25)
