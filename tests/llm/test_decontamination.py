"""Test benchmark contamination detection against a brute-force search."""

from random import Random

import numpy as np
import pytest

from driftless.llm import wu_manber
from driftless.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_overlap,
)
from driftless.llm.words import NOT_ALPHANUMERIC, Words
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, table

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def generate_random_text(rng, max_words):
    words = rng.choices(
        ["a", "B", "b", "é", "É", "7", "averylongword"], k=rng.randint(0, max_words)
    )
    return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)


@pytest.mark.parametrize("colliding_hashes", [False, True])
@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_index_search_matches_brute_force(monkeypatch, window, colliding_hashes):
    monkeypatch.setattr(wu_manber, "LANE_WORDS", 17)
    if colliding_hashes:
        original_hashes = Words.hashes
        monkeypatch.setattr(
            Words, "hashes", lambda *args: original_hashes(*args) & np.uint64(1)
        )
    rng = Random(window)
    items = [(str(i), generate_random_text(rng, 9)) for i in range(12)]
    texts = [generate_random_text(rng, 300) for _ in range(20)]
    index = BenchmarkIndex(
        [(item_id, text.encode()) for item_id, text in items], window
    )
    words = Words([text.encode() for text in texts], NOT_ALPHANUMERIC)
    is_hit, items_by_text = index.search(words)
    for i, (text, hit_mask) in enumerate(
        zip(texts, np.split(is_hit, words.bounds[1:-1]), strict=True)
    ):
        actual = len(hit_mask), set(np.flatnonzero(hit_mask)), sorted(items_by_text[i])
        assert actual == brute_force_contamination(text, items, window)


def test_search_skips_most_words_of_unrelated_text(monkeypatch):
    index = BenchmarkIndex([("1", generate_text(1, 500, "xa yo zu wi").encode())], 10)
    words = Words([generate_text(2, 20_000).encode()])
    hashed_counts = []
    original_hashes = words.hashes
    monkeypatch.setattr(
        words,
        "hashes",
        lambda positions: hashed_counts.append(len(positions))
        or original_hashes(positions),
    )
    assert not index.search(words)[0].any()
    assert sum(hashed_counts) < len(words) / 2


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_overlap_handles_edge_case_rows(spark, block_bytes):
    passage = generate_text(1, 30)
    items = [
        (2, passage),
        (10, passage),
        (10, passage),
        (3, "Short, ITEM"),
        (None, "no id"),
        (4, None),
        (5, "?!"),
    ]
    first_nine_words = passage.rsplit(" ", 21)[0]
    remaining_words = passage.split(" ", 9)[9]
    texts = [
        *EDGE_CASE_TEXTS,
        first_nine_words,
        remaining_words,
        "short\nitem; no-id",
        f"{generate_text(2, 300_000)} {passage.upper()}",
    ]
    overlap_df = find_benchmark_overlap(
        documents(texts), table(ITEMS_SCHEMA, *items), block_bytes=block_bytes
    )
    for text, overlap in zip(
        texts, collect_by_doc_id(overlap_df.drop("text"), "overlap"), strict=True
    ):
        hit_positions = {
            position for span in overlap.spans for position in range(*span)
        }
        assert (
            overlap.n_words,
            hit_positions,
            overlap["items"],
        ) == brute_force_contamination(text, items, 10)
        assert overlap.n_hit == len(hit_positions)


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [(1, "a leaked answer"), (2, "clean"), (2, "clean"), (None, None)]
    docs_df = with_clashing_columns(table(DOCS_SCHEMA, *rows))
    benchmark_df = table(ITEMS_SCHEMA, (1, "leaked answer"))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df) == bag(docs_df.filter("doc_id IS DISTINCT FROM 1"))
    assert bag(drop_contaminated(docs_df, table(ITEMS_SCHEMA))) == bag(docs_df)
    assert drop_contaminated(table(DOCS_SCHEMA), benchmark_df).collect() == []
