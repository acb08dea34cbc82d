"""Test chunked BPE encoding against tiktoken on unsplit texts, and round-trip decoding."""

import os
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftless.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    Vocabulary,
    safe_chunks,
)
from driftless.llm.jobs import RANK_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import table

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0　\x1c\x85'sa1é.。中あ🙂́",
    "  ",
    "'ll",
    "Word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def whole(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_to_cut(rank_file):
    return Vocabulary(rank_file.read_bytes(), chunk_chars=2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_chunking_preserves_token_ids(eager_to_cut, whole, texts):
    encoded = eager_to_cut.encode_all([text.encode() for text in texts])
    assert encoded.to_pylist() == list(map(whole.encode_ordinary, texts))


def test_splits_text_without_spaces():
    assert max(map(len, safe_chunks("中文字符。" * 1000, 50))) <= 55


def test_edge_case_and_long_texts_round_trip(spark, rank_file, whole):
    codec = BytePairCodec(spark, rank_file)
    padded_text = " " * 1_200_000 + "x"
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(1, 100_000),
        "ab" * 100_000,
        "a\n" * 100_000,
    ]
    encoded_df = with_clashing_columns(documents([*texts, padded_text])).withColumn(
        "ids", codec.encode(F.col("text"))
    )
    rows = collect_by_doc_id(
        encoded_df.select(
            "doc_id", F.struct("ids", codec.decode(F.col("ids"))).alias("r")
        ),
        "r",
    )
    assert [ids for ids, _ in rows[:-1]] == [
        whole.encode_ordinary(text or "") for text in texts
    ]
    assert [data.decode() for _, data in rows] == [
        text or "" for text in [*texts, padded_text]
    ]
    assert documents([]).select(codec.encode(F.col("text"))).collect() == []


def test_decode_returns_raw_bytes_or_null(spark, rank_file, whole):
    partial_char_ids = whole.encode_ordinary("𝒪")[:1]
    ids_df = table(
        "doc_id int, ids array<int>",
        *enumerate([partial_char_ids, None, [None], [-1], [99_999]]),
    )
    decoded_df = ids_df.withColumn(
        "data", BytePairCodec(spark, rank_file).decode(F.col("ids"))
    )
    partial_bytes, *invalid_results = collect_by_doc_id(decoded_df, "data")
    assert 0 < len(partial_bytes) < 4 and "𝒪".encode().startswith(partial_bytes)
    assert invalid_results == [None] * 4
