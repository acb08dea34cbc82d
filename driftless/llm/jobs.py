"""Predefined jobs that each apply one operator to a full table in a corpus directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Large outputs such as token ids are reported as digests, so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.byte_pairs import BytePairCodec
from driftless.llm.chat_format import format_reply_trees, parse_formatted_text
from driftless.llm.class_model import ClassBigramModel
from driftless.llm.decontamination import find_benchmark_overlap
from driftless.llm.languages import LanguageModel, identify_languages
from driftless.llm.near_duplicates import find_near_duplicates
from driftless.llm.pii.examples import planted_examples
from driftless.llm.pii.redaction import SpanModel, find_personal_data
from driftless.llm.quality import LikelihoodRatio, score_quality
from driftless.llm.reply_trees import chain_turns
from driftless.llm.sharding import ConsistentHashRing, assign_shards
from driftless.llm.similarity import SimilarityConfig
from driftless.llm.tasks import map_rows, utf8_bytes
from driftless.llm.warc import archive_pages, describe_records, read_archives
from driftless.operators.lookup import broadcast_if_small
from driftless.sources.scan import scan_table
from driftless.workspace import Workspace

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 40

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return scan_table(spark, f"{data_dir}/{table_name}.parquet")


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the ``RANK_FILE`` codec from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> LikelihoodRatio:
    """Fit a likelihood ratio of documents with a high-quality, non-toxic label to all documents."""
    positive_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    trusted_ids = Workspace(docs.sparkSession).store_counted(
        positive_labels.select("doc_id").distinct(), "trusted"
    )
    return LikelihoodRatio.fit(
        docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi"), docs
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        _hash_string_array(F.col("overlap.items")).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows, parse them back and hash each conversation."""
    formatted = format_reply_trees(chain_turns(turns))
    single_part = formatted.filter("n_parts = 1")
    multi_part = formatted.filter("n_parts > 1")
    return map_rows(
        single_part.union(
            multi_part.repartition("tree_id").sortWithinPartitions("tree_id", "part")
        ),
        _digest_conversations,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns bigint,"
        " turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document to count tokens and check that tokenization is lossless."""
    codec = load_multilingual_codec(spark)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _hash_string_array(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = ClassBigramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document with the heuristic quality rules and the fitted quality model."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    fields = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept score"
    )
    return score_quality(docs, model).select(
        "doc_id", *(f"quality.{n}" for n in fields.split())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = LanguageModel.fit(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("identified.nearest").alias("lang_pred"),
        "identified.score",
        "identified.rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's ``certain`` PII spans and list all spans, including model detections."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.col("personal.spans")
    certain_spans = F.filter(spans, lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(span_array: Column) -> Column:
        return F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return find_personal_data(docs, SpanModel.fit(planted_examples(docs))).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _hash_string_array(format_spans(certain_spans)).alias("base_sha256"),
        F.array_join(format_spans(spans), ",").alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read and summarise each record."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = Workspace(spark).new_path("archives")
    archive_pages(pages, archive_dir)
    id_type = pages.schema["page_id"].dataType
    return describe_records(read_archives(spark, archive_dir)).select(
        F.col("page_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page_id").cast(id_type).alias("refers_to"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents by id to ``NUM_SHARDS`` shards whose row counts differ by at most one.

    The ``law`` column identifies this balancing guarantee. With bounded loads, the id alone does
    not determine the shard, so the assignment after scaling out the ring cannot be guaranteed and
    ``grown_shard`` is null.
    """
    text_bytes = utf8_bytes(F.col("text"))
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    doc_metadata = Workspace(spark).store(doc_metadata, "documents")
    return assign_shards(
        doc_metadata, ["doc_id"], ConsistentHashRing(NUM_SHARDS)
    ).select(
        *doc_metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (4-word shingles, Jaccard >= 0.8), marking the lowest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by an id hash that is portable across engines; null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _digest_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    """Hash each conversation one part at a time. Its parts must be contiguous and in order."""
    for conv_id, conv_parts in groupby(parts, itemgetter("tree_id")):
        turns_hasher = sha256()
        loss_hasher = sha256()
        counts = Counter()
        for part in conv_parts:
            turns, loss_text = parse_formatted_text(part["text"], part["loss_spans"])
            turns_hasher.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hasher.update(loss_text.encode())
            counts.update(
                n_turns=len(turns),
                loss_chars=len(loss_text),
                formatted_chars=len(part["text"]),
            )
        digests = {
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}


def _hash_string_array(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
