"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the output of the previous stage and the corpus directory.
Stages read only ``doc_id`` and ``text``. All stages except the last pass through every input
column regardless of its name, and empty input always produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.decontamination import drop_contaminated
from driftless.llm.jobs import fit_quality_model, load_multilingual_codec, read_table
from driftless.llm.near_duplicates import drop_near_duplicates
from driftless.llm.pii.examples import planted_examples
from driftless.llm.pii.redaction import SpanModel, redact_personal_data
from driftless.llm.quality import drop_low_quality
from driftless.llm.tasks import utf8_bytes
from driftless.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts and those rejected by a model trained on ``labels``.

    If no document is labeled good, only the heuristic rules apply. Exact duplicates are either
    all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with at least 80% five-word shingle similarity, keeping the smallest ID.

    Texts with no words are not treated as duplicates of each other. Repeated rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram, or an entire shorter item, from ``benchmark``.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Null texts stay null."""
    redacted_df = redact_personal_data(docs, SpanModel.fit(planted_examples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs and check that it round-trips. Null texts have no tokens."""
    codec = load_multilingual_codec(spark)
    return docs.select(
        "doc_id", "text", codec.encode(F.col("text")).alias("token_ids")
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (codec.decode(F.col("token_ids")) == utf8_bytes(F.col("text"))).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.store(stage(spark, docs, sf_dir), name)
        if previous_workspace:
            previous_workspace.clear()
        previous_workspace = workspace
    return docs
