"""Integration tests for the corpus jobs and pipeline, using the provided datasets."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftless.llm import jobs, jobs_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, run_sql, sql_rows, table

EXPECTED_SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.quality_verdicts: jobs_sql.QUALITY_FIGURES,
    jobs.archive_round_trip: jobs_sql.ARCHIVED_PAGES,
    jobs.near_duplicate_classes: jobs_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["sf0.001"]


@pytest.fixture(scope="module")
def given(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, folder, job):
    columns, expected_rows = run_sql(folder, EXPECTED_SQL_BY_JOB[job])
    result_df = job(spark, folder)
    assert result_df.columns[: len(columns)] == columns
    assert bag(result_df.select(columns)) == bag(expected_rows)


def test_quality_predictions_match_held_out_labels(spark, data_dirs):
    docs_df, labels_df = (
        jobs.read_table(spark, data_dirs["sf0.01"], n) for n in ("documents", "labels")
    )
    model = jobs.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    scored_df = jobs.score_quality(held_out_df, model, output_col="found").filter(
        "NOT found.base_failed"
    )
    confusion_counts = Counter(
        map(tuple, scored_df.select("quality", "found.kept").collect())
    )
    assert confusion_counts.keys() == {(0, False), (1, True)}


def test_tokens_decode_to_original_texts(spark, folder, given):
    digests = dict(
        jobs.token_round_trip(spark, folder)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert digests == {
        doc_id: sha256(doc["text"].encode()).hexdigest()
        for doc_id, doc in given.items()
    }


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dirs
):
    folder = data_dirs["sf0.01"]
    rows = jobs.perplexity_scores(spark, folder).collect()
    texts = sql_rows(folder, "SELECT doc_id, text FROM documents")
    assert bag(row[:3] for row in rows) == bag(
        (doc_id, crc32(b"%d" % doc_id) % 10 == 0, len(words_of(text)) + 1)
        for doc_id, text in texts
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_known for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_language_accuracy_on_held_out_documents(spark, folder, given):
    rows = jobs.document_languages(spark, folder).collect()
    assert bag(row[:2] for row in rows) == bag(
        (doc_id, crc32(b"%d" % doc_id) % 4 == 2) for doc_id in given
    )
    is_correct = [
        row.lang_pred == given[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_pii_spans_match_source_text(spark, folder, given):
    rows = jobs.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(given)
    for row in rows:
        text, spans = given[row.doc_id]["text"], re.findall(
            r"(\w+):(\d+):(\d+)", row.spans
        )
        assert row.n_email == text.count("@") == row.spans.count("email")
        assert all(
            re.search("[0-9]{2}", text[int(start) : int(end)])
            for _, start, end in spans
        )


def test_shards_are_balanced(spark, folder, given):
    rows = jobs.shard_assignments(spark, folder).collect()
    payloads = {doc_id: doc["text"].encode() for doc_id, doc in given.items()}
    assert bag(row[:3] for row in rows) == bag(
        (doc_id, len(payload) + 16, crc32(payload))
        for doc_id, payload in payloads.items()
    )
    expected_slots = [(i % 40, i // 40) for i in range(len(given))]
    assert bag((row.shard, row.slot) for row in rows) == bag(expected_slots)


def write_corpus(folder, docs, benchmark_text):
    with_clashing_columns(table("doc_id bigint, text string", *docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [*[(doc_id, 1, 0) for doc_id in range(10)], (None, None, None)]
    table("doc_id bigint, quality int, toxic int", *labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table("item_id bigint, text string", (1, benchmark_text)).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address and the low-quality text are synthetic.
    clean_docs = [
        *((n, generate_text(n, 1000)) for n in range(20)),
        (None, generate_text(20, 100)),
    ]
    benchmark_text = generate_text(30, 12)
    rejected_docs = [
        *((40, text) for text in EDGE_CASE_TEXTS),
        (41, generate_text(41, 100).replace(" ", " ### ")),
        (42, f"{clean_docs[0][1]} again"),
        clean_docs[1],
        (43, f"{generate_text(43, 100)} {benchmark_text}"),
    ]
    write_corpus(
        tmp_path,
        [*rejected_docs, *clean_docs, (44, f"{generate_text(44, 100)} jo@example.org")],
        benchmark_text,
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_text = (
        jobs.load_multilingual_codec(spark).decode(F.col("token_ids")).cast("string")
    )
    expected = [*clean_docs, (44, f"{generate_text(44, 100)} [EMAIL]")]
    assert bag(result_df.select("doc_id", decoded_text, "decodes_to_text")) == bag(
        (*row, True) for row in expected
    )


def test_pipeline_keeps_one_of_many_unlabelled_clean_duplicates(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 1000)) for n in range(20)]
    write_corpus(
        tmp_path,
        [*clean_docs, *((n, generate_text(100, 100)) for n in range(100, 1100))],
        None,
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert sorted(row.doc_id for row in rows) == [*range(20), 100]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "ids_left"),
    [
        (corpus_pipeline.filter_quality, [2, 2, 3]),
        (corpus_pipeline.remove_near_duplicates, [None, 1, 2, 3]),
        (corpus_pipeline.remove_contaminated, [None, 1, 2, 2, 3]),
        (corpus_pipeline.redact, [None, 1, 2, 2, 3]),
        (corpus_pipeline.tokenize, [None, 1, 2, 2, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, ids_left
):
    write_corpus(tmp_path, [], None)
    rows = [
        (None, None),
        (1, ""),
        *[(2, generate_text(1, 60))] * 2,
        (3, generate_text(2, 50_000)),
    ]
    docs_df = with_clashing_columns(table("doc_id bigint, text string", *rows))
    docs_df = docs_df.withColumn("n_chars", F.lit(None).cast("bigint"))
    result_df = stage(spark, docs_df, str(tmp_path))
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids_left)
