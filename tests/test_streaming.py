"""Tests that streaming results are independent of micro-batch boundaries and query restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftless.jobs import streams_sql
from driftless.jobs.streams import FEED_SCHEMA
from driftless.jobs.tables import ACCESS_KEY, FEED_VALUE_COLUMNS, STAFF_KEY, Tables
from driftless.sources.layout import key_ranges
from driftless.streaming import monitors, replicas
from driftless.streaming.sink import run_available_now
from tests import support
from tests.support import bag, reopen_table, sql_rows

NUM_CHUNKS = 3


@pytest.fixture
def folder(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def tables(spark, folder):
    return Tables(spark, folder)


@pytest.fixture
def deliver(spark, folder, tables, tmp_path):
    """Return a function that streams tables in randomized chunks, restarting the query for each.

    After the second chunk, the checkpoint's commit file is deleted to simulate a crash between
    publishing the batch and recording it in the commit log, so that Spark replays that batch.
    """

    def stream_in_chunks(start_query, table, *source_names):
        for chunk_index in range(NUM_CHUNKS):
            for name in source_names:
                arrow_table = pq.read_table(f"{folder}/{name}.parquet")
                row_indices = random.Random(1).sample(
                    range(len(arrow_table)), len(arrow_table)
                )
                (tmp_path / name).mkdir(exist_ok=True)
                chunk_path = tmp_path / name / f"{chunk_index}.parquet"
                pq.write_table(
                    arrow_table.take(row_indices[chunk_index::NUM_CHUNKS]), chunk_path
                )
            streams = [
                spark.readStream.schema(tables[name].schema).parquet(
                    str(tmp_path / name)
                )
                for name in source_names
            ]
            run_available_now(start_query(*streams, reopen_table(table)))
            assert table.version.notes["batch_id"] == chunk_index
            if chunk_index == 1:
                commits_dir = Path(
                    table.releases.root, table.name, "checkpoint", "commits"
                )
                for commit_file in commits_dir.glob("*1*"):
                    commit_file.unlink()

    return stream_in_chunks


def test_change_feed_is_merged_into_partitioned_replica(deliver, tables, folder):
    columns = [*STAFF_KEY, *FEED_VALUE_COLUMNS]
    replica = tables.copy("staff_replica", columns, partition_by="staff_id DIV 30")
    unaffected_partition_paths = replica.version.folders["1"]
    deliver(replicas.apply_feed, replica, "staff_feed")
    assert bag(replicas.live_rows(replica)) == bag(
        sql_rows(folder, streams_sql.REPLICA_AFTER_FEED)
    )
    assert replica.version.folders["1"] == unaffected_partition_paths


@pytest.mark.parametrize("partition_by", [None, "work_date"])
def test_payloads_are_appended_exactly_once_with_consecutive_ids(
    deliver, tables, folder, partition_by
):
    replica = tables.copy("timecard_replica", partition_by=partition_by)
    before = bag(replica.read())
    deliver(replicas.append_new_payloads, replica, "timecard_source")
    after = bag(replica.read())
    appended = list((after - before).elements())
    first_id = max(row[0] for row in before) + 1
    assert before < after
    expected = sql_rows(folder, streams_sql.APPENDED_BOOKINGS)
    assert bag(row[1:-1] for row in appended) == bag(expected)
    assert sorted(row[0] for row in appended) == list(
        range(first_id, first_id + len(appended))
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_rewrites_only_affected_partitions(spark, stored, tmp_path):
    df = spark.range(20_000).withColumn("v", F.lit("old"))
    replica = stored(df, ["id"], partition_by=key_ranges(df, "id"))
    initial_partitions = replica.version.folders
    feed_df = spark.range(0, 20_000, 2000).selectExpr(
        "*", "id change_seq", "'update' op", "'new' v"
    )
    feed_df.write.parquet(f"{tmp_path}/feed")
    with support.shuffled_rows(spark) as shuffle_row_counts:
        feed_stream = spark.readStream.schema(feed_df.schema).parquet(
            f"{tmp_path}/feed"
        )
        run_available_now(replicas.apply_feed(feed_stream, replica))
    assert replicas.live_rows(replica).filter("v = 'new'").count() == 10
    assert (
        sum(
            replica.version.folders[partition] != paths
            for partition, paths in initial_partitions.items()
        )
        == 10
    )
    assert len(initial_partitions) > 40 and sum(shuffle_row_counts) < 5000


def test_cached_max_id_is_invalidated_by_external_write(spark, stored, tmp_path):
    replica = stored(support.table("id int, v string", (1, "a")), ["id"])
    for value, external_id in [("b", 7), ("c", 20)]:
        support.table("v string", (value,)).write.parquet(
            f"{tmp_path}/arrivals", mode="append"
        )
        source_stream = spark.readStream.schema("v string").parquet(
            f"{tmp_path}/arrivals"
        )
        run_available_now(replicas.append_new_payloads(source_stream, replica))
        replica.append(support.table("id int, v string", (external_id, "z")))
    assert bag(replica.read().filter("v <> 'z'")) == bag([(1, "a"), (2, "b"), (8, "c")])


def test_change_feed_rejects_partitioning_by_non_key_column(tables):
    replica = tables.copy(
        "staff_replica", [*STAFF_KEY, *FEED_VALUE_COLUMNS], partition_by="is_active"
    )
    with pytest.raises(ValueError, match="is_active"):
        replicas.apply_feed(tables.stream("staff_feed", FEED_SCHEMA), replica)


def test_append_respects_column_collation(spark, stored, tmp_path):
    existing_df = support.table("id int, v string", (1, "a"))
    replica = stored(existing_df.selectExpr("id", "v COLLATE UTF8_LCASE AS v"), ["id"])
    support.table("v string", ("A",), ("b",)).write.parquet(f"{tmp_path}/arrivals")
    source_stream = spark.readStream.schema("v string").parquet(f"{tmp_path}/arrivals")
    run_available_now(replicas.append_new_payloads(source_stream, replica))
    assert bag(replica.read()) == bag([(1, "a"), (2, "b")])


def test_mirror_handles_out_of_order_snapshot_chunks(deliver, tables, folder):
    mirror = tables.new_table("mirror")
    deliver(replicas.mirror_latest_snapshot, mirror, "roster_snapshots")
    replicas.finalize_snapshot(mirror)
    assert bag(mirror.read()) == bag(sql_rows(folder, streams_sql.ROSTER_MIRROR))


def test_partial_snapshot_does_not_delete_and_late_snapshot_does_not_reinsert(
    spark, tables, tmp_path
):
    mirror = tables.new_table("mirror")
    schema = "snapshot_date date, v string"

    def ingest_chunk(day, values):
        chunk_df = support.table(
            schema, *[(date(2025, 3, day), value) for value in values]
        )
        chunk_df.write.parquet(str(tmp_path), mode="append")
        snapshot_stream = spark.readStream.schema(schema).parquet(str(tmp_path))
        run_available_now(replicas.mirror_latest_snapshot(snapshot_stream, mirror))
        return {row.v: row.first_seen.day for row in mirror.read().collect()}

    ingest_chunk(2, "ab")
    assert ingest_chunk(3, "c") == {"a": 2, "b": 2, "c": 3}
    ingest_chunk(3, "a")
    replicas.finalize_snapshot(mirror)
    assert ingest_chunk(1, "abz") == {"a": 1, "c": 3}


def reconcile_grants(source, replica, table):
    return monitors.reconcile_streams(source, replica, ACCESS_KEY, table)


@pytest.mark.parametrize(
    ("start", "names", "expected"),
    [
        (
            reconcile_grants,
            ["access_source", "access_replica"],
            streams_sql.UNRECONCILED_GRANTS,
        ),
        (monitors.track_change_rates, ["staff_feed"], streams_sql.HOURLY_CHANGE_RATES),
        (monitors.track_freshness, ["sync_runs"], streams_sql.FRESHNESS),
    ],
    ids=["reconcile", "change rates", "freshness"],
)
def test_monitor_tables_match_reference_sql(
    deliver, tables, folder, start, names, expected
):
    table = tables.new_table("maintained")
    deliver(start, table, *names)
    assert bag(table.read()) == bag(sql_rows(folder, expected))
