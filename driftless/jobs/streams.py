"""Streaming jobs. Each processes all available files and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.jobs.tables import (
    ACCESS_KEY,
    FEED_VALUE_COLUMNS,
    STAFF_KEY,
    TIMECARD_ID,
    TIMECARD_PAYLOAD,
    WORK_MONTH,
    Tables,
)
from driftless.monitoring.run_log import RUN_LOG_SCHEMA
from driftless.operators.ids import max_surrogate_id
from driftless.sources.layout import key_ranges
from driftless.streaming import monitors, replicas
from driftless.streaming.sink import run_available_now

ACCESS_SCHEMA = "staff_id bigint, group_code string"
FEED_SCHEMA = """
    change_seq bigint, staff_id bigint, op string,
    changed_at timestamp_ntz, published_at timestamp_ntz, first_name string, last_name string,
    department string, email string, salary decimal(12,2), is_active boolean
"""
SNAPSHOT_SCHEMA = """
    snapshot_date date, first_name string, last_name string,
    department string, grade int, started_on date
"""
TIMECARD_SCHEMA = """
    staff_id bigint, work_date date, clock_in timestamp_ntz,
    hours_worked decimal(5,2), project_code string, remark string
"""


def stream_apply_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the range-partitioned staff replica and return its active rows.

    The highest ``change_seq`` per key takes precedence, so late and duplicate events are safe.
    """
    tables = Tables(spark, data_dir)
    partition_expr = key_ranges(tables["staff_replica"], "staff_id")
    replica = tables.copy(
        "staff_replica", [*STAFF_KEY, *FEED_VALUE_COLUMNS], partition_by=partition_expr
    )
    run_available_now(
        replicas.apply_feed(tables.stream("staff_feed", FEED_SCHEMA), replica)
    )
    return replicas.live_rows(replica)


def stream_keyless_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new bookings to the timecard replica and return them with their surrogate IDs.

    Each booking is appended once. Nothing is deleted, since a micro-batch is not a full snapshot.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("timecard_replica", partition_by=WORK_MONTH)
    previous_max_id = (
        max_surrogate_id(tables["timecard_replica"], TIMECARD_ID).first().max_id
    )
    source_stream = tables.stream("timecard_source", TIMECARD_SCHEMA)
    run_available_now(replicas.append_new_payloads(source_stream, replica))
    appended_df = replica.read().filter(F.col(TIMECARD_ID) > previous_max_id)
    return appended_df.select(TIMECARD_ID, *TIMECARD_PAYLOAD)


def stream_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a mirror of the latest roster extract, built from extracts that span micro-batches.

    Rows missing from the latest extract are deleted only after the stream has caught up.
    """
    tables = Tables(spark, data_dir)
    mirror_table = tables.new_table("roster_mirror")
    snapshot_stream = tables.stream("roster_snapshots", SNAPSHOT_SCHEMA)
    run_available_now(replicas.mirror_latest_snapshot(snapshot_stream, mirror_table))
    replicas.finalize_snapshot(mirror_table)
    return mirror_table.read()


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grants whose row counts differ between the access source and replica streams.

    A grant is removed from the result once its matching row arrives, no matter how late.
    """
    tables = Tables(spark, data_dir)
    diff_table = tables.new_table("access_differences")
    streams = [
        tables.stream(name, ACCESS_SCHEMA)
        for name in ("access_source", "access_replica")
    ]
    run_available_now(monitors.reconcile_streams(*streams, ACCESS_KEY, diff_table))
    return diff_table.read()


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of inserts, updates, deletes and late events in the staff feed.

    Useful for detecting delete spikes and feed lag.
    """
    tables = Tables(spark, data_dir)
    rates_table = tables.new_table("change_rates")
    run_available_now(
        monitors.track_change_rates(
            tables.stream("staff_feed", FEED_SCHEMA), rates_table
        )
    )
    return rates_table.read()


def stream_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's last success, with an alert if two or more runs have failed since.

    A single failure is routine; consecutive failures mean that the replica is going stale.
    """
    tables = Tables(spark, data_dir)
    status_table = tables.new_table("freshness")
    run_available_now(
        monitors.track_freshness(
            tables.stream("sync_runs", RUN_LOG_SCHEMA), status_table
        )
    )
    return status_table.read()
