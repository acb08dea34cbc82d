"""Sync and dry-run jobs for the timecard replica, which has a surrogate id but no natural key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.jobs.tables import TIMECARD_ID, TIMECARD_PAYLOAD, WORK_MONTH, Tables
from driftless.operators import apply, edits, guards, ids, key_quality, keyless
from driftless.operators.changeset import stage_changeset
from driftless.operators.keyless import Repeats
from driftless.outcome import Outcome
from driftless.plans.calls import Sync, sync_by_name
from driftless.plans.history import sync_archiving_deletes

# Bookings before this date belong to closed pay periods.
OPEN_PERIOD_START = date(2025, 2, 1)


def sync_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full timecard sync, resolving both tables by catalog name, and return the replica.

    Bookings have no natural key, so they are matched on all payload columns. ``kept_id`` is null
    for rows inserted by this sync.
    """
    tables = Tables(spark, data_dir)
    source = tables.register("timecard_source")
    replica = tables.register("timecard_replica")
    outcome = sync_by_name(spark, source, replica, mode="keyless").raise_on_failure()
    return with_kept_id(spark.table(replica.qualified(spark)), outcome)


def sync_partitioned_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the timecard replica by name as a catalog table partitioned by day, and return it.

    Only partitions with inserts or deletes are rewritten; ``partition_written`` flags their rows.
    """
    tables = Tables(spark, data_dir)
    source = tables.register("timecard_source")
    initial_df = tables["timecard_replica"]
    replica = tables.register_rows(
        "timecard_replica", initial_df, [TIMECARD_ID], ["work_date"]
    )
    outcome = sync_by_name(
        spark, source, replica, "keyless", by_partition=True
    ).raise_on_failure()
    synced_df = spark.table(replica.qualified(spark))
    # The table's initial files are in a separate directory; new ones go under the database directory.
    is_new_file = synced_df.metadataColumn("_metadata")["file_path"].contains(
        replica.database
    )
    flagged_df = synced_df.select(
        *initial_df.columns, is_new_file.alias("partition_written")
    )
    return with_kept_id(flagged_df, outcome)


def sync_keyless_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the timecard replica, matching the source's duplicate counts, and return it.

    Use this when identical bookings are separate events rather than accidental duplicates.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("timecard_replica")
    sync = Sync(tables["timecard_source"], replica, "keyless", repeats=Repeats.MIRROR)
    outcome = sync.run().raise_on_failure()
    return with_kept_id(replica.read(), outcome)


def sync_recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the open pay period of a timecard replica partitioned by month, and return the replica.

    Closed pay periods must not change, so their partitions are neither compared nor rewritten.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("timecard_replica", partition_by=WORK_MONTH)
    in_open_period = F.col("work_date") >= OPEN_PERIOD_START
    sync = Sync(tables["timecard_source"], replica, "keyless", scope=in_open_period)
    outcome = sync.run().raise_on_failure()
    return with_kept_id(replica.read(), outcome)


def sync_archive_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the timecard replica and return the archive of deleted bookings, flagging reused ids.

    A deleted booking may already have been paid, and its id may now belong to another booking.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("timecard_replica")
    sync_archiving_deletes(
        tables["timecard_source"], replica, ordered_ids=False
    ).raise_on_failure()
    return replica.companion("archive").read()


def with_kept_id(df: DataFrame, outcome: Outcome) -> DataFrame:
    """Add ``kept_id``: the surrogate id for rows that existed before the sync, otherwise null."""
    row_id = F.col(TIMECARD_ID)
    new_ids = outcome.new_ids
    kept_id = F.when(~row_id.between(new_ids.start, new_ids.stop - 1), row_id)
    return df.select(row_id, kept_id.alias("kept_id"), *df.drop(TIMECARD_ID).columns)


def keyless_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that occur exactly once across the raw source and the replica.

    These are the deletes and inserts of a sync that assumes neither table has duplicates.
    """
    source, replica = Tables(spark, data_dir).pair("timecard")
    changes = keyless.keyless_changes(source, replica, TIMECARD_ID, Repeats.IGNORE)
    return changes.select("op", TIMECARD_ID, *TIMECARD_PAYLOAD)


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pending timecard changes for review: deletes by id, then inserts by payload.

    The numbering is deterministic, so reviewers can refer to a change by its number.
    """
    tables = Tables(spark, data_dir)
    sort_cols = ["op", TIMECARD_ID, *TIMECARD_PAYLOAD]
    return apply.preview_changes(_staged_changes(tables).select(sort_cols), sort_cols)


def apply_keyless_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timecard replica without the bookings that were deleted from the source.

    This is the delete phase of a keyless sync, without running guards or writing to the replica.
    """
    tables = Tables(spark, data_dir)
    changes = _staged_changes(tables)
    return apply.apply_keyless_deletes(tables["timecard_replica"], changes, TIMECARD_ID)


def apply_keyless_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained bookings plus the inserts, with new ids following the maximum retained id.

    This is the insert phase of a keyless sync. Reusing freed ids helps avoid overflowing the id
    column.
    """
    tables = Tables(spark, data_dir)
    changes = _staged_changes(tables)
    retained_df = apply.apply_keyless_deletes(
        tables["timecard_replica"], changes, TIMECARD_ID
    )
    return apply.apply_keyless_inserts(retained_df, changes, TIMECARD_ID)


def _staged_changes(tables: Tables) -> DataFrame:
    changes = keyless.keyless_changes(*tables.pair("timecard"), TIMECARD_ID)
    return stage_changeset(changes, tables.work.new_path("changes"))[0]


def prepare_keyless_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw timecard extract and add a null id to make it a valid keyless source.

    The terminal column is dropped first because the same booking can arrive from several terminals.
    """
    source = Tables(spark, data_dir)["timecard_source"]
    return keyless.prepare_keyless_source(source, TIMECARD_PAYLOAD, TIMECARD_ID)


def max_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timecard replica's maximum surrogate id, or 0 if the replica is empty.

    Ids for new rows start after this value.
    """
    return ids.max_surrogate_id(
        Tables(spark, data_dir)["timecard_replica"], TIMECARD_ID
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the distinct source bookings in payload order, after the replica's maximum id.

    The ids cannot collide with the replica's and do not depend on input order or partitioning.
    """
    max_id = max_surrogate(spark, data_dir).first().max_id
    bookings = prepare_keyless_source(spark, data_dir)
    return ids.assign_surrogate_ids(bookings, TIMECARD_ID, max_id, TIMECARD_PAYLOAD)


def surrogate_id_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the maximum id after the next timecard sync and the headroom left in a 32-bit column.

    Every edit consumes a new id, so ids can overflow long before the row count reaches the limit.
    """
    return ids.surrogate_id_headroom(
        *Tables(spark, data_dir).pair("timecard"), TIMECARD_ID
    )


def check_keyless_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that are duplicated in the source or the replica.

    A comparison by value cannot distinguish duplicates, so consider removing them before syncing.
    """
    return guards.check_keyless_contract(
        *Tables(spark, data_dir).pair("timecard"), TIMECARD_ID
    )


def pair_keyless_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair deletes with inserts for the same employee and date that differ in exactly one column.

    A keyless sync reports edits as a delete plus an insert; this recovers the unambiguous updates.
    """
    source, replica = Tables(spark, data_dir).pair("timecard")
    return edits.pair_keyless_edits(
        source, replica, TIMECARD_ID, ["staff_id", "work_date"]
    )


def discover_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys: minimal column sets that are at least 99% unique over distinct bookings.

    If a candidate can be made fully unique, the table can use a keyed sync with true updates.
    """
    source = Tables(spark, data_dir)["timecard_source"]
    return key_quality.discover_natural_keys(source.select(TIMECARD_PAYLOAD))
