"""Jobs for the contractor roster, which arrives as nightly snapshots keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftless.functions.collation import (
    Collation,
    database_collation,
    ignore_case_and_padding,
)
from driftless.jobs.tables import ROSTER_KEY, ROSTER_LINE_FIELDS, Tables
from driftless.operators import guards, key_quality, sets, snapshots
from driftless.operators.snapshots import SNAPSHOT_DATE_COL
from driftless.plans import merge, nightly, quarantine
from driftless.sources.delimited import faulty_lines, write_lines
from driftless.sources.folders import FolderTable

ROSTER_VALUE_COLUMNS = ["department", "grade", "started_on"]

# Collation of each text column in the international roster's database.
ROSTER_COLLATIONS = {
    "first_name": "Turkish_CI_AS",
    "last_name": "Latin1_General_CI_AI",
    "department": "Japanese_CI_AS_KS_WS",
}


def sync_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the roster replica from the latest extract and return it.

    The key is first and last name. Invalid keys are quarantined so they do not block the sync.
    """
    return _sync_from_latest_extract(Tables(spark, data_dir), None)


def sync_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the roster replica, ignoring case and trailing spaces in keys and values.

    This matches how a case-insensitive database compares rows. Rows that compare equal keep the
    replica's spelling.
    """
    return _sync_from_latest_extract(Tables(spark, data_dir), ignore_case_and_padding)


def sync_linguistic_collation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the international roster replica using per-column collations.

    First names use Turkish casing (i uppercases to the dotted capital I, U+0130), last names are
    accent-insensitive, and departments distinguish half-width from full-width characters.
    """
    tables = Tables(spark, data_dir)
    collations = {
        name: database_collation(collation)
        for name, collation in ROSTER_COLLATIONS.items()
    }
    return _sync_roster(
        tables["roster_intl_source"], tables.copy("roster_intl_replica"), collations
    )


def _sync_from_latest_extract(tables: Tables, collation: Collation) -> DataFrame:
    extract_df = snapshots.latest_snapshot(tables["roster_snapshots"])
    return _sync_roster(extract_df, tables.copy("roster_replica"), collation)


def _sync_roster(
    extract_df: DataFrame, replica: FolderTable, collation: Collation
) -> DataFrame:
    quarantine.sync_with_quarantine(
        extract_df, replica, replica.companion("quarantine"), collation=collation
    ).raise_on_failure()
    return replica.read()


def sync_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the roster replica from delimited text files, quarantining invalid lines.

    If a person's line is malformed, their replica row is left unchanged rather than deleted.
    """
    tables = Tables(spark, data_dir)
    delivery_path = tables.work.new_path("delivery")
    write_lines(tables["roster_export"], delivery_path)
    replica = tables.copy("roster_replica")
    quarantine.sync_from_text_files(
        delivery_path, ROSTER_LINE_FIELDS, replica, replica.companion("quarantine")
    ).raise_on_failure()
    return replica.read()


def check_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export line that cannot be loaded, with its first validation error.

    The line number and file name are included so the sender can fix the export.
    """
    lines_df = Tables(spark, data_dir)["roster_export"]
    return faulty_lines(lines_df, ROSTER_LINE_FIELDS, ROSTER_KEY).select(
        "line_no", "file_name", "reason"
    )


def sync_nightly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivery backlog and return the sync log.

    Stale, empty and truncated extracts are rejected. After an outage, extracts accumulate out of
    order, and applying them unchecked would lose rows.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("roster_replica")
    deliveries_df = tables["roster_deliveries"]
    extracts_df = tables["roster_snapshots"]
    log_df = nightly.replay_deliveries(deliveries_df, extracts_df, replica)
    return log_df.drop("msg")


def sync_keyless_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every extract into a new keyless roster and return it with each row's insert date.

    Unchanged rows keep their surrogate ID, so other tables can reference it.
    """
    tables = Tables(spark, data_dir)
    extracts_df = tables["roster_snapshots"]
    row_id, inserted_on = StructType.fromDDL("row_id bigint, inserted_on date")
    schema = StructType(
        [row_id, *extracts_df.drop(SNAPSHOT_DATE_COL).schema, inserted_on]
    )
    roster = tables.new_table("roster").create(schema, [row_id.name])
    for outcome in nightly.follow_snapshots_keyless(
        extracts_df, roster, inserted_on.name
    ).values():
        outcome.raise_on_failure()
    return roster.read()


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upstream changes into the edited replica and return the values and outcome per key.

    The earliest extract is the merge base. A regular sync would overwrite the local edits.
    """
    tables = Tables(spark, data_dir)
    base_df, upstream_df = snapshots.first_and_latest_snapshot(
        tables["roster_snapshots"]
    )
    decisions_df = merge.merge_into(base_df, upstream_df, tables.copy("roster_replica"))
    value_cols = [f"merged.{name}" for name in ROSTER_VALUE_COLUMNS]
    return decisions_df.select(
        "key.*", *value_cols, "outcome", F.isnotnull("merged").alias("is_present")
    )


def symmetric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows found only in the latest extract or only in the replica, with a count per key.

    An updated row appears twice; a higher ``key_rows`` value indicates an invalid key.
    """
    tables = Tables(spark, data_dir)
    extract_df = snapshots.latest_snapshot(tables["roster_snapshots"])
    diff_df = sets.symmetric_diff(extract_df, tables["roster_replica"])
    return sets.with_key_count(diff_df, ROSTER_KEY)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, duplicate and conflicting keys in each extract.

    A keyed sync would reject or quarantine these keys.
    """
    extracts_df = Tables(spark, data_dir)["roster_snapshots"]
    return guards.check_keys(extracts_df, [SNAPSHOT_DATE_COL, *ROSTER_KEY])


def preflight_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outcome of syncing each extract without key validation.

    Shows which syncs would be rolled back because a new key is duplicated.
    """
    tables = Tables(spark, data_dir)
    extracts_df = tables["roster_snapshots"]
    replica_df = tables["roster_replica"]
    return key_quality.preflight_raw_extracts(extracts_df, replica_df, ROSTER_KEY)


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys inserted, updated or deleted between consecutive extracts.

    This gives consumers a change feed for a source that only delivers full extracts.
    """
    return snapshots.snapshot_change_log(
        Tables(spark, data_dir)["roster_snapshots"], ROSTER_KEY
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all extracts to an SCD Type 2 history table with validity periods and return it.

    The table is much smaller than the extracts, and any snapshot can be restored from it.
    """
    tables = Tables(spark, data_dir)
    versions_df = snapshots.snapshot_history(tables["roster_snapshots"])
    history_table = tables.new_table("roster_history").create(versions_df.schema)
    history_table.replace(versions_df)
    return history_table.read()


def flapping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that have reverted to their previous state at least twice.

    Flapping keys indicate an upstream problem and cause unnecessary writes every night.
    """
    return snapshots.flapping_keys(
        Tables(spark, data_dir)["roster_snapshots"], ROSTER_KEY
    )
