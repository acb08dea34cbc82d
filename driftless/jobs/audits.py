"""Sync audits and estimates: control totals, drift, CDC feeds, key changes and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.jobs.tables import (
    ACCESS_KEY,
    FEED_VALUE_COLUMNS,
    STAFF_KEY,
    TIMECARD_PAYLOAD,
    Tables,
)
from driftless.learning.matches import match_changed_keys
from driftless.operators import edits, estimates, feed, foreign_keys, summaries

DRIFT_RANGE_WIDTHS = (65536, 4096, 256, 16)

# Natural key columns that identify a staff member independently of staff_id.
STAFF_IDENTITY_COLUMNS = ["first_name", "last_name", "email", "hired_on"]


def _bookings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        df.select(TIMECARD_PAYLOAD) for df in Tables(spark, data_dir).pair("timecard")
    ]


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and replica row counts, hours and staff counts by month and project.

    Auditors need verifiable control totals rather than row-level diffs.
    """
    timecard_dfs = [
        df.selectExpr(
            "trunc(work_date, 'month') AS work_month",
            "project_code",
            "hours_worked AS hours",
            "staff_id AS staff",
        )
        for df in _bookings(spark, data_dir)
    ]
    totals_df = summaries.control_totals(
        *timecard_dfs, ["work_month", "project_code"], "hours", "staff"
    )
    hours_columns = ["source_hours", "replica_hours"]
    return totals_df.withColumns(
        {name: F.col(name).cast("decimal(18,2)") for name in hours_columns}
    )


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica fingerprints for each daily timecard partition.

    Only the fingerprints need to be transferred between systems to find out-of-sync days.
    """
    return summaries.partition_fingerprints(*_bookings(spark, data_dir), "work_date")


def locate_drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find progressively narrower staff ID ranges in which the source and replica differ.

    Remote systems then only need to exchange the rows in the narrowest ranges.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("staff")
    return summaries.locate_drift_ranges(
        source_df, replica_df, "staff_id", DRIFT_RANGE_WIDTHS
    )


def estimate_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of timecard changes from small sketches of the source and replica.

    This takes one scan and shuffles no rows, so it is a cheap check of whether to run a sync.
    """
    return estimates.estimate_change_counts(*_bookings(spark, data_dir))


def approx_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica row, null and approximate distinct counts per timecard column.

    A column that suddenly becomes null or constant indicates a broken extract.
    """
    return estimates.approx_column_drift(*_bookings(spark, data_dir))


def approx_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source grants that are definitely new, using a Bloom filter of the replica's keys.

    Flagged grants can be inserted without a lookup.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("access")
    bloom_filter = estimates.BloomSummary.of(replica_df.select(ACCESS_KEY))
    return bloom_filter.flag_new(source_df.select(ACCESS_KEY).dropna().distinct())


def sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pending staff changes from a 10% random sample of IDs.

    Joining only the sampled rows is enough to detect a stale replica.
    """
    return estimates.audit_key_sample(
        *Tables(spark, data_dir).pair("staff"), STAFF_KEY, one_in=10
    )


def compact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staff CDC feed into one net change per staff ID.

    The destination then needs only one write per key, regardless of the number of change events.
    """
    return feed.compact_feed(
        Tables(spark, data_dir)["staff_feed"], STAFF_KEY, FEED_VALUE_COLUMNS
    )


def audit_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staff records that would be out of sync after replaying the CDC feed on the replica.

    Feeds can drop messages, which is only detectable by comparing against a full snapshot.
    """
    tables = Tables(spark, data_dir)
    replica_df = tables["staff_replica"].select(*STAFF_KEY, *FEED_VALUE_COLUMNS)
    return feed.audit_feed_gaps(
        tables["staff_feed"], tables["staff_source"], replica_df, STAFF_KEY
    )


def detect_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rekeyed staff, along with the badge code and review state that a sync would lose.

    A keyed sync treats an ID change as a delete and an unrelated insert.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("staff")
    replica_only_columns = ["badge_code", "review_state"]
    return edits.detect_key_changes(
        source_df, replica_df, "staff_id", STAFF_IDENTITY_COLUMNS, replica_only_columns
    )


def learn_key_change_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deleted staff IDs to new IDs using a trained record linkage model.

    Unlike ``detect_key_changes``, this also finds staff whose attributes changed with their ID.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("staff")
    identity_columns = [*STAFF_IDENTITY_COLUMNS, "manager_id"]
    return match_changed_keys(
        source_df,
        replica_df,
        "staff_id",
        identity_columns,
        details=["salary", "profile"],
    )


def orphans_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling staff ID references in the staff, access and timecard tables after the sync.

    ``cause`` indicates whether the parent row is deleted by the sync or never existed.
    """
    tables = Tables(spark, data_dir)
    fk_columns = {
        "staff_source": "manager_id",
        "access_source": "staff_id",
        "timecard_source": "staff_id",
    }
    child_dfs = {
        name: tables[name].select(fk_column) for name, fk_column in fk_columns.items()
    }
    return foreign_keys.find_orphans_after_sync(
        *tables.pair("staff"), "staff_id", child_dfs
    )


def insert_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new staff to topological levels, with managers before their reports.

    Inserting level by level never violates the foreign key on ``manager_id``. Rows that depend on
    a cycle are marked as blocked.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("staff")
    return foreign_keys.insert_waves(source_df, replica_df, "staff_id", "manager_id")


def cascade_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the additional staff removed if the sync's deletes cascade through ``manager_id``.

    Cascaded deletes do not count toward the delete limit, so a small sync could remove an entire
    department.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("staff")
    return foreign_keys.cascade_delete_impact(
        source_df, replica_df, "staff_id", "manager_id"
    )
