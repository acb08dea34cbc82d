"""Sync jobs for the staff and access replicas, which have primary keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from driftless.jobs.tables import ACCESS_KEY, STAFF_KEY, Tables
from driftless.operators import apply
from driftless.operators.changeset import filter_changes, stage_changeset
from driftless.operators.diff import BrokenKeys, classify_changes
from driftless.operators.sets import same_rows
from driftless.outcome import DELETE, INSERT, KEEP, UPDATE, Status, SyncError
from driftless.plans import batches, history, keyed, partitions, quarantine
from driftless.plans.calls import Sync, sync_by_name
from driftless.sources.layout import key_ranges
from driftless.sources.names import TableName

# Dates of the staff replica's last sync and of the source snapshot.
REPLICA_AS_OF = date(2025, 3, 1)
SOURCE_AS_OF = date(2025, 3, 15)

ACCESS_BATCHES = 5
RANGES_PER_BATCH = 4
HIRE_YEAR = "year(hired_on)"

# Report view definition; the placeholders are the timecard and staff table names.
# Aggregating first avoids a skewed join.
MONTHLY_HOURS_QUERY = """
SELECT staff_id, work_month, department, bookings, total_hours
FROM (SELECT staff_id, trunc(work_date, 'month') AS work_month, count(*) AS bookings,
             CAST(sum(hours_worked) AS DECIMAL(18, 2)) AS total_hours
      FROM {} WHERE work_date IS NOT NULL GROUP BY ALL)
JOIN {} USING (staff_id)
"""
REPORT_KEY = ["staff_id", "work_month"]

# Maximum lengths of the text columns in the staff database.
STAFF_TEXT_LENGTHS = {"last_name": 100, "department": 100}


def sync_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full staff sync, resolving both tables by catalog name, and return the replica.

    This is the standard sync job. ``badge_code`` and ``review_state`` exist only in the replica,
    so they are preserved on update and set to their defaults on insert.
    """
    tables = Tables(spark, data_dir)
    source = tables.register("staff_source")
    replica = tables.register("staff_replica")
    sync_by_name(spark, source, replica).raise_on_failure()
    return spark.table(replica.qualified(spark))


def sync_key_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the key-only access replica and return it with ``op`` marking new grants.

    A link table has no payload columns to update. Source rows with a null key are skipped and
    the rest are deduplicated.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("access_replica")
    result = keyed.sync_keyed(
        tables["access_source"],
        replica.read(),
        ACCESS_KEY,
        broken_keys=BrokenKeys.SET_ASIDE,
    )
    result.publish(replica).raise_on_failure()
    inserts = filter_changes(result.changes, INSERT)
    return replica.read().join(inserts, ACCESS_KEY, "left").fillna({"op": KEEP})


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a delete-only access sync, revoking grants missing from the source, and return the replica.

    Revocations can be urgent while new grants are still awaiting approval.
    """
    tables = Tables(spark, data_dir)
    return _sync_replica(
        tables, "access", ops=[DELETE], broken_keys=BrokenKeys.SET_ASIDE
    )


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new rows to the staff replica without rewriting existing files, and return it.

    Use this for an append-only replica whose rows are immutable once loaded.
    """
    return _sync_replica(Tables(spark, data_dir), "staff", ops=[INSERT])


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an update-only staff sync and return the replica.

    Use this when inserts and deletes are managed by another process.
    """
    return _sync_replica(Tables(spark, data_dir), "staff", ops=[UPDATE])


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental staff sync and return the replica.

    Rows modified after the replica's high-water mark are upserted, and all deletes are applied.
    This is cheap enough to run between full syncs, which pick up any edits it misses.
    """
    return _sync_replica(
        Tables(spark, data_dir), "staff", mode="incremental", modified_col="modified_at"
    )


def sync_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full staff sync, skipping hire years with matching digests, and return the replica.

    This gives the same result as ``sync_keyed`` without shuffling the unchanged years.
    """
    return _sync_replica(
        Tables(spark, data_dir), "staff", mode="screened", screen_by=HIRE_YEAR
    )


def _sync_replica(tables: Tables, table_prefix: str, **options) -> DataFrame:
    replica = tables.copy(f"{table_prefix}_replica")
    Sync(tables[f"{table_prefix}_source"], replica, **options).run().raise_on_failure()
    return replica.read()


def sync_converted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the staff replica from a source with five mismatched column types, and return it.

    Source rows with a value that overflows, cannot be parsed or is too long are quarantined, and
    the matching replica rows are left unchanged.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("staff_replica")
    quarantine.sync_converting_types(
        tables["staff_retyped"],
        replica,
        replica.companion("quarantine"),
        STAFF_TEXT_LENGTHS,
    ).raise_on_failure()
    return replica.read()


def refresh_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of monthly hours per employee from its defining view, and return it.

    The table is initialised from the same view over the replicas. Only rows whose values differ
    are changed, and ``op`` marks them so that downstream consumers can skip the rest.
    """
    tables = Tables(spark, data_dir)

    def create_view(side: str) -> TableName:
        timecards, staff = (
            tables.register(f"{name}_{side}") for name in ("timecard", "staff")
        )
        view = timecards._replace(table="monthly_hours")
        query = MONTHLY_HOURS_QUERY.format(
            timecards.qualified(spark), staff.qualified(spark)
        )
        spark.sql(f"CREATE VIEW {view.qualified(spark)} AS {query}")
        return view

    stale_df, current_df = (
        create_view(side).open(spark).read() for side in ("replica", "source")
    )
    report = tables.register_rows("hours_report", stale_df, REPORT_KEY).open(spark)
    # Materialise the view so that the guards and the comparison do not each recompute it.
    result = keyed.sync_keyed(
        tables.work.store(current_df, "view"), report.read(), REPORT_KEY
    )
    result.publish(report).raise_on_failure()
    ops = result.changes.select(*REPORT_KEY, "op")
    return report.read().join(ops, REPORT_KEY, "left").fillna({"op": KEEP})


def sync_step_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff replica with deletes, updates and inserts applied in turn, without guards.

    The steps are separate so that intermediate results can be inspected when debugging a sync.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("staff_replica").read()
    changes = classify_changes(
        tables["staff_source"], replica, STAFF_KEY, with_payload=True
    )
    changes, _ = stage_changeset(changes, tables.work.new_path("changes"))
    replica = apply.apply_deletes(replica, changes, STAFF_KEY)
    replica = apply.apply_updates(replica, changes, changes, STAFF_KEY)
    return apply.apply_inserts(replica, changes, changes, STAFF_KEY)


def sync_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the staff replica, soft-deleting rows missing from the source, and return it.

    This keeps references to former staff in other tables valid.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("staff_replica")
    replica.add_column("is_deleted", BooleanType(), "false")
    Sync(tables["staff_source"], replica, "soft_delete").run().raise_on_failure()
    return replica.read()


def sync_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a versioned (SCD Type 2) staff replica and return all current and historical versions.

    Only changed rows get a new version, so the history grows with the number of changes rather
    than the number of syncs.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("staff_replica")
    history.initialize_history(replica, REPLICA_AS_OF)
    history.sync_with_history(
        tables["staff_source"], replica, SOURCE_AS_OF
    ).raise_on_failure()
    return history.all_versions(replica)


def sync_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undo changeset of a staff sync after verifying that it restores the replica.

    ``undo_op`` gives the operation to apply for each row. This allows a bad load to be rolled
    back without a full backup.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("staff_replica")
    outcome = history.sync_with_undo(tables["staff_source"], replica).raise_on_failure()
    if outcome.counts.total:
        history.undo_sync(replica).raise_on_failure()
        if not same_rows(tables["staff_replica"], replica.read()):
            raise SyncError(
                Status.WRITE_FAILED, "The restored replica differs from the original"
            )
    return replica.companion("undo").read()


def sync_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit an access sync in five batches and return the batch log.

    A single large commit can stall downstream replication. Each log row holds a batch's change
    counts, its last key and the resulting table row count. The replica copy is range-partitioned
    by key and batches are in key order, so each batch writes only its own key range.
    """
    tables = Tables(spark, data_dir)
    range_expr = key_ranges(
        tables["access_replica"], "staff_id", RANGES_PER_BATCH * ACCESS_BATCHES
    )
    replica = tables.copy("access_replica", partition_by=range_expr)
    batches.sync_in_batches(
        tables["access_source"],
        replica,
        ACCESS_BATCHES,
        broken_keys=BrokenKeys.SET_ASIDE,
    ).raise_on_failure()
    batch_log = replica.companion("batches").read()
    last_key_cols = [f"last_{name}" for name in ACCESS_KEY]
    return batch_log.select(
        "batch_no", "deletes", "inserts", *last_key_cols, "rows_after"
    )


def sync_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a staff replica partitioned by hire year and return the outcome for each partition.

    Unchanged partitions are not rewritten, so the write cost scales with the changes.
    """
    tables = Tables(spark, data_dir)
    replica = tables.copy("staff_replica", partition_by=HIRE_YEAR)
    outcome, partition_outcomes = partitions.sync_changed_partitions(
        tables["staff_source"], replica
    )
    outcome.raise_on_failure()
    return partition_outcomes.withColumnRenamed("partition", "hire_year")


def write_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the staff replica as a catalog table partitioned by hire year, and return it.

    Use this for an existing partitioned table that consumers read by name.
    """
    tables = Tables(spark, data_dir)
    hire_year = F.expr(HIRE_YEAR)
    source_df, replica_df = (
        df.withColumn("hire_year", hire_year) for df in tables.pair("staff")
    )
    table_name = tables.register_rows(
        "staff_replica", replica_df, STAFF_KEY, ["hire_year"]
    )
    replica = table_name.open(spark, by_partition=True)
    Sync(source_df, replica).run().raise_on_failure()
    return replica.read().drop("hire_year")
