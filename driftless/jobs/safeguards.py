"""Jobs that report sync outcomes for delete caps, rollbacks and multi-table batches."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.frames import create_local_df, union_all
from driftless.jobs.tables import STAFF_KEY, Tables
from driftless.operators.changeset import Changeset
from driftless.operators.diff import BrokenKeys, KeyedComparison
from driftless.operators.guards import check_deliveries
from driftless.operators.sets import count_copies
from driftless.outcome import KEEP, OUTCOME_SCHEMA, Outcome
from driftless.plans.calls import Sync, sync_many
from driftless.plans.keyed import sync_keyed
from driftless.session import run_concurrently
from driftless.sources.catalog import CatalogTable
from driftless.sources.folders import FolderTable

# Check constraints for two staff destinations, one of which limits the department length.
DESTINATION_CHECKS = {"wide": [], "narrow": ["char_length(department) <= 100"]}

# Maximum fraction of staff replica rows that a single sync may delete.
MAX_STAFF_DELETE_SHARE = Fraction(1, 50)

# The access source has no key constraint, so null and duplicate keys are expected.
KEYED_OPTIONS = {"access": {"broken_keys": BrokenKeys.SET_ASIDE}, "staff": {}}

# The nightly batch, as (source, replica, mode, options) tuples.
NIGHTLY_SYNCS = [
    ("staff_source", "staff_replica", "keyed", KEYED_OPTIONS["staff"]),
    ("access_source", "access_replica", "keyed", KEYED_OPTIONS["access"]),
    ("timecard_source", "timecard_replica", "keyless", {"ordered_ids": False}),
]


def sync_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the staff, access and timecard replicas concurrently and return the outcomes.

    The batch takes as long as its slowest table, and one table's failure does not stop the others.
    """
    tables = Tables(spark, data_dir)
    syncs = [
        Sync(tables[source], tables.copy(replica), mode, **options)
        for source, replica, mode, options in NIGHTLY_SYNCS
    ]
    return sync_many(spark, syncs)


def sync_delete_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of a staff sync under four delete caps, each on its own replica copy.

    The entire sync is rejected if the delete count is strictly greater than the cap.
    """
    tables = Tables(spark, data_dir)
    source_df, original_df = tables.pair("staff")
    pending_deletes = original_df.join(source_df, STAFF_KEY, "left_anti").count()
    caps = {
        "none": None,
        "zero": 0,
        "below": max(pending_deletes - 1, 0),
        "exact": pending_deletes,
    }

    def sync_with_cap(cap_name: str) -> dict[str, object]:
        replica = tables.copy("staff_replica")
        outcome = Sync(source_df, replica, max_deletes=caps[cap_name]).run()
        limits = {
            "cap_name": cap_name,
            "max_deletes": caps[cap_name],
            "pending_deletes": pending_deletes,
        }
        return {**limits, **outcome.as_row(), "rows_after": replica.read().count()}

    rows = run_concurrently(spark, sync_with_cap, caps)
    limits_schema = "cap_name string, max_deletes bigint, pending_deletes bigint"
    schema = f"{limits_schema}, {OUTCOME_SCHEMA}, rows_after bigint"
    return create_local_df(spark, rows, schema).drop("msg")


def sync_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync two staff destinations, one of which limits department length, and report their state.

    A constraint violation rolls back the entire sync, so none of its pending changes are applied.
    """
    tables = Tables(spark, data_dir)
    source_df = tables["staff_source"]

    def sync_destination(name: str) -> DataFrame:
        replica = tables.copy("staff_replica", checks=DESTINATION_CHECKS[name])
        outcome = Sync(source_df, replica).run()
        comparison = KeyedComparison.of_shared_columns(
            source_df, replica.read(), STAFF_KEY
        )
        return comparison.pairs().agg(
            F.lit(name).alias("destination"),
            F.lit(outcome.rc).alias("rc"),
            F.count("old").alias("rows_after"),
            F.count_if(F.col("op") != KEEP).alias("keys_differing"),
        )

    return union_all(run_concurrently(spark, sync_destination, DESTINATION_CHECKS))


def sync_outer_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two syncs in one transaction under commit, abort and partial failure scenarios.

    Each scenario uses fresh replica copies, which are compared and written within its transaction.
    """
    tables = Tables(spark, data_dir)

    def run_scenario(scenario: str) -> DataFrame:
        store, results = tables.new_store(), []
        replicas = {
            name: tables.copy(f"{name}_replica", store=store) for name in KEYED_OPTIONS
        }
        with store.transaction() as txn:
            for dataset, replica in replicas.items():
                source_df, table = tables[f"{dataset}_source"], replica.within(txn)
                if scenario == "inner_failure" and dataset == "staff":
                    results.append(
                        (replica, _sync_with_write_failure(source_df, table))
                    )
                else:
                    results.append(
                        (
                            replica,
                            Sync(source_df, table, **KEYED_OPTIONS[dataset]).run(),
                        )
                    )
            if scenario == "abort":
                txn.rollback()
        return union_all(
            _summarize_key_changes(tables[replica.name], replica).select(
                F.lit(scenario).alias("scenario"),
                F.lit(replica.name).alias("table_name"),
                F.lit(outcome.rc).alias("rc"),
                "*",
            )
            for replica, outcome in results
        )

    return union_all(
        run_concurrently(spark, run_scenario, ["commit", "abort", "inner_failure"])
    )


def _sync_with_write_failure(source_df: DataFrame, replica: FolderTable) -> Outcome:
    """Run a sync with a failure injected into its write tasks."""

    def write_with_failure(changeset: Changeset) -> None:
        failing_predicate = F.raise_error(F.lit("The drill cuts this write off")).cast(
            "boolean"
        )
        replica.replace(changeset.apply_to(replica.read()).filter(failing_predicate))

    with sync_keyed(source_df, replica.read(), replica.keys) as result:
        return result.publish(replica, write_with_failure, even_if_unchanged=True)


def _summarize_key_changes(original_df: DataFrame, replica: FolderTable) -> DataFrame:
    """Return one row with the replica's current row count and its added and removed key counts."""
    key_counts_df = count_copies(original_df.select(replica.keys), replica.read())
    return key_counts_df.agg(
        F.coalesce(F.sum("destination_copies"), F.lit(0)).alias("rows_after"),
        F.count_if(F.col("source_copies") == 0).alias("keys_added"),
        F.count_if(F.col("destination_copies") == 0).alias("keys_removed"),
    )


def publish_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a reader of the catalog's staff replica sees before and after a publish.

    Staged changes are invisible to readers until the publish exposes them atomically.
    """
    tables = Tables(spark, data_dir)
    source_df = tables["staff_source"]
    replica = CatalogTable(spark, tables.register("staff_replica").qualified(spark))

    def capture_reader_view(stage: str) -> dict[str, object]:
        pairs_df = KeyedComparison.of_shared_columns(
            source_df, replica.read(), STAFF_KEY
        ).pairs()
        row_count, diff_count = pairs_df.agg(
            F.count("old"), F.count_if(F.col("op") != KEEP)
        ).first()
        return {"moment": stage, "row_count": row_count, "keys_differing": diff_count}

    with sync_keyed(source_df, replica.read(), STAFF_KEY) as result:
        views = [capture_reader_view("changes_stored")]
        result.publish(replica).raise_on_failure()
    views.append(capture_reader_view("published"))
    return create_local_df(
        spark, views, "moment string, row_count bigint, keys_differing bigint"
    )


def guard_empty_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each roster delivery, with an error code and message if it is empty.

    Syncing from a failed extract would empty the replica.
    """
    tables = Tables(spark, data_dir)
    return check_deliveries(tables["roster_deliveries"], tables["roster_snapshots"])


def guard_max_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a staff sync with deletes capped at 2% of the replica and return the outcome.

    Mass deletes usually indicate a truncated extract.
    """
    source_df, replica_df = Tables(spark, data_dir).pair("staff")
    max_deletes = int(replica_df.count() * MAX_STAFF_DELETE_SHARE)
    with sync_keyed(
        source_df, replica_df, STAFF_KEY, max_deletes=max_deletes
    ) as result:
        return result.report.select(
            F.lit(max_deletes).cast("bigint").alias("max_deletes"), "*"
        )
