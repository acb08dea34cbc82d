"""Syncs that retain replaced rows in a companion table, committed atomically with the main table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from driftless.functions.names import column
from driftless.operators.changeset import Changeset, filter_changes
from driftless.outcome import CHANGE_OPS, DELETE, INSERT, UPDATE, Outcome, Status
from driftless.plans.keyed import sync_keyed
from driftless.plans.keyless import sync_keyless
from driftless.plans.result import publish_changeset, report
from driftless.sources.folders import FolderTable


def initialize_history(table: FolderTable, as_of: date) -> None:
    """Create the history table and mark every existing row as valid from ``as_of``."""
    with table.transaction() as txn:
        txn.add_column("valid_from", DateType(), f"DATE '{as_of.isoformat()}'")
        history_fields = [
            StructField("valid_to", DateType()),
            StructField("ended_by", StringType()),
        ]
        txn.companion("history").create(
            StructType([*txn.read().schema, *history_fields])
        )


def sync_with_history(
    source: DataFrame, table: FolderTable, as_of: date, **options
) -> Outcome:
    """Run a keyed sync that moves each replaced or deleted version to ``<table>_history``."""

    def write(changeset: Changeset) -> None:
        expired_df = filter_changes(changeset.rows, UPDATE, DELETE).select(
            "before.*", F.lit(as_of).alias("valid_to"), F.col("op").alias("ended_by")
        )
        with table.transaction() as txn:
            txn.companion("history").append(expired_df)
            txn.apply(changeset.stamped("valid_from", F.lit(as_of)))

    with sync_keyed(
        source.drop("valid_from"), table.read(), table.keys, **options
    ) as result:
        return result.publish(table, write)


def all_versions(table: FolderTable) -> DataFrame:
    """Read historical and current rows from the same commit; current rows have a null ``valid_to``."""
    with table.transaction() as txn:
        return (
            txn.companion("history")
            .read()
            .unionByName(txn.read(), allowMissingColumns=True)
        )


def sync_archiving_deletes(source: DataFrame, table: FolderTable, **options) -> Outcome:
    """Run a keyless sync that appends deleted rows to ``<table>_archive`` for review.

    ``id_reused`` flags rows whose ID was reassigned to another row in the same sync.
    """
    current_df = table.read()
    archive_schema = StructType(
        [*current_df.schema, StructField("id_reused", BooleanType())]
    )
    table.companion("archive").ensure(archive_schema)

    def write(changeset: Changeset) -> None:
        (id_col,), new_ids = changeset.keys, changeset.new_ids
        deleted_df = current_df.join(changeset.displaced_keys(), [id_col], "left_semi")
        is_reused = column(id_col).between(new_ids.start, new_ids.stop - 1)
        with table.transaction() as txn:
            txn.companion("archive").append(
                deleted_df.withColumn("id_reused", is_reused)
            )
            txn.apply(changeset)

    with sync_keyless(source, current_df, table.keys, **options) as result:
        return result.publish(table, write)


def sync_with_undo(source: DataFrame, table: FolderTable, **options) -> Outcome:
    """Run a keyed sync that stores its inverse changeset in ``<table>_undo``."""
    current_df = table.read()
    undo_schema = StructType([StructField("undo_op", StringType()), *current_df.schema])
    table.companion("undo").ensure(undo_schema)

    def write(changeset: Changeset) -> None:
        op = F.col("op")
        before = F.col("before")
        after = F.col("after")
        undo_op = F.when(op == INSERT, DELETE).when(op == DELETE, INSERT).otherwise(op)
        previous_values = [
            (
                F.coalesce(before[n], after[n]) if n in changeset.keys else before[n]
            ).alias(n)
            for n in current_df.columns
        ]
        with table.transaction() as txn:
            undo_table = txn.companion("undo")
            changes = filter_changes(changeset.rows, *CHANGE_OPS)
            undo_table.replace(
                changes.select(undo_op.alias("undo_op"), *previous_values)
            )
            txn.apply(changeset)
            undo_table.note(reverses=txn.version.revision)

    with sync_keyed(source, current_df, table.keys, **options) as result:
        return result.publish(table, write)


def undo_sync(table: FolderTable) -> Outcome:
    """Roll back the last sync using only its undo changeset, unless the table was written since."""
    undo_table = table.companion("undo")
    if (
        not undo_table.exists()
        or undo_table.version.notes.get("reverses") != table.version.revision
    ):
        message = "No undo changeset belongs to the table's current contents"
        return report(table.name, Outcome(Status.BROKEN_INPUT, message))
    return publish_changeset(
        Changeset.from_flat(undo_table.read(), table.keys, "undo_op"), table
    )
