"""Split a large sync into bounded commits to limit the load on downstream replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name
from driftless.operators.changeset import Changeset, change_counts
from driftless.operators.ordering import number_rows
from driftless.outcome import DELETE, ChangeCounts, Outcome
from driftless.plans.keyed import sync_keyed
from driftless.plans.result import publish_changeset, report
from driftless.sources.folders import FolderTable
from driftless.workspace import Workspace


def sync_in_batches(
    source: DataFrame, table: FolderTable, batches: int, **options
) -> Outcome:
    """Run a keyed sync in at most ``batches`` equal-sized commits: deletes first, then in key order.

    The tables are compared once and the changes staged in ``<table>_pending``. Each commit also
    appends a row to ``<table>_batches``. If an earlier call was interrupted and nothing else has
    written to the table since, this call skips the comparison and resumes at the first unpublished
    batch. The outcome's counts cover all batches of the sync.
    """
    metadata = table.version.notes
    if (
        not metadata.get("batches_left")
        or metadata["batches_follow"] != table.version.revision
    ):
        with sync_keyed(source, table.read(), table.keys, **options) as result:
            _write_pending_batches(result.changeset, table, batches, result.work)
        if not result.outcome.ok:
            return report(table.name, result.outcome)
    return _publish_pending_batches(table)


def _publish_pending_batches(table: FolderTable) -> Outcome:
    pending = table.companion("pending")
    op_col = make_unique_name("op", table.read().columns)
    summaries = (
        _summaries(pending.read(), table.keys, op_col).toArrow().sort_by("batch_no")
    )
    counts = [
        ChangeCounts(s["inserts"], s["updates"], s["deletes"])
        for s in summaries.to_pylist()
    ]
    for index in range(len(counts) - table.version.notes["batches_left"], len(counts)):
        changes = pending.read([str(index + 1)]).select("change.*")
        with table.transaction() as txn:
            batch = Changeset.from_flat(changes, txn.keys, op_col, counts[index])
            if not (outcome := publish_changeset(batch, txn)).ok:
                return outcome
            log_entry = table.spark.createDataFrame(summaries.slice(index, 1))
            log_entry = log_entry.withColumn(
                "rows_after", F.lit(txn.read().count()).cast("bigint")
            )
            txn.companion("batches").append(log_entry)
            txn.note(
                batches_left=len(counts) - index - 1,
                batches_follow=txn.version.revision,
            )
    return Outcome.success(sum(counts, ChangeCounts()))


def _write_pending_batches(
    changeset: Changeset, table: FolderTable, batches: int, workspace: Workspace
) -> None:
    """Write the changes to ``<table>_pending``, partitioned by batch number."""
    changes = changeset.flat()
    total = changeset.counts.total - changeset.counts.collapses
    op_col = changes.columns[-1]
    batch_size = max(1, math.ceil(total / batches))
    sort_key = F.struct(column(op_col) != DELETE, *map(column, table.keys))
    sortable_df = changes.select(sort_key.alias("order"), F.struct("*").alias("change"))
    pending_df = number_rows(sortable_df, "position", ["order"], workspace).selectExpr(
        f"CAST((position - 1) DIV {batch_size} + 1 AS INT) AS batch_no", "change"
    )
    log_schema = _summaries(pending_df, table.keys, op_col).schema.add(
        "rows_after", "long"
    )
    with table.transaction() as txn:
        txn.companion("pending").ensure(
            pending_df.schema, partition_by="batch_no"
        ).replace(pending_df)
        txn.companion("batches").ensure(log_schema)
        txn.note(
            batches_left=math.ceil(total / batch_size),
            batches_follow=txn.version.revision,
        )


def _summaries(pending_df: DataFrame, keys: list[str], op_col: str) -> DataFrame:
    """Return one row per batch with its change counts and the key of its last change."""
    change = F.col("change")
    key_struct = F.struct(*[change[key].alias(f"last_{key}") for key in keys])
    changes = pending_df.select(
        "batch_no", change[op_col].alias("op"), key_struct.alias("key")
    )
    last_key = F.max_by("key", F.struct(F.col("op") != DELETE, "key")).alias("last")
    summaries = changes.groupBy("batch_no").agg(*change_counts(), last_key)
    return summaries.select("*", "last.*").drop("last")
