"""Batch jobs that process a series of nightly full snapshots. Both jobs are resumable."""

from __future__ import annotations

import dataclasses
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftless.frames import create_local_df
from driftless.operators.diff import BrokenKeys
from driftless.operators.snapshots import (
    SNAPSHOT_DATE_COL,
    snapshot_dates,
    get_snapshot,
)
from driftless.outcome import OUTCOME_SCHEMA, Outcome, Status
from driftless.plans.calls import Sync
from driftless.plans.keyless import sync_keyless
from driftless.plans.result import report
from driftless.sources.folders import FolderTable

LOG_SCHEMA = (
    f"{SNAPSHOT_DATE_COL} date, outcome string, {OUTCOME_SCHEMA}, rows_after bigint"
)


def replay_deliveries(
    deliveries: DataFrame,
    snapshots: DataFrame,
    table: FolderTable,
    max_delete_share: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Sync each delivery that is not yet logged, in ``arrived_at`` order, and return the log.

    A snapshot older than one already applied is stale, and one that would delete more than
    ``max_delete_share`` of the rows is treated as truncated. Each ``<table>_log`` entry is
    committed in the same transaction as its changes.
    """
    spark = table.spark
    log_table = table.companion("log").ensure(StructType.fromDDL(LOG_SCHEMA))
    statuses = dict(log_table.read().select(SNAPSHOT_DATE_COL, "outcome").collect())
    arrivals = deliveries.groupBy(SNAPSHOT_DATE_COL).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    row_count = table.read().count()
    for _, day in sorted(arrivals.select("arrived_at", SNAPSHOT_DATE_COL).collect()):
        if day in statuses:
            continue
        with table.transaction() as txn:
            if any(
                other > day and status == Status.APPLIED
                for other, status in statuses.items()
            ):
                outcome = report(
                    table.name, Outcome(Status.STALE, "A later extract was applied")
                )
            else:
                snapshot, limit = get_snapshot(snapshots, day), int(
                    row_count * max_delete_share
                )
                sync = Sync(
                    snapshot, txn, max_deletes=limit, broken_keys=BrokenKeys.SET_ASIDE
                )
                outcome = sync.run()
            if outcome.counts.total:
                row_count = txn.read().count()
            entry = {
                SNAPSHOT_DATE_COL: day,
                "outcome": outcome.status,
                "rows_after": row_count,
            }
            txn.companion("log").append(
                create_local_df(spark, [entry | outcome.as_row()], LOG_SCHEMA)
            )
        statuses[day] = outcome.status
    return log_table.read()


def follow_snapshots_keyless(
    snapshots: DataFrame, table: FolderTable, inserted_col: str = "inserted_on"
) -> dict[date, Outcome]:
    """Sync a keyless table from each snapshot newer than the last one synced, oldest first.

    Inserted rows get their snapshot date in ``inserted_col``. The run stops at the first failed
    snapshot so that the next run retries it.
    """
    outcomes = {}
    watermark = table.version.notes.get("synced_up_to", "")
    for day in snapshot_dates(snapshots):
        if day.isoformat() <= watermark:
            continue
        snapshot = get_snapshot(snapshots, day)
        result = sync_keyless(snapshot, table.read(), table.keys, ordered_ids=False)
        changeset = result.changeset.stamped(inserted_col, F.lit(day))
        with dataclasses.replace(
            result, changeset=changeset
        ) as result, table.transaction() as txn:
            outcomes[day] = result.publish(txn)
            if not outcomes[day].ok:
                break
            txn.note(synced_up_to=day.isoformat())
    return outcomes
