"""Scheduler entry points that run syncs end to end and return outcomes instead of raising."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftless.frames import create_local_df
from driftless.outcome import ACTION_ERRORS, OUTCOME_SCHEMA, Outcome, SyncError
from driftless.plans.keyed import (
    sync_incremental,
    sync_keyed,
    sync_screened,
    sync_soft_delete,
)
from driftless.plans.keyless import sync_keyless
from driftless.plans.result import not_comparable, report
from driftless.session import run_concurrently
from driftless.sources.catalog import CatalogTable
from driftless.sources.database import DatabaseTable
from driftless.sources.destination import Destination
from driftless.sources.names import TableName
from driftless.sources.scan import scan_table
from driftless.workspace import Workspace

SYNC_MODES = {
    "keyed": sync_keyed,
    "keyless": sync_keyless,
    "screened": sync_screened,
    "incremental": sync_incremental,
    "soft_delete": sync_soft_delete,
}


class Sync:
    """A retryable sync from one source to one destination.

    ``source`` is a DataFrame, a qualified table name, a path or any ``Destination``, which is
    treated as read-only. ``keys`` defaults to the destination's primary key, and ``options`` are
    forwarded to the sync function selected by ``mode``.

    A scheduler that retries a task in a new process should pass the task ID as ``run_id``, so the
    retry uses the same workspace and can clean up the previous attempt's intermediate data.
    """

    def __init__(
        self,
        source: DataFrame | str | Destination,
        destination: Destination,
        mode: str = "keyed",
        keys: Sequence[str] | None = None,
        *,
        run_id: str | None = None,
        **options,
    ) -> None:
        if mode not in SYNC_MODES:
            raise ValueError(
                f"Unknown mode {mode}; choose one of {', '.join(SYNC_MODES)}"
            )
        self.source = source
        self.destination = destination
        run_id = run_id and f"{run_id} {destination.address}"
        self.work = Workspace(destination.spark, run_id=run_id)
        self._plan = SYNC_MODES[mode]
        self._keys = keys
        self._options = options

    def run(self, dry_run: bool = False) -> Outcome:
        """Run one attempt. Safe to retry regardless of where an earlier attempt stopped.

        Intermediate data from that attempt is discarded and the tables are compared again, so
        stale changes are never published and published ones are never applied twice. A dry run
        returns the expected outcome without writing to the destination.
        """
        self.work.clear()
        destination = self.destination
        try:
            if isinstance(destination, CatalogTable):
                destination.guard_layout()
            source_df = self._read_source()
            destination_df = destination.read()
            keys = destination.keys if self._keys is None else self._keys
        except SyncError as error:
            return report(destination.name, error.outcome)
        except ACTION_ERRORS as error:
            self.work.clear()
            return report(destination.name, self._naming_source(not_comparable(error)))
        result = self._plan(
            source_df, destination_df, keys, work=self.work, **self._options
        )
        with dataclasses.replace(
            result, outcome=self._naming_source(result.outcome)
        ) as result:
            return (
                result.outcome
                if dry_run and result.outcome.ok
                else result.publish(destination)
            )

    def _read_source(self) -> DataFrame:
        if isinstance(self.source, str):
            return scan_table(self.destination.spark, self.source)
        if isinstance(self.source, DatabaseTable):
            # Materialize a live table once so that validation and comparison see the same rows.
            return self.work.store(self.source.read(), "source")
        return self.source if isinstance(self.source, DataFrame) else self.source.read()

    def _naming_source(self, outcome: Outcome) -> Outcome:
        if outcome.ok or isinstance(self.source, DataFrame):
            return outcome
        source_name = self.source if isinstance(self.source, str) else self.source.name
        return dataclasses.replace(
            outcome, msg=f"{outcome.msg} (source: {source_name})"
        )


def sync_by_name(
    spark: SparkSession,
    source: TableName,
    destination: TableName,
    mode: str = "keyed",
    keys: Sequence[str] | None = None,
    max_deletes: int | None = None,
    *,
    by_partition: bool = False,
    **options,
) -> Outcome:
    """Sync one named table from another, discovering schemas, key and layout on each call.

    For a partitioned destination, only changed partitions are overwritten. The overwrite is not
    atomic for readers, so the caller must opt in with ``by_partition``; otherwise the table is
    rejected before anything is compared.
    """
    tables = source.open(spark), destination.open(spark, by_partition)
    return Sync(*tables, mode, keys, max_deletes=max_deletes, **options).run()


def sync_many(
    spark: SparkSession, syncs: Sequence[Sync], threads: int = 8
) -> DataFrame:
    """Run independent syncs concurrently and return one outcome row per ``table_name``."""
    outcomes = run_concurrently(spark, Sync.run, syncs, threads)
    rows = [
        {"table_name": sync.destination.name, **outcome.as_row()}
        for sync, outcome in zip(syncs, outcomes, strict=True)
    ]
    return create_local_df(spark, rows, f"table_name string, {OUTCOME_SCHEMA}")
