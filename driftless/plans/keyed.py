"""Keyed sync: match rows on the primary key, then delete, insert and update."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from driftless.frames import depends_only_on
from driftless.functions.collation import Collation
from driftless.functions.names import column, quote, quote_all
from driftless.operators.changeset import Changeset, stage_changeset
from driftless.operators.diff import BrokenKeys, KeyedComparison, TolerantComparison
from driftless.operators.guards import guard_changed_keys
from driftless.operators.summaries import drifted_rows
from driftless.outcome import CHANGE_OPS, DELETE, UPDATE, ChangeCounts
from driftless.plans.result import SyncResult, plan_sync
from driftless.workspace import Workspace


def sync_keyed(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    max_deletes: int | None = None,
    collation: Collation = None,
    *,
    broken_keys: BrokenKeys = BrokenKeys.REFUSE,
    ops: Collection[str] = CHANGE_OPS,
    work: Workspace | None = None,
) -> SyncResult:
    """Compute the changes that make ``destination`` match ``source`` on their shared columns.

    The source is a full snapshot: keys missing from it are deleted. Destination-only columns are
    preserved on update and set to their default on insert. ``ops`` restricts the sync to the
    given change types.
    """

    def compare(work: Workspace) -> Changeset:
        if BrokenKeys(broken_keys) is BrokenKeys.SET_ASIDE:
            comparison = TolerantComparison(
                source, destination, keys, collation, work=work
            )
        else:
            comparison = KeyedComparison(source, destination, keys, collation)
        return stage_keyed_changes(comparison, comparison.changes(ops), work)

    return plan_sync(source, destination, compare, max_deletes, work)


def sync_screened(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    screen_by: str,
    max_deletes: int | None = None,
    *,
    work: Workspace | None = None,
) -> SyncResult:
    """Plan a full keyed sync that joins only the groups of rows whose digests differ.

    ``screen_by`` is a SQL expression over shared columns, such as a date's year when changes are
    clustered or a hash bucket of the key when they are sparse. Screening costs one extra scan but
    avoids shuffling groups that already match. Null or duplicate keys are rejected only where they
    could affect the result: within differing groups, or when a changed key also occurs in another
    group.
    """

    def compare(work: Workspace) -> Changeset:
        full_comparison = KeyedComparison(source, destination, keys)
        drifted_dfs = drifted_rows(
            full_comparison.source,
            destination,
            full_comparison.columns.fields,
            screen_by,
            work,
        )
        comparison = KeyedComparison(*drifted_dfs, keys)
        changeset = stage_keyed_changes(comparison, comparison.changes(), work)
        destination_keys = destination.select(quote_all(changeset.keys))
        if changeset.counts.total and not depends_only_on(screen_by, destination_keys):
            guard_changed_keys(destination_keys, changeset)
        return changeset

    return plan_sync(source, destination, compare, max_deletes, work)


def sync_incremental(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    modified_col: str,
    max_deletes: int | None = None,
    *,
    work: Workspace | None = None,
) -> SyncResult:
    """Plan a cheap sync between full syncs, comparing values only for recently modified rows.

    The watermark is the destination's maximum ``modified_col``, so it advances exactly when a
    sync is published. Deletes are detected from keys alone. Updates that do not move the column
    past the watermark are missed until the next full sync.
    """

    def compare(work: Workspace) -> Changeset:
        full_comparison = KeyedComparison(source, destination, keys)
        key_cols = full_comparison.columns.keys
        modified_df = full_comparison.source.filter(
            _build_watermark_filter(destination, modified_col)
        )
        deleted_keys = destination.select(quote_all(key_cols)).join(
            full_comparison.source, key_cols, "left_anti"
        )
        affected_keys = work.store(
            deleted_keys.union(modified_df.select(quote_all(key_cols))), "keys"
        )
        affected_df = destination.join(affected_keys, key_cols, "left_semi")
        comparison = KeyedComparison(
            modified_df, affected_df.select(quote_all(destination.columns)), keys
        )
        return stage_keyed_changes(comparison, comparison.changes(), work)

    return plan_sync(source, destination, compare, max_deletes, work)


def _build_watermark_filter(destination: DataFrame, modified_col: str) -> Column:
    """Build a predicate with the watermark as a literal, so the scan can skip older files."""
    modified = column(modified_col)
    watermark_type = destination.select(modified).schema[0].dataType
    # Collect timestamps as strings to avoid conversion to the Python process's time zone.
    collect_type = (
        watermark_type if isinstance(watermark_type, BinaryType) else StringType()
    )
    watermark = destination.agg(F.max(modified).cast(collect_type)).first()[0]
    return (
        F.lit(True)
        if watermark is None
        else modified > F.lit(watermark).cast(watermark_type)
    )


def sync_soft_delete(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    flag_col: str = "is_deleted",
    max_deletes: int | None = None,
    *,
    work: Workspace | None = None,
) -> SyncResult:
    """Plan a keyed sync that soft-deletes rows missing from the source by setting ``flag_col``.

    The outcome's ``deletes`` counts newly flagged rows. The flag is cleared if a key reappears.
    """
    is_delete = F.col("op") == DELETE
    before = F.col("before")

    def compare(work: Workspace) -> Changeset:
        comparison = KeyedComparison(
            source.withColumn(flag_col, F.lit(False)), destination, keys
        )
        changes = comparison.changes().filter(
            ~(is_delete & before[flag_col].eqNullSafe(True))
        )
        after_image = F.coalesce(
            "after", before.withField(quote(flag_col), F.lit(True))
        )
        return stage_keyed_changes(
            comparison, changes.withColumn("after", after_image), work
        )

    result = plan_sync(source, destination, compare, max_deletes, work)
    staged = result.changeset
    counts = result.changeset.counts
    soft_delete_changeset = dataclasses.replace(
        staged,
        rows=staged.rows.withColumn(
            "op", F.when(is_delete, UPDATE).otherwise(F.col("op"))
        ),
        counts=ChangeCounts(counts.inserts, counts.updates + counts.deletes),
    )
    return dataclasses.replace(result, changeset=soft_delete_changeset)


def stage_keyed_changes(
    comparison: KeyedComparison, changes: DataFrame, work: Workspace
) -> Changeset:
    """Validate the keys of ``comparison``, then materialize its ``changes``.

    Validating first keeps heavily duplicated keys out of the join.
    """
    columns = comparison.columns
    comparison.guard_keys()
    rows, counts = stage_changeset(changes, work.new_path("changes"))
    before_image_cols = comparison.destination.columns
    return Changeset(
        rows, columns.keys, columns.names, counts, recalled=before_image_cols
    )
