"""Keyless sync: match rows on all their values, then delete and insert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from driftless.functions.collation import Collation
from driftless.operators.changeset import (
    Changeset,
    as_changes,
    filter_changes,
    stage_changeset,
)
from driftless.operators.columns import conform_to_schema
from driftless.operators.ids import assign_surrogate_ids, max_id_after_deletes, next_ids
from driftless.operators.keyless import KeylessComparison, Repeats
from driftless.operators.ordering import number_stored_rows
from driftless.outcome import DELETE, INSERT
from driftless.plans.result import SyncResult, plan_sync
from driftless.workspace import CountedRows, Workspace


def sync_keyless(
    source: DataFrame,
    destination: DataFrame,
    id_col: str | Sequence[str],
    max_deletes: int | None = None,
    collation: Collation = None,
    *,
    repeats: Repeats = Repeats.DISTINCT,
    scope: Column | str | None = None,
    ordered_ids: bool = True,
    work: Workspace | None = None,
) -> SyncResult:
    """Compute the changes that make ``destination`` match ``source`` on their payload columns.

    Unchanged rows keep their ID; a modified row becomes a delete plus an insert. New rows get
    consecutive IDs after the maximum ID remaining after deletes, so deleted IDs can be reused.
    IDs are assigned in payload order, which makes them deterministic; ``ordered_ids=False`` skips
    that sort. ``scope`` is a predicate on payload columns; rows outside it are left unchanged.
    """
    scoped_destination = destination
    if scope is not None:
        source, scoped_destination = source.filter(scope), destination.filter(scope)

    def compare(work: Workspace) -> Changeset:
        comparison = KeylessComparison(source, scoped_destination, id_col, collation)
        id_field = destination.schema[comparison.id_col]
        op_col = comparison.op_col
        id_name = id_field.name
        payload_cols = comparison.columns.names
        changes = comparison.changes(repeats, work)
        staged, counts = stage_changeset(changes, work.new_path("changes"), op_col)

        deletes = filter_changes(staged, DELETE, op_col=op_col)
        max_id = max_id_after_deletes(
            destination, CountedRows(deletes, counts.deletes), id_name
        )
        new_ids = next_ids(id_field, max_id, counts.inserts)
        rows = as_changes(conform_to_schema(deletes, destination.schema), DELETE)
        if new_ids:
            inserts = filter_changes(staged, INSERT, op_col=op_col).drop(
                id_name, op_col
            )
            if ordered_ids:
                inserts = assign_surrogate_ids(
                    inserts, id_name, max_id, payload_cols, work
                )
            else:
                inserts = number_stored_rows(inserts, id_name, max_id)
            rows = rows.union(
                as_changes(conform_to_schema(inserts, destination.schema), INSERT)
            )
        return Changeset(
            rows,
            [id_name],
            [id_name, *payload_cols],
            counts,
            new_ids,
            recalled=payload_cols,
        )

    return plan_sync(source, destination, compare, max_deletes, work)
