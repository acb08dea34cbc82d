"""Individual sync steps, for callers who need to inspect intermediate results.

Each step takes flat changes, as returned by ``classify_changes`` and ``keyless_changes``, and
returns the updated destination. The steps run no guard checks and are not transactional.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name, quote_all
from driftless.operators.changeset import filter_changes
from driftless.operators.columns import conform_to_schema, match_columns
from driftless.operators.ids import assign_surrogate_ids, max_surrogate_id, next_ids
from driftless.operators.ordering import number_rows
from driftless.outcome import DELETE, INSERT, UPDATE
from driftless.workspace import Workspace


def preview_changes(
    changes: DataFrame, order_by: Sequence[str], row_number_col: str = "list_no"
) -> DataFrame:
    """Add stable, 1-based row numbers to pending changes so they can be paginated for review."""
    return number_rows(
        changes, row_number_col, order_by, Workspace(changes.sparkSession)
    )


def apply_deletes(
    destination: DataFrame, changes: DataFrame, keys: Sequence[str], op_col: str = "op"
) -> DataFrame:
    """Remove the destination rows whose key is marked for deletion."""
    deletes = filter_changes(changes, DELETE, op_col=op_col)
    return destination.join(deletes, list(keys), "left_anti").select(
        quote_all(destination.columns)
    )


def apply_inserts(
    destination: DataFrame,
    source: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    op_col: str = "op",
) -> DataFrame:
    """Append the source rows for new keys. Columns missing from the source get their defaults."""
    inserts = filter_changes(changes, INSERT, op_col=op_col)
    new_rows = source.join(inserts, list(keys), "left_semi")
    return destination.union(conform_to_schema(new_rows, destination.schema))


def apply_updates(
    destination: DataFrame,
    source: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    op_col: str = "op",
) -> DataFrame:
    """Overwrite all payload columns of updated keys, even with nulls, and keep other columns."""
    matched = match_columns(source, destination, keys)
    payload_cols = {field.name for field in matched.payload}
    update_col = make_unique_name("fresh", destination.columns)
    updates = (
        matched.of_source(source)
        .join(filter_changes(changes, UPDATE, op_col=op_col), matched.keys, "left_semi")
        .select(*quote_all(matched.keys), F.struct("*").alias(update_col))
    )
    output_cols = [
        (
            F.when(F.col(update_col).isNotNull(), F.col(update_col)[name])
            .otherwise(column(name))
            .alias(name)
            if name in payload_cols
            else column(name)
        )
        for name in destination.columns
    ]
    return destination.join(updates, matched.keys, "left").select(output_cols)


def apply_keyless_deletes(
    destination: DataFrame, changes: DataFrame, id_col: str, op_col: str = "op"
) -> DataFrame:
    """Delete, by surrogate id, the rows whose payload is no longer in the source."""
    return apply_deletes(destination, changes, [id_col], op_col)


def apply_keyless_inserts(
    retained_rows: DataFrame, changes: DataFrame, id_col: str, op_col: str = "op"
) -> DataFrame:
    """Append new payloads in order, with ids continuing from the maximum in ``retained_rows``.

    Raises if the new ids would overflow the id column.
    """
    payloads = filter_changes(changes, INSERT, op_col=op_col).drop(op_col, id_col)
    max_id = max_surrogate_id(retained_rows, id_col).first().max_id
    next_ids(retained_rows.select(column(id_col)).schema[0], max_id, payloads.count())
    new_rows = assign_surrogate_ids(payloads, id_col, max_id, payloads.columns)
    return retained_rows.union(conform_to_schema(new_rows, retained_rows.schema))
