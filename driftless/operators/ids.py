"""Surrogate ids for tables without a natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftless.functions.names import column
from driftless.operators.keyless import KeylessComparison
from driftless.operators.lookup import fits_broadcast
from driftless.operators.ordering import number_rows
from driftless.outcome import DELETE, INSERT, Status, SyncError
from driftless.workspace import CountedRows, Workspace

MAX_ID_BY_TYPE = {
    "tinyint": 2**7 - 1,
    "smallint": 2**15 - 1,
    "int": 2**31 - 1,
    "bigint": 2**63 - 1,
}


def max_surrogate_id(table: DataFrame, id_col: str) -> DataFrame:
    """Return a single row with ``max_id``: the highest id, or 0 for an empty table."""
    return table.agg(
        F.coalesce(F.max(column(id_col)), F.lit(0)).cast("bigint").alias("max_id")
    )


def assign_surrogate_ids(
    df: DataFrame,
    id_col: str,
    start_after: int,
    order_by: Sequence[str],
    work: Workspace | None = None,
) -> DataFrame:
    """Assign consecutive ids starting at ``start_after + 1``, regardless of partitioning."""
    work = work or Workspace(df.sparkSession)
    return number_rows(df.drop(id_col), id_col, order_by, work, start_after)


def next_ids(id_field: StructField, start_after: int, count: int) -> range:
    """Return the next ``count`` ids, raising if they would overflow the id column's type."""
    id_type = id_field.dataType.simpleString()
    if start_after + count > MAX_ID_BY_TYPE[id_type]:
        message = (
            f"{count} new ids after {start_after} do not fit {id_field.name} {id_type}"
        )
        raise SyncError(Status.NOT_COMPARABLE, message)
    return range(start_after + 1, start_after + count + 1)


def max_id_after_deletes(
    destination: DataFrame, deletes: CountedRows, id_col: str
) -> int:
    """Return the highest id remaining after ``deletes``, or 0 if there is none.

    The same scan also validates the ids: it raises if any is null, or if a duplicate id would
    cause extra rows to be deleted. No ids are shuffled unless the deletes are too large to
    broadcast, and then only those between the minimum and maximum deleted id.
    """
    ids = destination.select(column(id_col).alias("id"))
    deleted_ids = deletes.rows.select(
        column(id_col).alias("id"), F.lit(True).alias("deleted")
    )
    if fits_broadcast(CountedRows(deleted_ids, deletes.size)):
        flagged_ids = ids.join(F.broadcast(deleted_ids), "id", "left")
    else:
        in_range = (
            F.col("id")
            .between(*deleted_ids.agg(F.min("id"), F.max("id")).first())
            .eqNullSafe(True)
        )
        flagged_ids = ids.filter(in_range).join(deleted_ids.distinct(), "id", "left")
        flagged_ids = flagged_ids.unionByName(
            ids.filter(~in_range), allowMissingColumns=True
        )
    null_count, match_count, max_id = flagged_ids.agg(
        F.count_if(F.isnull("id")),
        F.count("deleted"),
        F.max(F.when(F.isnull("deleted"), F.col("id"))),
    ).first()
    if null_count or match_count > deletes.size:
        raise SyncError(Status.BROKEN_INPUT, "The destination has null or repeated ids")
    return max_id or 0


def surrogate_id_headroom(
    source: DataFrame, destination: DataFrame, id_col: str
) -> DataFrame:
    """Report the max id before and after the next keyless sync, and the 32-bit headroom left."""
    comparison = KeylessComparison(source, destination, id_col)
    is_delete = comparison.op().eqNullSafe(DELETE)
    is_insert = comparison.op().eqNullSafe(INSERT)
    max_remaining_id = F.coalesce(
        F.max(F.when(~is_delete, F.col("id"))), F.lit(0)
    ).cast("bigint")
    rows_before = F.coalesce(F.sum("destination_copies"), F.lit(0))
    totals = comparison.tally().agg(
        F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_before"),
        max_remaining_id.alias("max_surviving"),
        (max_remaining_id + F.count_if(is_insert)).alias("max_after"),
        (rows_before - F.count_if(is_delete) + F.count_if(is_insert)).alias(
            "rows_after"
        ),
    )
    return totals.withColumns(
        {
            "unused_ids": F.col("max_after") - F.col("rows_after"),
            "int_headroom": MAX_ID_BY_TYPE["int"] - F.col("max_after"),
        }
    )
