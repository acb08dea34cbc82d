"""Validations that fail a sync before it writes, and reports on the data that would fail them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from driftless.frames import create_local_df, union_all
from driftless.functions.collation import Collation
from driftless.functions.equality import any_of, to_comparable_field
from driftless.functions.names import column, quote_all
from driftless.operators.changeset import Changeset
from driftless.operators.columns import destination_keys, same_type, spellings
from driftless.operators.keyless import KeylessComparison
from driftless.operators.lookup import broadcast_if_small, skew_aware_join
from driftless.operators.sets import DESTINATION_SIDE, SOURCE_SIDE
from driftless.operators.snapshots import SNAPSHOT_DATE_COL
from driftless.outcome import RETURN_CODES, ChangeCounts, Status, SyncError
from driftless.workspace import CountedRows, Workspace

EMPTY_SOURCE_MESSAGE = "The source has no rows; refusing to empty the destination"


def guard_empty_source(source: DataFrame) -> None:
    """Raise if the source is empty, which usually indicates a failed extract."""
    if source.isEmpty():
        raise SyncError(Status.EMPTY, EMPTY_SOURCE_MESSAGE)


def guard_max_deletes(counts: ChangeCounts, max_deletes: int | None) -> None:
    """Raise if deletes exceed ``max_deletes``. None means no limit, and 0 forbids any delete."""
    if max_deletes is not None and counts.deletes > max_deletes:
        message = (
            f"{counts.deletes} rows would be deleted, but the cap is {max_deletes}"
        )
        raise SyncError(Status.TOO_MANY_DELETES, message)


def guard_keys(
    key_fields: Sequence[StructField], collation: Collation = None, **tables: DataFrame
) -> None:
    """Refuse null or repeated keys in any of the named tables. Only keys are read and shuffled."""
    key_cols = [f"key_{position}" for position in range(len(key_fields))]
    key_exprs = [
        to_comparable_field(column(field.name), field, collation)
        for field in key_fields
    ]
    keys_df = union_all(
        table.select(F.lit(side), *key_exprs).toDF("side", *key_cols)
        for side, table in tables.items()
    )
    is_invalid = (F.col("count") > 1) | any_of(F.isnull(name) for name in key_cols)
    invalid_keys = keys_df.groupBy("side", *key_cols).count().filter(is_invalid)
    if invalid_counts := sorted(invalid_keys.groupBy("side").count().collect()):
        errors = [
            f"the {side} has {count} null or repeated keys"
            for side, count in invalid_counts
        ]
        raise SyncError(Status.BROKEN_INPUT, " and ".join(errors).capitalize())


def guard_changed_keys(destination: DataFrame, changeset: Changeset) -> None:
    """Raise if the changed keys match more destination rows than are updated or deleted."""
    changed_keys = CountedRows(
        changeset.flat().select(quote_all(changeset.keys)), changeset.counts.total
    )
    match_count = destination.join(
        broadcast_if_small(changed_keys), changeset.keys, "left_semi"
    ).count()
    if (
        excess_count := match_count
        - changeset.counts.updates
        - changeset.counts.deletes
    ):
        raise SyncError(
            Status.BROKEN_INPUT,
            f"The keys to be changed recur in {excess_count} other rows",
        )


def check_deliveries(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each extract's row count and the ``rc`` and ``msg`` of ``guard_empty_source``."""
    row_counts = snapshots.groupBy(SNAPSHOT_DATE_COL).count()
    is_empty = F.isnull("count")
    return deliveries.join(row_counts, SNAPSHOT_DATE_COL, "left").select(
        SNAPSHOT_DATE_COL,
        F.coalesce("count", F.lit(0)).alias("source_rows"),
        F.when(is_empty, RETURN_CODES[Status.EMPTY]).otherwise(0).alias("rc"),
        F.when(is_empty, EMPTY_SOURCE_MESSAGE).alias("msg"),
    )


def check_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would fail a keyed sync, with their ``row_count`` and ``versions``.

    ``problem`` is ``null_key``, ``conflict`` (differing rows) or ``duplicate`` (identical rows).
    """
    keys = destination_keys(table, keys)
    has_null_key = any_of(column(key).isNull() for key in keys)
    key_counts = table.groupBy(quote_all(keys)).agg(F.count("*").alias("row_count"))
    invalid_keys = key_counts.filter(has_null_key | (F.col("row_count") > 1))
    invalid_keys = Workspace(table.sparkSession).store_counted(invalid_keys, "keys")

    # Full rows are shuffled only for the invalid keys, which are usually few.
    version = F.struct(
        *[to_comparable_field(column(field.name), field) for field in table.schema]
    )
    invalid_rows = skew_aware_join(table, invalid_keys, keys, rows_per_key="row_count")
    per_key = invalid_rows.groupBy(*quote_all(keys), "row_count")
    problem = (
        F.when(has_null_key, "null_key")
        .when(F.col("versions") > 1, "conflict")
        .otherwise("duplicate")
    )
    return per_key.agg(F.count_distinct(version).alias("versions")).withColumn(
        "problem", problem
    )


def check_keyless_contract(
    source: DataFrame, destination: DataFrame, id_col: str
) -> DataFrame:
    """Return the duplicate payloads per ``side``, with their ``copies`` and ``other_copies``.

    Raises unless the destination's id is a single unique, non-null integer column.
    """
    comparison = KeylessComparison(source, destination, id_col)
    guard_keys([destination.schema[comparison.id_col]], destination=destination)

    def build_side_counts(side: str, count_col: str, other_count_col: str) -> Column:
        counts = F.col(count_col).alias("copies"), F.col(other_count_col).alias(
            "other_copies"
        )
        return F.struct(F.lit(side).alias("side"), *counts)

    side_counts = F.array(
        build_side_counts(SOURCE_SIDE, "source_copies", "destination_copies"),
        build_side_counts(DESTINATION_SIDE, "destination_copies", "source_copies"),
    )
    duplicates = comparison.tally().filter(
        "source_copies > 1 OR destination_copies > 1"
    )
    per_side = duplicates.select("payload", F.inline(side_counts)).filter("copies > 1")
    return per_side.select("side", "payload.*", "copies", "other_copies")


def check_shared_columns(
    source: DataFrame, destination: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each column's role in a sync, with its null count and max string length per side."""
    keys = destination_keys(destination, keys)
    renames = {old: new for new, old in spellings(source, destination.columns).items()}
    source = source.withColumnsRenamed(renames)
    source_types = {field.name: field.dataType for field in source.schema}
    destination_types = {field.name: field.dataType for field in destination.schema}

    def classify_column(name: str) -> dict[str, object]:
        if name not in source_types:
            return {"column_role": "replica_only"}
        if name not in destination_types:
            return {"column_role": "source_only"}
        return {
            "column_role": "key" if name in keys else "payload",
            "types_match": same_type(source_types[name], destination_types[name]),
        }

    roles = create_local_df(
        source.sparkSession,
        (
            {"column_name": name, **classify_column(name)}
            for name in source_types | destination_types
        ),
        "column_name string, column_role string, types_match boolean",
    )
    return (
        roles.join(_nulls_and_lengths(source, "source"), "column_name", "left")
        .join(_nulls_and_lengths(destination, "replica"), "column_name", "left")
        .select(
            *roles.columns,
            "source_nulls",
            "replica_nulls",
            "source_longest",
            "replica_longest",
        )
    )


def _nulls_and_lengths(table: DataFrame, side: str) -> DataFrame:
    """Return one row per column with its null count and max string length, using a single scan."""

    def build_column_stats(field: StructField) -> Column:
        value = column(field.name)
        is_string = isinstance(field.dataType, StringType)
        max_length = F.max(F.length(value)) if is_string else F.lit(None).cast("int")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(value.isNull()).alias(f"{side}_nulls"),
            max_length.alias(f"{side}_longest"),
        )

    profile = table.agg(
        F.array(*map(build_column_stats, table.schema)).alias("columns")
    )
    return profile.select(F.inline("columns"))
