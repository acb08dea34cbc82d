"""Explain keyed row differences by cell, column or group, or under relaxed equality rules.

Keys must be unique and non-null on both sides; use ``check_keys`` to list violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StructField

from driftless.functions.collation import Collation
from driftless.functions.equality import Tolerance, count_true, rows_differ, within
from driftless.functions.json_values import compare_json
from driftless.functions.names import quote_all
from driftless.operators.changeset import change_counts
from driftless.operators.diff import KeyedComparison
from driftless.outcome import DELETE, KEEP, UPDATE


def changed_columns(
    source: DataFrame, destination: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per cell an update would change, with its ``kind`` and old and new values."""
    comparison = KeyedComparison.of_shared_columns(source, destination, keys)

    def build_cell_diff(field: StructField) -> Column:
        old = comparison.old[field.name]
        new = comparison.new[field.name]
        kind = (
            F.when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("changed")
        )
        cell_diff = F.struct(
            F.lit(field.name).alias("column_name"),
            kind.alias("kind"),
            _as_text(old, field).alias("old_value"),
            _as_text(new, field).alias("new_value"),
        )
        return F.when(comparison.differs(field), cell_diff)

    cell_diffs = F.inline(F.array(*map(build_cell_diff, comparison.columns.fields)))
    cell_diffs_df = _updates(comparison).select(*comparison.key_columns(), cell_diffs)
    return cell_diffs_df.filter(F.col("column_name").isNotNull())


def _as_text(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else F.to_json(value)
    )


def differing_columns(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    suffix: str = "_differs",
) -> DataFrame:
    """Return each pending change with its ``op`` and, for updates, a flag per payload column."""
    comparison = KeyedComparison.of_shared_columns(source, destination, keys)
    diff_flags = [
        F.when(F.col("op") == UPDATE, comparison.differs(field)).alias(
            field.name + suffix
        )
        for field in comparison.columns.payload
    ]
    changes_df = comparison.pairs().filter(F.col("op") != KEEP)
    return changes_df.select(*comparison.key_columns(), "op", *diff_flags)


def column_change_profile(
    source: DataFrame, destination: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the matched rows that differ in each payload column, and in that column only."""
    comparison = KeyedComparison.of_shared_columns(source, destination, keys)
    payload_fields = comparison.columns.payload
    if not payload_fields:
        raise ValueError(
            "The tables share only their key, so no column can cause an update"
        )
    diff_flags = [comparison.differs(field) for field in payload_fields]
    pairs_df = comparison.pairs("inner").select(
        "new",
        "old",
        F.array(*diff_flags).alias("differs"),
        (count_true(diff_flags) == 1).alias("alone"),
    )

    def build_column_stats(position: int, field: StructField) -> Column:
        differs = F.col("differs")[position]
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(differs).alias("differing"),
            F.count_if(differs & comparison.old[field.name].isNull()).alias("filled"),
            F.count_if(differs & comparison.new[field.name].isNull()).alias("cleared"),
            F.count_if(differs & F.col("alone")).alias("sole_cause"),
            F.try_divide(F.count_if(differs), F.count("*")).alias("differing_share"),
        )

    column_stats = F.array(
        *[
            build_column_stats(position, field)
            for position, field in enumerate(payload_fields)
        ]
    )
    return pairs_df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def drift_by_group(
    source: DataFrame, destination: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Count pending changes by the shared column ``group_col``, plus an overall ``is_total`` row.

    Deletes are grouped by their destination value and all other rows by their source value.
    """
    comparison = KeyedComparison.of_shared_columns(source, destination, keys)
    op = F.col("op")
    group_key = F.when(op == DELETE, comparison.old[group_col]).otherwise(
        comparison.new[group_col]
    )
    grouped = comparison.pairs().groupBy(group_key.alias("group"))
    per_group_df = grouped.agg(
        *change_counts(), F.count_if(op == KEEP).alias("unchanged")
    )
    count_cols = ["inserts", "updates", "deletes", "unchanged"]
    # Both union branches reuse one shuffle. Unlike a rollup, this yields a total for empty input.
    total_df = per_group_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    )
    summary_df = per_group_df.withColumn("is_total", F.lit(False)).unionByName(
        total_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    change_count = F.col("inserts") + F.col("updates") + F.col("deletes")
    drift_share = F.try_divide(change_count, change_count + F.col("unchanged")).alias(
        "drift_share"
    )
    return summary_df.select(
        "is_total", F.col("group").alias(group_col), *count_cols, drift_share
    )


def compare_collated(
    source: DataFrame, destination: DataFrame, keys: Sequence[str], collation: Collation
) -> DataFrame:
    """Return a ``verdict`` per update: ``spelling_only`` if the rows match under ``collation``."""
    comparison = KeyedComparison.of_shared_columns(source, destination, keys)
    differs_under_collation = rows_differ(
        comparison.new, comparison.old, comparison.columns.payload, collation
    )
    verdict = F.when(differs_under_collation, UPDATE).otherwise("spelling_only")
    return _updates(comparison).select(
        *comparison.key_columns(), verdict.alias("verdict")
    )


def compare_with_tolerance(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, Tolerance],
) -> DataFrame:
    """Return a ``verdict`` per update: ``noise`` if all its differences are within tolerance."""
    comparison = KeyedComparison.of_shared_columns(source, destination, keys)
    payload_fields = comparison.columns.payload
    tolerated_count = count_true(
        comparison.differs(f)
        & within(comparison.new[f.name], comparison.old[f.name], tolerances[f.name])
        for f in payload_fields
        if f.name in tolerances
    )
    mismatch_count = (
        count_true(map(comparison.differs, payload_fields)) - tolerated_count
    )
    return _updates(comparison).select(
        *comparison.key_columns(),
        F.when(mismatch_count == 0, "noise").otherwise(UPDATE).alias("verdict"),
        mismatch_count.alias("real_columns"),
        tolerated_count.alias("noise_columns"),
    )


def compare_json_column(
    source: DataFrame, destination: DataFrame, keys: Sequence[str], json_col: str
) -> DataFrame:
    """Apply ``compare_json`` to each key whose JSON strings differ. Equal ones are never parsed."""
    selected_cols = quote_all([*keys, json_col])
    comparison = KeyedComparison(
        source.select(selected_cols), destination.select(selected_cols), keys
    )
    verdict = compare_json(comparison.new[json_col], comparison.old[json_col])
    return _updates(comparison).select(
        *comparison.key_columns(), verdict.alias("verdict")
    )


def _updates(comparison: KeyedComparison) -> DataFrame:
    return comparison.pairs("inner").filter(F.col("op") == UPDATE)
