"""Three-way merge of upstream and local tables against their common base."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.frames import union_all
from driftless.functions.equality import (
    all_compare_as_is,
    all_of,
    to_comparable,
    values_differ,
)
from driftless.functions.names import column, quote_all
from driftless.operators.columns import destination_keys, match_columns
from driftless.outcome import Status, SyncError


def three_way_merge(
    base: DataFrame, upstream: DataFrame, local: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` with its ``outcome`` and four states, each a row struct or null.

    The states are ``base``, ``upstream``, ``local`` and the resulting ``merged``. The outcome is
    the first that applies: ``held`` (one table has differing rows for the key), ``agreed``
    (upstream equals local), ``upstream`` (only upstream changed), ``local`` (only local changed),
    ``merged`` (no column was changed by both to different values) or ``conflict``. Held and
    conflicting keys keep the local state. Rows with a null key are skipped.
    """
    keys = destination_keys(local, keys)
    states = _states({"base": base, "upstream": upstream, "local": local}, keys)
    base_row = F.col("base")
    upstream_row = F.col("upstream")
    local_row = F.col("local")

    def rows_equal(left: Column, right: Column) -> Column:
        return to_comparable(left, local.schema).eqNullSafe(
            to_comparable(right, local.schema)
        )

    conflicts, merged_values = [], []
    for field in local.schema:
        local_changed = values_differ(local_row, base_row, field)
        upstream_changed = values_differ(upstream_row, base_row, field)
        conflicts.append(
            local_changed
            & upstream_changed
            & values_differ(local_row, upstream_row, field)
        )
        value = F.when(upstream_changed, upstream_row[field.name]).otherwise(
            local_row[field.name]
        )
        merged_values.append(value.alias(field.name))
    on_all_sides = all_of(
        state.isNotNull() for state in (base_row, upstream_row, local_row)
    )
    outcome = (
        F.when(F.col("ambiguous"), "held")
        .when(rows_equal(local_row, upstream_row), "agreed")
        .when(rows_equal(local_row, base_row), "upstream")
        .when(rows_equal(upstream_row, base_row), "local")
        .when(on_all_sides & all_of(~conflict for conflict in conflicts), "merged")
        .otherwise("conflict")
    )
    merged_row = (
        F.when(F.col("outcome") == "upstream", upstream_row)
        .when(F.col("outcome") == "merged", F.struct(*merged_values))
        .otherwise(local_row)
    )
    outcomes_df = states.select(
        "key", outcome.alias("outcome"), base_row, upstream_row, local_row
    )
    return outcomes_df.withColumn("merged", merged_row)


def _states(sides: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's row on every side, using a single shuffle with partial aggregation."""
    local, tagged_dfs = sides["local"], []
    for side, table in sides.items():
        shared = match_columns(table, local, keys)
        if shared.names != local.columns:
            raise SyncError(
                Status.NOT_COMPARABLE, f"The {side} table lacks some local columns"
            )
        valid_df = shared.of_source(table).filter(
            all_of(column(key).isNotNull() for key in keys)
        )
        tagged_dfs.append(
            valid_df.select(F.lit(side).alias("side"), F.struct("*").alias("row"))
        )

    states, is_ambiguous = [], F.lit(False)
    for side in sides:
        row = F.when(F.col("side") == side, F.col("row"))
        comparable_row = to_comparable(row, local.schema)
        min_row = (
            F.min(row)
            if all_compare_as_is(local.schema)
            else F.min_by(row, comparable_row)
        )
        states.append(min_row.alias(side))
        is_ambiguous |= ~F.min(comparable_row).eqNullSafe(F.max(comparable_row))
    key = F.struct(*[f"row.{name}" for name in quote_all(keys)]).alias("key")
    return (
        union_all(tagged_dfs).groupBy(key).agg(*states, is_ambiguous.alias("ambiguous"))
    )
