"""Compare source and destination rows by joining them on their key."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftless.functions.collation import Collation
from driftless.functions.equality import (
    all_compare_as_is,
    any_of,
    to_comparable_field,
    to_comparable_row,
    rows_differ,
    values_differ,
)
from driftless.functions.names import column, quote_all
from driftless.operators.columns import (
    default_value,
    destination_keys,
    match_columns,
    spellings,
)
from driftless.operators.guards import guard_keys
from driftless.operators.lookup import skew_aware_join, split_by_keys
from driftless.outcome import CHANGE_OPS, COLLAPSE, DELETE, HOLD, INSERT, KEEP, UPDATE
from driftless.workspace import CountedRows, Workspace


class KeyedComparison:
    """Compare two tables with unique, non-null keys using a single join.

    ``pairs()`` returns one row per key with ``op`` and the structs ``new`` (the source's shared
    columns) and ``old`` (the full destination row). A struct is null if its side lacks the key.
    Nesting the rows in structs prevents input column names from colliding with these three.
    """

    def __init__(
        self,
        source: DataFrame,
        destination: DataFrame,
        keys: Sequence[str],
        collation: Collation = None,
    ) -> None:
        self.columns = match_columns(
            source, destination, destination_keys(destination, keys)
        )
        self.source = self.columns.aligned(source)
        self.destination = destination
        self.collation = collation
        self.new, self.old = F.col("new"), F.col("old")
        self._match_names = [
            f"key_{position}" for position in range(len(self.columns.keys))
        ]

    @classmethod
    def of_shared_columns(
        cls,
        source: DataFrame,
        destination: DataFrame,
        keys: Sequence[str],
        collation: Collation = None,
    ) -> KeyedComparison:
        """Create a comparison that prunes destination-only columns so they are never read."""
        required_cols = {
            *spellings(source, destination.columns),
            *destination_keys(destination, keys),
        }
        destination_only_cols = [
            name for name in destination.columns if name not in required_cols
        ]
        return cls(source, destination.drop(*destination_only_cols), keys, collation)

    def guard_keys(self) -> None:
        """Refuse null or repeated keys, which the join would pair with each other."""
        dfs_by_side = {"source": self.source, "destination": self.destination}
        guard_keys(self.columns.key_fields, self.collation, **dfs_by_side)

    def pairs(self, how: str = "full") -> DataFrame:
        """Join the source (left) to the destination, returning one row per key.

        Unchanged rows have ``op`` set to ``keep``.
        """
        return self._joined(self._new_rows(), self._old_rows(), how)

    def changes(self, ops: Collection[str] = CHANGE_OPS) -> DataFrame:
        """Return pending changes as ``op`` and the full destination row ``before`` and ``after``."""
        included_ops = (*ops, COLLAPSE) if DELETE in ops else ops
        pairs_df = self.pairs(_choose_join_type(ops)).filter(
            F.col("op").isin(*included_ops)
        )
        after = F.struct(
            *[self._value_after(f).alias(f.name) for f in self.destination.schema]
        )
        return pairs_df.select(
            self.old.alias("before"),
            F.when(self.new.isNotNull(), after).alias("after"),
            "op",
        )

    def key_columns(self) -> list[Column]:
        """Return the key columns of a joined row, preferring the destination's values."""
        return [
            F.coalesce(self.old[k], self.new[k]).alias(k) for k in self.columns.keys
        ]

    def differs(self, field: StructField) -> Column:
        """Return a condition that is true if the new and old values of ``field`` differ."""
        return values_differ(self.new, self.old, field, self.collation)

    def _joined(self, new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
        joined_df = new_df.join(old_df, self._match_names, how)
        if how == "left_anti":
            joined_df = joined_df.withColumn(
                "old", F.lit(None).cast(self.destination.schema)
            )
        return joined_df.select("new", "old", self._op().otherwise(KEEP).alias("op"))

    def _new_rows(self, *extra_cols: Column) -> DataFrame:
        return self._keyed(
            self.source,
            F.struct(*quote_all(self.columns.names)).alias("new"),
            *extra_cols,
        )

    def _old_rows(self) -> DataFrame:
        return self._keyed(self.destination, F.struct("*").alias("old"))

    def _keyed(self, df: DataFrame, *columns: Column) -> DataFrame:
        """Select the normalised join keys, followed by ``columns``."""
        join_keys = [
            to_comparable_field(column(field.name), field, self.collation).alias(name)
            for field, name in zip(
                self.columns.key_fields, self._match_names, strict=True
            )
        ]
        return df.select(*join_keys, *columns)

    def _op(self) -> Column:
        return (
            F.when(self.old.isNull(), INSERT)
            .when(self.new.isNull(), DELETE)
            .when(
                rows_differ(self.new, self.old, self.columns.payload, self.collation),
                UPDATE,
            )
        )

    def _value_after(self, field: StructField) -> Column:
        if field.name in self.columns.keys:
            return F.coalesce(self.old[field.name], self.new[field.name])
        if field.name in self.columns.source_names:
            return self.new[field.name]
        return F.when(self.old.isNull(), default_value(field)).otherwise(
            self.old[field.name]
        )


class TolerantComparison(KeyedComparison):
    """Compare two tables that may contain null or duplicate keys.

    A first pass finds irregular keys: those with duplicate or invalid rows. Their rows are
    partially aggregated before the shuffle, however many there are; all other rows use the
    regular join. ``op`` can also be ``hold`` or ``collapse``. ``fault_col`` optionally names a
    source column that is null for valid rows and otherwise contains the error reason. A key with
    an invalid row is marked ``hold``.
    """

    def __init__(
        self,
        source: DataFrame,
        destination: DataFrame,
        keys: Sequence[str],
        collation: Collation = None,
        fault_col: str | None = None,
        work: Workspace | None = None,
    ) -> None:
        super().__init__(source, destination, keys, collation)
        self._work = work
        self._fault_col = fault_col
        self._fault = column(fault_col) if fault_col else F.lit(None).cast("string")
        self._null_key = any_of(map(F.isnull, self._match_names))

    def guard_keys(self) -> None:
        """Skip key validation, since null and duplicate keys are allowed."""

    def pairs(self, how: str = "full") -> DataFrame:
        """Return one row per key, including every irregular key regardless of the join type."""
        side_dfs = self._sides()
        if self._is_all_key(self.destination.schema.fields):
            return self._aggregated(*side_dfs)
        irregular_keys = self._irregular_keys
        if not irregular_keys.size:
            return self._joined(*side_dfs, how)
        regular_dfs, irregular_dfs = split_by_keys(
            side_dfs, irregular_keys, self._match_names, "rows"
        )
        return self._joined(*regular_dfs, how).union(self._aggregated(*irregular_dfs))

    def rows_set_aside(self, held_df: DataFrame) -> DataFrame:
        """Return source rows that are invalid, have a null key or share a key with ``held_df``.

        The result has a ``reason`` column followed by the full source row as the struct ``row``.
        """
        row = F.struct(
            *quote_all(name for name in self.source.columns if name != self._fault_col)
        )
        keyed_df = self._keyed(
            self.source, row.alias("row"), self._fault.alias("fault")
        )
        # Held keys are a subset of the irregular keys, whose count and size are thus upper bounds.
        conflicts = self._keyed(held_df, F.lit("conflict").alias("conflict"))
        conflicts = self._irregular_keys._replace(rows=conflicts)
        reason = F.coalesce("fault", F.when(self._null_key, "null_key"), "conflict")
        flagged_df = skew_aware_join(keyed_df, conflicts, self._match_names, "left")
        return flagged_df.select(reason.alias("reason"), "row").filter(
            "reason IS NOT NULL"
        )

    def _sides(self) -> list[DataFrame]:
        """Return the source and destination rows, excluding those with a null key column."""
        side_dfs = self._new_rows(self._fault.alias("fault")), self._old_rows()
        return [df.filter(~self._null_key) for df in side_dfs]

    @cached_property
    def _irregular_keys(self) -> CountedRows:
        """Keys with invalid or duplicate rows on either side, with their row count in ``rows``."""
        new_df, old_df = self._sides()
        new_keys_df = new_df.select(
            *self._match_names, F.isnotnull("fault").alias("faulty")
        )
        all_keys_df = new_keys_df.unionByName(
            old_df.select(self._match_names), allowMissingColumns=True
        )
        new_count = F.count("faulty")
        old_count = F.count("*") - F.count("faulty")
        is_irregular = (new_count > 1) | (old_count > 1) | F.max("faulty")
        per_key_df = all_keys_df.groupBy(self._match_names).agg(
            F.when(is_irregular, F.count("*")).alias("rows")
        )
        workspace = self._work or Workspace(self.source.sparkSession)
        return workspace.store_counted(per_key_df.filter("rows IS NOT NULL"), "keys")

    def _aggregated(self, new_df: DataFrame, old_df: DataFrame) -> DataFrame:
        combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
        new, new_has_conflict = self._reduced(
            self.new, self.columns.fields, self.collation
        )
        old, old_has_conflict = self._reduced(
            self.old, self.destination.schema.fields, None
        )
        per_key_df = combined_df.groupBy(self._match_names).agg(
            new.alias("new"),
            old.alias("old"),
            (new_has_conflict | old_has_conflict | (F.count("fault") > 0)).alias(
                "held"
            ),
            (F.count("old") > 1).alias("repeated"),
        )
        base_op = self._op().when(F.col("repeated"), COLLAPSE).otherwise(KEEP)
        op = F.when(F.col("held"), HOLD).otherwise(base_op)
        return per_key_df.select("new", "old", op.alias("op"))

    def _is_all_key(self, fields: Sequence[StructField]) -> bool:
        """Check whether the grouping keys cover the whole row, avoiding a sort-based aggregate."""
        return len(fields) == len(self.columns.keys) and all_compare_as_is(
            fields, self.collation
        )

    def _reduced(
        self, row: Column, fields: Sequence[StructField], collation: Collation
    ) -> tuple[Column, Column]:
        """Build per-key aggregates for one side: the minimum row and whether its rows differ."""
        if self._is_all_key(fields):
            key_aliases = dict(zip(self.columns.keys, self._match_names, strict=True))
            row_from_keys = F.struct(
                *[F.col(key_aliases[f.name]).alias(f.name) for f in fields]
            )
            return F.when(F.count(row) > 0, row_from_keys), F.lit(False)
        exact_row = to_comparable_row(row, fields)
        collated_row = to_comparable_row(row, fields, collation)
        min_row = F.min(row) if all_compare_as_is(fields) else F.min_by(row, exact_row)
        return min_row, F.min(collated_row) != F.max(collated_row)


class BrokenKeys(StrEnum):
    """What to do about null and repeated keys, which no Spark table rules out."""

    REFUSE = "refuse"
    """Keys must be unique and never null; this is checked first and refused otherwise."""

    TRUST = "trust"
    """Both tables come from systems that enforce the key, so a dry run need not check it. A sync,
    which would do harm if that were wrong, checks all the same."""

    SET_ASIDE = "set_aside"
    """Skip rows with a null key and count equal copies once. A key with differing rows on
    either side is held: it stays as the destination has it."""


def _choose_join_type(ops: Collection[str]) -> str:
    """Return the join type needed to find ``ops``. Inserts alone need only the destination keys."""
    if DELETE in ops:
        return "full" if INSERT in ops else "right"
    if UPDATE in ops:
        return "left" if INSERT in ops else "inner"
    return "left_anti"


def classify_changes(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    with_payload: bool = False,
    *,
    collation: Collation = None,
    broken_keys: BrokenKeys = BrokenKeys.REFUSE,
    op_col: str = "op",
) -> DataFrame:
    """Return the keys that a sync would insert, update or delete. Only the key guard applies.

    With ``with_payload``, each row includes all shared columns, taken from the source for inserts
    and updates and from the destination for deletes.
    """
    broken_keys = BrokenKeys(broken_keys)
    comparison_cls = (
        TolerantComparison if broken_keys is BrokenKeys.SET_ASIDE else KeyedComparison
    )
    comparison = comparison_cls.of_shared_columns(source, destination, keys, collation)
    if broken_keys is BrokenKeys.REFUSE:
        comparison.guard_keys()
    changes_df = comparison.changes().filter(F.col("op") != COLLAPSE)
    rows_df = changes_df.select(F.coalesce("after", "before").alias("row"), "op")
    output_cols = comparison.columns.names if with_payload else comparison.columns.keys
    return rows_df.select(
        *[f"row.{name}" for name in quote_all(output_cols)], F.col("op").alias(op_col)
    )
