"""Relational tables as sources and destinations.

Spark computes the diff and writes it to staging tables in parallel. The database then applies it
with at most three set-based statements in one transaction, so no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import DatetimeType, IntegralType, NumericType, StringType

from driftless.functions.names import quote_all
from driftless.operators.changeset import Changeset, filter_changes
from driftless.outcome import DELETE, INSERT, UPDATE, Status, SyncError
from driftless.sources.connection import Database, DatabaseTransaction

# A task lost just after it commits is retried and writes duplicate rows to the staging table.
# A row count check detects this, and the load is retried with a new staging table.
STAGING_ATTEMPTS = 3

# Databases where Spark maps strings to CLOB need an explicit cast to assign them to VARCHAR.
WIDEST_VARCHAR = 32_672

# Large object types, which databases cannot sort or compare.
UNORDERED_TYPES = {
    "BLOB",
    "CLOB",
    "NCLOB",
    "LONG VARCHAR",
    "NTEXT",
    "IMAGE",
    "JSON",
    "XML",
}
_LITERAL_TYPES = (DatetimeType, NumericType, StringType)


class DatabaseTable:
    """A JDBC table. Schema and table names must exactly match those stored in the database.

    With ``within``, changes join the caller's transaction: they are never committed here, and a
    failure rolls back only this table's changes. Spark reads through separate connections, so that
    transaction must not have modified the table already.

    Sync a table with a string key using the table's own collation. Otherwise, keys that Spark
    treats as distinct may be rejected by the database as duplicates.
    """

    def __init__(
        self,
        database: Database,
        schema: str,
        table: str,
        within: DatabaseTransaction | None = None,
    ) -> None:
        self.spark = database.spark
        self.name = database.identifier(schema, table)
        self.address = f"{database.url} {self.name}"
        self._database = database
        self._schema = schema
        self._table = table
        self._within = within

    @property
    def keys(self) -> list[str]:
        """The columns of the table's primary key constraint."""
        return self._database.primary_key(self._schema, self._table)

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the table in parallel, range-partitioned on ``split_by``, any sortable column.

        Defaults to the leading primary key column, so that the range scans use its index. A table
        without a primary key is partitioned on an integer column if it has one.
        """
        url = self._database.url
        options = self._database.options
        df = self.spark.read.jdbc(url, self.name, properties=options)
        integer_cols = [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        split_by = split_by or next(
            iter(self.keys or integer_cols or self._sortable(df)), None
        )
        if split_by is None:
            return df
        col = self._database.identifier(split_by)
        num_splits = int(options["numPartitions"])
        if split_by not in integer_cols:
            predicates = self._equal_ranges(col, num_splits)
            return self.spark.read.jdbc(
                url, self.name, predicates=predicates, properties=options
            )
        bounds = self._database.integers(
            f"SELECT MIN({col}), MAX({col}) FROM {self.name}"
        )
        return self.spark.read.jdbc(
            url, self.name, split_by, *bounds, num_splits, properties=options
        )

    def append(self, df: DataFrame) -> None:
        """Bulk-load rows, creating the table if needed. Each task commits independently."""
        df.write.jdbc(self._database.url, self.name, "append", self._database.options)

    def apply(self, changeset: Changeset) -> None:
        """Apply deletes, inserts and updates in that order; unchanged rows are never written."""
        keys, counts = changeset.keys, changeset.counts
        expected = {
            DELETE: counts.deletes,
            INSERT: counts.inserts,
            UPDATE: counts.updates,
        }
        txn_scope = (
            self._within.savepoint() if self._within else self._database.transaction()
        )
        with txn_scope as txn:
            # Stage all changes before the first statement acquires any locks.
            statements = {}
            for op in filter(expected.get, expected):
                image, cols = (
                    ("before", keys) if op == DELETE else ("after", changeset.supplied)
                )
                df = (
                    filter_changes(changeset.rows, op)
                    .select(f"{image}.*")
                    .select(quote_all(cols))
                )
                staging = self._stage(df, expected[op], txn.cleanup)
                statements[op] = self._statement(op, staging, keys)
            for op, sql in statements.items():
                if (affected := txn.execute(sql)) != expected[op]:
                    message = (
                        f"Another writer left {affected} of {expected[op]} rows to {op}"
                    )
                    raise SyncError(Status.WRITE_FAILED, message)

    def _sortable(self, df: DataFrame) -> list[str]:
        types = self._column_types()
        candidates = (
            f.name for f in df.schema if isinstance(f.dataType, _LITERAL_TYPES)
        )
        return [
            name for name in candidates if types[name].upper() not in UNORDERED_TYPES
        ]

    def _equal_ranges(self, col: str, num_splits: int) -> list[str]:
        """Build disjoint range predicates covering all rows, paging through ``col`` for bounds."""
        [row_count] = self._database.integers(f"SELECT COUNT({col}) FROM {self.name}")
        predicates = []
        lower_bounds = [f"{col} IS NOT NULL"]
        while len(predicates) < num_splits - 1:
            bound = self._database.literal(
                f"SELECT {col} FROM {self.name} WHERE {lower_bounds[-1]} "
                f"ORDER BY {col} OFFSET {row_count // num_splits} ROWS FETCH NEXT 1 ROWS ONLY"
            )
            if bound is None:
                break
            predicates.append(" AND ".join([*lower_bounds, f"{col} <= {bound}"]))
            lower_bounds.append(f"{col} > {bound}")
        return [*predicates, f"({' AND '.join(lower_bounds)} OR {col} IS NULL)"]

    def _stage(
        self, df: DataFrame, expected_count: int, cleanup: ExitStack
    ) -> DatabaseTable:
        """Write ``df`` to a new staging table in the same schema, which ``cleanup`` drops."""
        for _ in range(STAGING_ATTEMPTS):
            staging = DatabaseTable(
                self._database, self._schema, f"work_{uuid4().hex[:24]}"
            )
            cleanup.callback(staging._drop_if_created)
            staging.append(df)
            if self._database.integers(f"SELECT COUNT(*) FROM {staging.name}") == [
                expected_count
            ]:
                return staging
        raise SyncError(
            Status.WRITE_FAILED, f"Could not stage exactly {expected_count} rows"
        )

    def _statement(self, op: str, staging: DatabaseTable, keys: Sequence[str]) -> str:
        """Build standard SQL that applies a staging table, matching on the primary key index."""
        values = self._values_from(staging)
        if op == INSERT:
            select_sql = f"SELECT {', '.join(values.values())} FROM {staging.name} w"
            return f"INSERT INTO {self.name} ({', '.join(values)}) {select_sql}"
        keys = [self._database.identifier(key) for key in keys]
        join_condition = " AND ".join(f"t.{key} = {values[key]}" for key in keys)
        set_clause = ", ".join(
            f"{col} = {sql}" for col, sql in values.items() if col not in keys
        )
        action = "DELETE" if op == DELETE else f"UPDATE SET {set_clause}"
        # SQL Server requires a semicolon after MERGE, while other databases reject it.
        terminator = ";" if self._database.url.startswith("jdbc:sqlserver") else ""
        merge_sql = (
            f"MERGE INTO {self.name} t USING {staging.name} w ON {join_condition}"
        )
        return f"{merge_sql} WHEN MATCHED THEN {action}{terminator}"

    def _values_from(self, staging: DatabaseTable) -> dict[str, str]:
        """Map each quoted column name to its SQL expression on the staging table, aliased ``w``."""
        target_types, values = self._column_types(), {}
        for name, staged_type in staging._column_types().items():
            column = self._database.identifier(name)
            values[column] = f"w.{column}"
            if staged_type == "CLOB" and target_types[name] != "CLOB":
                staging._refuse_overlong(name)
                values[column] = f"CAST(w.{column} AS VARCHAR({WIDEST_VARCHAR}))"
        return values

    def _refuse_overlong(self, col_name: str) -> None:
        """Raise if a value exceeds ``WIDEST_VARCHAR``, since a cast would silently truncate it."""
        length_expr = f"LENGTH({self._database.identifier(col_name)})"
        [max_length] = self._database.integers(
            f"SELECT MAX({length_expr}) FROM {self.name}"
        )
        if max_length > WIDEST_VARCHAR:
            message = (
                f"A text of {max_length} characters does not fit column {col_name}"
            )
            raise SyncError(Status.WRITE_FAILED, message)

    def _column_types(self) -> dict[str, str]:
        return self._database.column_types(self._schema, self._table)

    def _drop_if_created(self) -> None:
        if self._column_types():
            self._database.execute(f"DROP TABLE {self.name}")
