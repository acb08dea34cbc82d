"""JDBC connections for SQL statements and metadata. Bulk data transfer goes through Spark."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from driftless.filesystem import java_class

TRANSFER_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}

# Cap parallelism, since a cluster's core count can far exceed a database's connection limit.
DEFAULT_MAX_CONNECTIONS = 32


@dataclass(frozen=True)
class DatabaseTransaction:
    """An open transaction. ``cleanup`` drops its staging tables after it ends."""

    connection: JavaObject
    cleanup: ExitStack

    def execute(self, sql: str) -> int:
        """Execute one statement and return the number of affected rows."""
        with closing(self.connection.createStatement()) as statement:
            return statement.executeUpdate(sql)

    def rollback(self) -> None:
        """Roll back all statements executed so far."""
        self.connection.rollback()

    @contextmanager
    def savepoint(self) -> Iterator[DatabaseTransaction]:
        """Set a savepoint and roll back to it if the block raises."""
        savepoint = self.connection.setSavepoint()
        try:
            yield self
        except Exception:
            self.connection.rollback(savepoint)
            raise


class Database:
    """A database whose JDBC ``url`` is reachable from the driver and all executors."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self._dialect = java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            url
        )

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer; ``numPartitions`` limits its connections."""
        num_connections = min(
            self.spark.sparkContext.defaultParallelism, DEFAULT_MAX_CONNECTIONS
        )
        return (
            TRANSFER_OPTIONS
            | {"numPartitions": str(num_connections)}
            | self._properties
        )

    def identifier(self, *parts: str) -> str:
        """Quote an optionally qualified identifier for this database's SQL dialect."""
        return ".".join(self._dialect.quoteIdentifier(part) for part in parts)

    @contextmanager
    def transaction(self) -> Iterator[DatabaseTransaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        properties = java_class(self.spark, "java.util.Properties")()
        properties.update(self._properties)
        connect = java_class(self.spark, "java.sql.DriverManager").getConnection
        with ExitStack() as cleanup, closing(
            connect(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield DatabaseTransaction(connection, cleanup)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def execute(self, sql: str) -> int:
        """Execute one statement in its own transaction."""
        with self.transaction() as txn:
            return txn.execute(sql)

    def integers(self, sql: str) -> list[int]:
        """Return a single-row result, such as counts or bounds, as integers; null becomes 0."""
        with self.transaction() as txn, closing(
            txn.connection.createStatement()
        ) as statement:
            row = statement.executeQuery(sql)
            row.next()
            return [
                row.getLong(i + 1) for i in range(row.getMetaData().getColumnCount())
            ]

    def literal(self, sql: str) -> str | None:
        """Return a query's first value as a SQL literal, or None if the result is empty."""
        with self.transaction() as txn, closing(
            txn.connection.createStatement()
        ) as statement:
            row = statement.executeQuery(sql)
            return (
                str(self._dialect.compileValue(row.getObject(1)))
                if row.next()
                else None
            )

    def primary_key(self, schema: str, table: str) -> list[str]:
        """Return a table's primary key columns in order, or an empty list if it has none."""
        with self.transaction() as txn:
            result_set = txn.connection.getMetaData().getPrimaryKeys(
                None, schema, table
            )
            key_columns = _fetch_rows(result_set, ["KEY_SEQ", "COLUMN_NAME"])
        return [name for _, name in sorted(key_columns, key=lambda row: int(row[0]))]

    def column_types(self, schema: str, table: str) -> dict[str, str]:
        """Map column names to type names; the result is empty if the table does not exist."""
        with self.transaction() as txn:
            result_set = txn.connection.getMetaData().getColumns(
                None, schema, table, "%"
            )
            columns = _fetch_rows(
                result_set, ["TABLE_NAME", "COLUMN_NAME", "TYPE_NAME"]
            )
        # getColumns treats names as LIKE patterns, in which an underscore matches any character.
        return {
            name: type_name
            for table_name, name, type_name in columns
            if table_name == table
        }


def _fetch_rows(result_set: JavaObject, fields: Sequence[str]) -> list[list[str]]:
    with closing(result_set) as rows:
        return [
            [rows.getString(field) for field in fields] for _ in iter(rows.next, False)
        ]
