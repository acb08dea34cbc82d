"""Resolve tables by database, schema and table name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from driftless.functions.names import quote
from driftless.sources.catalog import CatalogTable, PartitionedCatalogTable
from driftless.sources.connection import Database
from driftless.sources.database import DatabaseTable
from driftless.sources.destination import Destination

SESSION_CATALOG = "spark_catalog"
JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class TableName(NamedTuple):
    """A three-part table name, where ``database`` is the Spark catalog of that name, if any.

    Otherwise the name is resolved in the session catalog. That catalog supports only
    single-level namespaces, so the namespace becomes ``<database>__<schema>``.
    """

    database: str
    schema: str
    table: str

    def namespace(self, spark: SparkSession) -> str:
        """Return the quoted namespace for use in Spark SQL."""
        if self.database == SESSION_CATALOG or spark.conf.get(self._setting, None):
            return f"{quote(self.database)}.{quote(self.schema)}"
        return quote(f"{self.database}__{self.schema}")

    def qualified(self, spark: SparkSession) -> str:
        """Return the quoted, fully qualified table name for use in Spark SQL."""
        return f"{self.namespace(spark)}.{quote(self.table)}"

    def open(self, spark: SparkSession, by_partition: bool = False) -> Destination:
        """Open the table. Tables in a JDBC catalog use that catalog's connection settings."""
        if spark.conf.get(self._setting, None) != JDBC_CATALOG:
            table_cls = PartitionedCatalogTable if by_partition else CatalogTable
            return table_cls(spark, self.qualified(spark))
        prefix = f"{self._setting}."
        settings = spark.conf.getAll.items()
        properties = {
            k.removeprefix(prefix): v for k, v in settings if k.startswith(prefix)
        }
        database = Database(spark, properties.pop("url"), properties)
        return DatabaseTable(database, self.schema, self.table)

    @property
    def _setting(self) -> str:
        return f"spark.sql.catalog.{self.database}"
