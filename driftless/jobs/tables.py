"""Table metadata and access helpers for the jobs: keys, column defaults and layouts."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftless.operators.columns import with_defaults
from driftless.sources.catalog import CatalogTable, to_sql_literal
from driftless.sources.delimited import LineField
from driftless.sources.folders import FolderTable
from driftless.sources.layout import cluster_for_writing
from driftless.sources.names import TableName
from driftless.sources.releases import Releases
from driftless.sources.scan import scan_table
from driftless.workspace import Workspace

STAFF_KEY = ["staff_id"]
ACCESS_KEY = ["staff_id", "group_code"]
ROSTER_KEY = ["first_name", "last_name"]
TIMECARD_ID = "row_id"
TIMECARD_PAYLOAD = [
    "staff_id",
    "work_date",
    "clock_in",
    "hours_worked",
    "project_code",
    "remark",
]
WORK_MONTH = "trunc(work_date, 'month')"
FEED_VALUE_COLUMNS = [
    "first_name",
    "last_name",
    "department",
    "email",
    "salary",
    "is_active",
]

# Parquet files carry no constraints, so the replicas' keys and column defaults are declared here.
PRIMARY_KEYS = {
    "staff_replica": STAFF_KEY,
    "access_replica": ACCESS_KEY,
    "roster_replica": ROSTER_KEY,
    "roster_intl_replica": ROSTER_KEY,
    "timecard_replica": [TIMECARD_ID],
}
COLUMN_DEFAULTS = {"staff_replica": {"review_state": "'new'"}}

ROSTER_LINE_FIELDS = [
    LineField("first_name", max_length=100, if_empty="missing_name"),
    LineField("last_name", max_length=100, if_empty="missing_name"),
    LineField("department", max_length=100),
    LineField("grade", "int", if_malformed="bad_grade"),
    LineField("started_on", "date", if_malformed="bad_date"),
]

# Micro-batch input size limit per cluster core.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


class Tables:
    """Provides a job with the tables in a data directory and its own workspace for output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.work = Workspace(spark)
        self._data_dir = data_dir.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the Parquet path of an input table."""
        return f"{self._data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = scan_table(self.spark, self.path(name))
        return self._opened[name]

    def pair(self, dataset: str) -> tuple[DataFrame, DataFrame]:
        """Return the source and replica DataFrames for ``staff``, ``access`` or ``timecard``."""
        return self[f"{dataset}_source"], self[f"{dataset}_replica"]

    def schema(self, name: str, columns: Sequence[str] | None = None) -> StructType:
        """Return a table's schema with its declared defaults, optionally limited to ``columns``."""
        schema = with_defaults(self[name].schema, COLUMN_DEFAULTS.get(name, {}))
        return StructType([schema[column] for column in columns or schema.names])

    def stream(self, name: str, schema: str) -> DataFrame:
        """Read a table's files as a stream with a bounded micro-batch size."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{self._data_dir}/{{{name}.parquet}}")

    def new_store(self) -> Releases:
        """Create an empty store whose tables can share a transaction."""
        return Releases(self.spark, self.work.new_path("tables"))

    def new_table(self, name: str) -> FolderTable:
        """Return a handle to a table that has not been created yet, in a new store."""
        return FolderTable(self.new_store(), name)

    def copy(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        store: Releases | None = None,
        **table_options,
    ) -> FolderTable:
        """Create a writable replica copy, passing ``table_options`` to ``FolderTable.create``."""
        return FolderTable(store or self.new_store(), name).create(
            self.schema(name, columns),
            PRIMARY_KEYS[name],
            initial_data=self.path(name),
            **table_options,
        )

    def register(self, name: str, keys: Sequence[str] | None = None) -> TableName:
        """Register a copy of a table in a new catalog database.

        The copy initially points to the original table's files; a sync repoints it to new ones.
        """
        table_name = self.new_catalog_name(name)
        keys = PRIMARY_KEYS.get(name, ()) if keys is None else keys
        CatalogTable(self.spark, table_name.qualified(self.spark)).create(
            self.schema(name), self.path(name), keys
        )
        return table_name

    def register_rows(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> TableName:
        """Write ``df`` to a catalog table in a new database, with the declared defaults."""
        table_name = self.new_catalog_name(name)
        schema = with_defaults(df.schema, COLUMN_DEFAULTS.get(name, {}))
        table = CatalogTable(self.spark, table_name.qualified(self.spark))
        table.create(schema, self.work.new_path(name), keys, partition_by=partition_by)
        if partition_by:
            df = cluster_for_writing(df, partition_by, keys)
        # The catalog lists partition columns last, and insertInto resolves columns by position.
        df.select(*df.drop(*partition_by).columns, *partition_by).write.insertInto(
            table.name
        )
        return table_name

    def new_catalog_name(self, name: str) -> TableName:
        """Create a database in the workspace and return a table name within it."""
        table_name = TableName(f"run_{uuid4().hex}", "people", name)
        self.spark.sql(
            f"CREATE DATABASE {table_name.namespace(self.spark)} "
            f"LOCATION {to_sql_literal(self.work.new_path(table_name.database))}"
        )
        return table_name
