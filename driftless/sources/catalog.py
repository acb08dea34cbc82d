"""Catalog table destinations, published by writing a new folder and updating the location."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from typing import Self
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from driftless.filesystem import qualify_path
from driftless.functions.names import column, quote, quote_all
from driftless.operators.changeset import Changeset
from driftless.operators.columns import DEFAULT_METADATA_KEY
from driftless.outcome import ACTION_ERRORS, Status, SyncError
from driftless.session import run_concurrently
from driftless.sources.layout import cluster_for_writing
from driftless.workspace import Workspace

# File-based tables have no constraints, so the primary key is declared in this table property.
KEY_PROPERTY = "driftless.primary_key"

PARTITIONS_PER_STATEMENT = 500


def to_sql_literal(value: str) -> str:
    """Escape and quote a string literal for DDL, which does not support bind parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """An unpartitioned file-based table in the catalog.

    Each publish writes a full new version under ``versions_root`` (by default the database
    location), then switches readers to it with a single catalog statement. The table's format,
    bucketing and ``VARCHAR`` limits are preserved. Old versions are kept for in-flight readers.
    """

    def __init__(
        self, spark: SparkSession, name: str, versions_root: str | None = None
    ) -> None:
        self.spark = spark
        self.name = self.address = name
        self._versions_root = versions_root

    def create(
        self,
        schema: StructType,
        location: str,
        keys: Sequence[str] = (),
        buckets: int = 0,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Register a Parquet table at ``location``, optionally bucketed by its key."""
        key_list = ", ".join(quote_all(keys))
        layout = (
            f"PARTITIONED BY ({', '.join(quote_all(partition_by))})"
            if partition_by
            else ""
        )
        if buckets:
            layout += f" CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {self.name} ({', '.join(map(_column_definition, schema))}) "
            f"USING parquet {layout} LOCATION {to_sql_literal(qualify_path(self.spark, location))} "
            f"TBLPROPERTIES ('{KEY_PROPERTY}' = {to_sql_literal(','.join(keys))})"
        )
        return self

    @property
    def keys(self) -> list[str]:
        """The primary key columns, parsed from the comma-separated ``KEY_PROPERTY`` property."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return [
            key.strip()
            for key in properties.get(KEY_PROPERTY, "").split(",")
            if key.strip()
        ]

    def read(self) -> DataFrame:
        """Read the current version, even if another session published it."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def apply(self, changeset: Changeset) -> None:
        """Publish a new version with the changes applied."""
        self.replace(changeset.apply_to(self.read()))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``; on failure the existing data is left in place."""
        details = _strip_partitioning(self._describe(self.name))
        with self._written_aside(rows, details) as (_, location):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(location)}"
            )

    def guard_layout(self) -> None:
        """Fail fast, before running a comparison, if this class cannot publish the table."""
        _strip_partitioning(self._describe(self.name))

    def _describe(self, target: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {target} AS JSON").first()[0]
        )

    @contextmanager
    def _written_aside(
        self, rows: DataFrame, details: dict
    ) -> Iterator[tuple[str, str]]:
        """Write ``rows`` to a staging table defined like this one; yield its name and location."""
        if "num_buckets" in details:
            rows = rows.repartition(
                details["num_buckets"], *quote_all(details["bucket_columns"])
            )
        database = quote(details["schema_name"])
        root = (
            self._versions_root or self.spark.catalog.getDatabase(database).locationUri
        )
        target = f"{database}.{quote(details['table_name'])}"
        staging = f"{database}.t_{uuid4().hex}"
        workspace = Workspace(self.spark, root)
        location = workspace.new_path(details["table_name"])
        self.spark.sql(
            f"CREATE TABLE {staging} LIKE {target} LOCATION {to_sql_literal(location)}"
        )
        try:
            with workspace.cleared_on_failure():
                rows.select(
                    quote_all(c["name"] for c in details["columns"])
                ).write.insertInto(staging)
            yield staging, location
        finally:
            # The staging table is external, so dropping it keeps its files. Cleanup is best effort.
            with suppress(*ACTION_ERRORS):
                self.spark.sql(f"DROP TABLE {staging}")


class PartitionedCatalogTable(CatalogTable):
    """A partitioned file-based catalog table in which only changed partitions are rewritten.

    The catalog updates one partition location at a time, so unlike other destinations this one is
    not atomic: readers may see a mix of old and new partitions during the switch, and killing the
    process at that point leaves the table in that state. All data is written before the switch
    starts, and a failed switch is rolled back. An unpartitioned table is rewritten in full.
    """

    def guard_layout(self) -> None:
        """Do nothing, since all layouts are supported."""

    def apply(self, changeset: Changeset) -> None:
        """Rewrite the partitions affected by the changes and drop those left empty."""
        details = self._describe(self.name)
        current_df = self.read()
        if not (partition_cols := details.get("partition_columns")):
            super().apply(changeset)
            return
        removed_df = changeset.displaced()
        if not set(partition_cols) <= {*changeset.keys, *changeset.recalled}:
            removed_df = current_df.join(
                changeset.displaced_keys(), changeset.keys, "left_semi"
            )
        # The catalog stores empty strings in the null partition.
        values = [
            F.nullif(column(c).cast("string"), F.lit("")).alias(c)
            for c in partition_cols
        ]
        partitions_df = removed_df.select(values).union(
            changeset.written().select(values)
        )
        affected_partitions = [
            row.asDict() for row in partitions_df.distinct().collect()
        ]

        updated_df = changeset.apply_to(in_partitions(current_df, affected_partitions))
        updated_df = cluster_for_writing(updated_df, partition_cols, changeset.keys)
        with self._written_aside(updated_df, details) as (staging, location):
            specs = sorted(map(_partition_spec, affected_partitions))
            dummy_path = f"{location}/_dropped"
            old = self._locations(self.name, specs)
            new = self._locations(staging, specs)
            try:
                self._switch(old, new, dummy_path)
            except BaseException:
                self._switch(self._locations(self.name, specs), old, dummy_path)
                raise

    def _locations(self, table: str, specs: Sequence[str]) -> dict[str, str]:
        """Map each partition spec to its location, skipping partitions not in the table."""
        paths = run_concurrently(
            self.spark, lambda spec: self._location(table, spec), specs
        )
        return {spec: path for spec, path in zip(specs, paths, strict=True) if path}

    def _location(self, table: str, spec: str) -> str | None:
        try:
            return self._describe(f"{table} {spec}")["location"]
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_NOT_FOUND":
                raise
            return None

    def _switch(
        self, old: Mapping[str, str], new: Mapping[str, str], dummy_path: str
    ) -> None:
        """Add, relocate and drop partitions to move from the ``old`` locations to the ``new``.

        Partitions are pointed at ``dummy_path`` before being dropped, so their files are kept.
        """
        added = [
            f"{spec} LOCATION {to_sql_literal(new[spec])}"
            for spec in new
            if spec not in old
        ]
        self._alter_in_batches("ADD", " ", added)
        moved = [spec for spec in old if old[spec] != new.get(spec)]
        run_concurrently(
            self.spark, lambda spec: self._point(spec, new.get(spec, dummy_path)), moved
        )
        self._alter_in_batches("DROP", ", ", [spec for spec in old if spec not in new])

    def _point(self, spec: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {spec} SET LOCATION {to_sql_literal(location)}"
        )

    def _alter_in_batches(
        self, action: str, separator: str, clauses: Sequence[str]
    ) -> None:
        for start in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
            batch = separator.join(clauses[start : start + PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.name} {action} {batch}")


def in_partitions(
    rows: DataFrame, partitions: Sequence[Mapping[str, str | None]]
) -> DataFrame:
    """Filter ``rows`` to one or more partitions, whose values are given as strings.

    Each column is filtered with an ``IN`` list of typed values to allow metastore partition pruning.
    """
    partition_cols = list(partitions[0])
    for name in partition_cols:
        data_type, values = rows.schema[name].dataType, {
            spec[name] for spec in partitions
        }
        casts = [
            f"CAST({to_sql_literal(v)} AS {data_type.simpleString()})"
            for v in values - {None}
        ]
        in_list = (
            F.expr(f"{quote(name)} IN ({', '.join(sorted(casts))})")
            if casts
            else F.lit(False)
        )
        rows = rows.filter(
            in_list | column(name).isNull() if None in values else in_list
        )
    if len(partition_cols) == 1:
        return rows
    tuples = [
        ", ".join(map(_to_nullable_sql_literal, spec.values())) for spec in partitions
    ]
    string_cols = ", ".join(
        f"CAST({name} AS STRING)" for name in quote_all(partition_cols)
    )
    return rows.filter(
        f"array({string_cols}) IN ({', '.join(f'array({t})' for t in tuples)})"
    )


def _strip_partitioning(details: dict) -> dict:
    if details.get("partition_columns"):
        message = (
            "A partitioned table cannot be switched at once; allow a sync by partition"
        )
        raise SyncError(Status.WRITE_FAILED, message)
    return details


def _to_nullable_sql_literal(value: str | None) -> str:
    return "NULL" if value is None else to_sql_literal(value)


def _partition_spec(values: Mapping[str, str | None]) -> str:
    parts = [
        f"{quote(name)} = {_to_nullable_sql_literal(value)}"
        for name, value in values.items()
    ]
    return f"PARTITION ({', '.join(parts)})"


def _column_definition(field: StructField) -> str:
    default = field.metadata.get(DEFAULT_METADATA_KEY)
    definition = f"{quote(field.name)} {field.dataType.simpleString()}"
    return definition if default is None else f"{definition} DEFAULT {default}"
