"""Parquet-backed destination tables that rewrite only the partitions affected by a change."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from driftless.filesystem import qualify_path, matching_names
from driftless.frames import depends_only_on, parse_schema
from driftless.functions.names import make_unique_name, quote_all
from driftless.operators.changeset import Changeset
from driftless.operators.columns import BACKFILL_METADATA_KEY, DEFAULT_METADATA_KEY
from driftless.sources.layout import cluster_for_writing
from driftless.sources.releases import DraftRelease, Releases, TableVersion
from driftless.workspace import FOLDER_PREFIX, Workspace

# Partition labels for an unpartitioned table's single partition and for null partition values.
UNPARTITIONED_LABEL = "all"
NULL_PARTITION_LABEL = "none"


class FolderTable:
    """A table stored as immutable Parquet folders and committed through ``releases``."""

    def __init__(self, releases: Releases | DraftRelease, name: str) -> None:
        self.spark = releases.spark
        self.releases = releases
        self.name = name
        self.address = f"{releases.root}/{name}"

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        checks: Sequence[str] = (),
        initial_data: str | None = None,
    ) -> FolderTable:
        """Create the table.

        ``partition_by`` is a SQL expression such as ``year(hired_on)``. ``checks`` are SQL check
        constraints enforced on inserted and updated rows. The Parquet data at ``initial_data``
        becomes the first version. It is copied only if it needs partitioning: writes never
        modify existing files, so referencing them in place is safe.
        """
        if self.exists():
            raise FileExistsError(
                f"Table {self.name} already exists in {self.releases.root}"
            )
        reuse_files = initial_data is not None and partition_by is None
        folders = (
            {UNPARTITIONED_LABEL: [qualify_path(self.spark, initial_data)]}
            if reuse_files
            else {}
        )
        version = TableVersion(
            schema.json(), list(keys), partition_by, list(checks), folders
        )
        if initial_data is not None and not reuse_files:
            version = self._with_rows(
                version, self.spark.read.schema(schema).parquet(initial_data)
            )
        self.releases.publish({self.name: version})
        return self

    def exists(self) -> bool:
        return self.name in self.releases.current()

    @property
    def version(self) -> TableVersion:
        """The table's current definition, data folders and metadata."""
        tables = self.releases.current()
        if self.name not in tables:
            raise FileNotFoundError(
                f"There is no table {self.name} in {self.releases.root}"
            )
        return tables[self.name]

    @property
    def keys(self) -> list[str]:
        return self.version.keys

    def within(self, txn: Releases | DraftRelease) -> FolderTable:
        """Return this table bound to the caller's open transaction."""
        return FolderTable(txn, self.name)

    @contextmanager
    def transaction(self) -> Iterator[FolderTable]:
        """Yield this table bound to a new transaction, which its companion tables share."""
        if isinstance(self.releases, DraftRelease):
            raise TypeError(
                f"{self.name} is in a unit of work already, and those do not nest"
            )
        with self.releases.transaction() as txn:
            yield self.within(txn)

    def companion(self, suffix: str) -> FolderTable:
        """Return the companion table ``<name>_<suffix>``, such as a history or log table."""
        return FolderTable(self.releases, f"{self.name}_{suffix}")

    def ensure(self, schema: StructType, **create_options) -> FolderTable:
        """Create an empty table if it does not exist."""
        return self if self.exists() else self.create(schema, **create_options)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or selected partitions. Later writes do not affect the result."""
        version = self.version
        labels = version.folders if partitions is None else partitions
        paths = [path for label in labels for path in version.folders.get(label, ())]
        return self.spark.read.schema(parse_schema(version.schema)).parquet(*paths)

    def apply(self, changeset: Changeset) -> None:
        """Rewrite partitions that contain updated or deleted rows, and append to the others."""
        output_df = self._checked(changeset.written())
        rewrite_partitions = []
        if not changeset.counts.only_inserts:
            rewrite_partitions = self._partitions_losing(changeset)
            output_df = changeset.untouched(self.read(rewrite_partitions)).unionByName(
                output_df
            )
        self._write(output_df, replacing=rewrite_partitions)

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self._write(self._checked(rows))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read``."""
        self._write(self._checked(rows), replacing=self.version.folders)

    def rewrite(
        self, changes_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions that ``changes_df`` maps to and overwrite them."""
        partitions = self.partitions_of(changes_df)
        self._write(
            self._checked(transform(self.read(partitions))), replacing=partitions
        )

    def add_column(self, name: str, data_type: DataType, default: str) -> None:
        """Add a column that defaults to the SQL literal ``default``, without rewriting files."""
        version = self.version
        metadata = {DEFAULT_METADATA_KEY: default, BACKFILL_METADATA_KEY: default}
        schema = parse_schema(version.schema).add(name, data_type, metadata=metadata)
        self.releases.publish(
            {self.name: dataclasses.replace(version, schema=schema.json())}
        )

    def note(self, **notes: object) -> None:
        """Store small metadata values, such as progress markers, in ``version.notes``."""
        version = self.version
        new_version = dataclasses.replace(version, notes={**version.notes, **notes})
        self.releases.publish({self.name: new_version})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition labels of ``rows``."""
        partition_by = self.version.partition_by
        if partition_by is None:
            return [UNPARTITIONED_LABEL]
        labels_df = rows.select(partition_label(partition_by)).distinct()
        return [label for (label,) in labels_df.collect()]

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not reference, for a retention job.

        They are safe to delete once all earlier readers have finished and no writer is running.
        """
        paths = [path for paths in self.version.folders.values() for path in paths]
        referenced_names = {segment for path in paths for segment in path.split("/")}
        names = matching_names(self.spark, f"{self.address}/{FOLDER_PREFIX}*")
        return [
            f"{self.address}/{name}" for name in names if name not in referenced_names
        ]

    def is_partitioned_by(self, columns: Collection[str]) -> bool:
        """Return whether ``columns`` are sufficient to determine a row's partition."""
        version = self.version
        return version.partition_by is None or depends_only_on(
            version.partition_by, self.read(()).select(quote_all(columns))
        )

    def _partitions_losing(self, changeset: Changeset) -> list[str]:
        """Return the partitions that contain the rows to be updated or deleted.

        Partitions are computed from the rows' old values. If those are unknown, or the time zone
        has changed (the partition expression may depend on it), the keys are looked up in the
        data files instead.
        """
        version = self.version
        if version.partition_by is None:
            return [UNPARTITIONED_LABEL]
        same_time_zone = version.notes.get("time_zones") == [self._time_zone]
        if same_time_zone and self.is_partitioned_by(
            {*changeset.keys, *changeset.recalled}
        ):
            return self.partitions_of(changeset.displaced())
        keys_df = changeset.displaced_keys()
        current_df = self.read()
        label_col = make_unique_name("part", keys_df.columns)
        path_suffix = F.substring_index(
            current_df.metadataColumn("_metadata")["file_path"], "=", -1
        )
        labeled_df = current_df.withColumn(
            label_col, F.substring_index(path_suffix, "/", 1)
        )
        labels_df = (
            labeled_df.join(keys_df, keys_df.columns, "left_semi")
            .select(label_col)
            .distinct()
        )
        return [label for (label,) in labels_df.collect()]

    def _checked(self, rows: DataFrame) -> DataFrame:
        for check in self.version.checks:
            check_error = F.raise_error(
                F.lit(f"{self.name} rejects a row that fails {check}")
            )
            rows = rows.filter(F.when(~F.expr(check), check_error).otherwise(True))
        return rows

    def _write(self, rows: DataFrame, replacing: Collection[str] = ()) -> None:
        self.releases.publish(
            {self.name: self._with_rows(self.version, rows, replacing)}
        )

    def _with_rows(
        self, version: TableVersion, rows: DataFrame, replacing: Collection[str] = ()
    ) -> TableVersion:
        """Write ``rows`` to new folders and return a table version that references them."""
        rows = rows.select(quote_all(parse_schema(version.schema).names))
        with Workspace(self.spark, self.address).cleared_on_failure() as workspace:
            new_folders = _write_partitions(rows, workspace.new_path("rows"), version)
        replaced_labels = set(replacing)
        folders = {
            k: paths for k, paths in version.folders.items() if k not in replaced_labels
        }
        time_zones = {
            self._time_zone,
            *(version.notes.get("time_zones", ["?"]) if folders else ()),
        }
        for label, path in new_folders.items():
            folders[label] = [*folders.get(label, ()), path]
        notes = {**version.notes, "time_zones": sorted(time_zones)}
        return dataclasses.replace(
            version, folders=folders, revision=version.revision + 1, notes=notes
        )

    @property
    def _time_zone(self) -> str:
        return self.spark.conf.get("spark.sql.session.timeZone")


def partition_label(partition_by: str) -> Column:
    """Encode a partition value as a safe folder name. Colliding values just share a folder."""
    encoded = F.translate(
        F.url_encode(F.expr(partition_by).cast("string")), "%*+", "___"
    )
    return F.coalesce(F.nullif(encoded, F.lit("")), F.lit(NULL_PARTITION_LABEL))


def _write_partitions(
    rows: DataFrame, path: str, version: TableVersion
) -> dict[str, str]:
    """Write ``rows`` under ``path`` and return the folder of each partition written."""
    if version.partition_by is None:
        rows.write.parquet(path)
        return {UNPARTITIONED_LABEL: path}
    label_col = make_unique_name("part", rows.columns)
    labeled_df = rows.withColumn(label_col, partition_label(version.partition_by))
    cluster_for_writing(labeled_df, [label_col], version.keys).write.partitionBy(
        label_col
    ).parquet(path)
    names = matching_names(rows.sparkSession, f"{path}/{label_col}=*")
    return {name.partition("=")[2]: f"{path}/{name}" for name in names}
