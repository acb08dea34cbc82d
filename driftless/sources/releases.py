"""Versioned manifests that tell readers which Parquet folders are current.

Parquet has no row-level writes, and a catalog updates one location at a time. To commit several
folders atomically (multiple partitions, an append, a table and its history), writers populate new
folders and then add a small numbered manifest, called a release, that lists them. Readers use the
latest release, so they never see a partial change. Data folders are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.sql import SparkSession

from driftless.filesystem import last_glob_name, read_text, write_text_atomic


@dataclass(frozen=True)
class TableVersion:
    """One table's entry in a release. ``revision`` is incremented on each data write."""

    schema: str
    keys: list[str]
    partition_by: str | None
    checks: list[str]
    folders: dict[str, list[str]] = field(default_factory=dict)
    revision: int = 0
    notes: dict[str, object] = field(default_factory=dict)


class Releases:
    """The commit log for the tables under ``root``. Supports one writer process at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = Lock()
        self._known: tuple[int, dict[str, TableVersion]] = (0, {})

    def current(self) -> dict[str, TableVersion]:
        """Return each table's version in the latest release."""
        return self._newest()[1]

    def publish(self, new_versions: Mapping[str, TableVersion]) -> None:
        """Atomically commit the given table versions as a new release."""
        with self._lock:
            release_id, tables = self._newest()
            tables = {**tables, **new_versions}
            manifest = json.dumps(
                {name: asdict(version) for name, version in tables.items()}
            )
            write_text_atomic(
                self.spark, f"{self.root}/_releases/{release_id + 1:012}.json", manifest
            )
            self._known = (release_id + 1, tables)

    @contextmanager
    def transaction(self) -> Iterator[DraftRelease]:
        """Stage the block's changes and commit them atomically if it succeeds."""
        base = self.current()
        draft = DraftRelease(self.spark, self.root, base)
        yield draft
        if draft.changed:
            latest = self.current()
            if conflicts := [
                name for name in draft.changed if latest.get(name) != base.get(name)
            ]:
                raise FileExistsError(
                    f"Another writer has published {conflicts} in the meantime"
                )
            self.publish(draft.changed)

    def _newest(self) -> tuple[int, dict[str, TableVersion]]:
        file_name = last_glob_name(self.spark, f"{self.root}/_releases/*.json")
        release_id = int(file_name.removesuffix(".json")) if file_name else 0
        cached = self._known
        if release_id > cached[0]:
            entries = json.loads(
                read_text(self.spark, f"{self.root}/_releases/{file_name}")
            )
            cached = release_id, {
                table: TableVersion(**entry) for table, entry in entries.items()
            }
            self._known = cached
        return cached


@dataclass(frozen=True)
class DraftRelease:
    """An uncommitted release, visible only to the transaction that is building it."""

    spark: SparkSession
    root: str
    start: Mapping[str, TableVersion]
    changed: dict[str, TableVersion] = field(default_factory=dict)

    def current(self) -> dict[str, TableVersion]:
        """Return each table's version, including this transaction's staged changes."""
        return {**self.start, **self.changed}

    def publish(self, new_versions: Mapping[str, TableVersion]) -> None:
        """Stage new versions. Failed writes never reach this point, so they need no rollback."""
        self.changed.update(new_versions)

    def rollback(self) -> None:
        """Discard all staged changes."""
        self.changed.clear()
