"""The interface that a sync destination must implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from driftless.operators.changeset import Changeset


class Destination(Protocol):
    """A table that applies a changeset atomically. Concurrent writers are not supported.

    ``name`` is used in messages; ``address`` uniquely identifies the table across stores.
    """

    spark: SparkSession
    name: str
    address: str

    @property
    def keys(self) -> list[str]:
        """The declared primary key; empty if there is none."""

    def read(self) -> DataFrame:
        """Return the current rows, with any column defaults in the field metadata."""

    def apply(self, changeset: Changeset) -> None:
        """Commit all the changes atomically, or raise and leave the table unchanged."""
