"""Stage intermediate data on shared storage so that it survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple
from uuid import NAMESPACE_OID, uuid4, uuid5

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftless.filesystem import qualify_path, resolve_hadoop_path
from driftless.functions.sizes import row_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FOLDER_PREFIX = "run-"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftless-"))
    return sc.getCheckpointDir()


class CountedRows(NamedTuple):
    """A DataFrame with its row count and, optionally, the sum of its ``row_bytes``."""

    rows: DataFrame
    size: int
    total_bytes: int | None = None


class Workspace:
    """A uniquely named staging directory for one run.

    The name is private to the run, so concurrent runs never collide and files left by an aborted
    run are never read again. Workspaces are the only directories that the library deletes.

    Processes that pass the same ``run_id`` are attempts of the same run and share a directory.
    Its name is a hash of the ID, so an ID can never resolve to anything but a workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str | None = None,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        parent_dir = qualify_path(spark, parent_dir or get_checkpoint_dir(spark))
        workspace_id = uuid4() if run_id is None else uuid5(NAMESPACE_OID, run_id)
        self._root = f"{parent_dir}/{FOLDER_PREFIX}{workspace_id.hex}"
        self._serial = count(1)

    def new_path(self, label: str) -> str:
        """Return a new, unique path inside the workspace."""
        return f"{self._root}/{label}-{next(self._serial)}"

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` and read it back to materialize its values and truncate its lineage."""
        path = self.new_path(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_measured(
        self, df: DataFrame, label: str, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also compute the named aggregates during the write."""
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return (
            self.store(df.observe(observation, *metric_exprs), label),
            observation.get,
        )

    def store_counted(self, df: DataFrame, label: str) -> CountedRows:
        """Like ``store``, but also compute the row count and estimated bytes during the write."""
        total_bytes = F.zeroifnull(F.sum(F.lit(row_bytes(df.schema))))
        stored_df, metrics = self.store_measured(
            df, label, size=F.count("*"), total_bytes=total_bytes
        )
        return CountedRows(stored_df, **metrics)

    def is_empty(self) -> bool:
        """Return whether the workspace has no stored data."""
        file_system, root = resolve_hadoop_path(self.spark, self._root)
        return not file_system.exists(root)

    def clear(self) -> None:
        """Delete all data in the workspace. DataFrames that read from it become unusable."""
        file_system, root = resolve_hadoop_path(self.spark, self._root)
        file_system.delete(root, True)

    @contextmanager
    def cleared_on_failure(self) -> Iterator[Workspace]:
        """Clear the workspace if the block raises an exception."""
        try:
            yield self
        except Exception:
            self.clear()
            raise
