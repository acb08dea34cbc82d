"""Sync a partitioned table and report which partitions were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.outcome import Outcome
from driftless.plans.calls import Sync
from driftless.sources.folders import FolderTable, partition_label


def sync_changed_partitions(
    source: DataFrame, table: FolderTable, mode: str = "keyed", **options
) -> tuple[Outcome, DataFrame]:
    """Sync, and list each ``partition`` with its ``outcome``, ``rows_before`` and ``rows_after``.

    A partition is ``created``, ``dropped``, ``rewritten`` or, if its data files are unchanged,
    ``untouched``.
    """
    old_version, old_df = table.version, table.read()
    if old_version.partition_by is None:
        raise ValueError(f"{table.name} is not partitioned")
    outcome = Sync(source, table, mode, **options).run()
    new_folders = table.version.folders
    labels = old_version.folders.keys() | new_folders.keys()
    changed = [
        label
        for label in labels
        if new_folders.get(label) != old_version.folders.get(label)
    ]

    partition = F.expr(old_version.partition_by).alias("partition")
    combined_df = old_df.select(partition, F.lit(False).alias("is_new"))
    combined_df = combined_df.union(table.read(changed).select(partition, F.lit(True)))
    is_changed = partition_label("partition").isin(changed)
    old_count = F.count_if(~F.col("is_new"))
    counts = combined_df.groupBy("partition").agg(
        old_count.alias("rows_before"),
        F.when(is_changed, F.count_if("is_new"))
        .otherwise(old_count)
        .alias("rows_after"),
    )
    status = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "dropped")
        .when(is_changed, "rewritten")
        .otherwise("untouched")
    )
    return outcome, counts.select(
        "partition", status.alias("outcome"), "rows_before", "rows_after"
    )
