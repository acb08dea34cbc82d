"""Merge upstream changes into a locally edited table while preserving the local edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.operators.merge import three_way_merge
from driftless.sources.folders import FolderTable


def merge_into(base: DataFrame, upstream: DataFrame, table: FolderTable) -> DataFrame:
    """Merge upstream changes into ``table`` and return the decisions from ``three_way_merge``.

    Three tables are committed atomically: the merged table, ``<table>_decisions`` with every key,
    and ``<table>_conflicts`` with the base, upstream and local state of each key that needs
    manual review.
    """
    decisions = three_way_merge(base, upstream, table.read(), table.keys)
    with table.transaction() as txn:
        decisions_table = txn.companion("decisions").ensure(decisions.schema)
        decisions_table.replace(decisions)
        decisions = decisions_table.read()
        conflicts = decisions.filter(F.col("outcome").isin("conflict", "held")).drop(
            "merged"
        )
        txn.companion("conflicts").ensure(conflicts.schema).replace(conflicts)
        txn.replace(decisions.filter("merged IS NOT NULL").select("merged.*"))
    return decisions
