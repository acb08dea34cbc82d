"""Analyse the foreign key impact of a sync: orphaned rows, insert order and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.frames import union_all
from driftless.functions.names import column
from driftless.operators.lookup import skew_aware_join
from driftless.workspace import CountedRows, Workspace


def find_orphans_after_sync(
    source: DataFrame,
    destination: DataFrame,
    key: str,
    child_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return parent keys that are referenced by child rows but missing from ``source``.

    ``child_tables`` maps each child table's name to a DataFrame with only its foreign key column.
    ``cause`` is ``deleted_by_sync`` if the parent is still in ``destination``, otherwise
    ``unknown_parent``.
    """
    references_df = union_all(
        child_df.toDF("parent").select(F.lit(name).alias("child_table"), "parent")
        for name, child_df in child_tables.items()
    )
    # Aggregate before joining, so each parent has one row per child table regardless of fan-out.
    child_counts_df = (
        references_df.filter("parent IS NOT NULL")
        .groupBy("child_table", "parent")
        .count()
    )
    orphans_df = child_counts_df.join(
        source.select(column(key).alias("parent")), "parent", "left_anti"
    )
    existing_parents_df = destination.select(
        column(key), F.lit("deleted_by_sync")
    ).toDF("parent", "cause")
    return orphans_df.join(existing_parents_df, "parent", "left").select(
        "child_table",
        F.col("parent").alias(f"missing_{key}"),
        F.col("count").alias("child_rows"),
        F.coalesce("cause", F.lit("unknown_parent")).alias("cause"),
    )


def insert_waves(
    source: DataFrame, destination: DataFrame, key: str, parent_col: str
) -> DataFrame:
    """Assign each new row a topological level (``wave``) so that parents are inserted first.

    Rows that are in a cycle of new rows, or depend on one, are ``blocked`` and have a null
    ``wave``. Self-references do not count as dependencies.
    """
    workspace = Workspace(source.sparkSession)
    inserts_df = source.join(destination, [key], "left_anti")
    inserts_df = inserts_df.select(
        column(key).alias("node"), column(parent_col).alias("parent")
    )
    edges_df = workspace.store(inserts_df, "links").withColumn(
        "target", F.nullif("parent", "node")
    )
    return follow_links(edges_df, workspace).select(
        F.col("node").alias(key),
        F.col("parent").alias(parent_col),
        F.when(F.col("ended"), F.col("distance").cast("int")).alias("wave"),
        (~F.col("ended")).alias("blocked"),
    )


def cascade_delete_impact(
    source: DataFrame, destination: DataFrame, key: str, parent_col: str
) -> DataFrame:
    """Return rows a cascade would delete, with the nearest deleted ancestor and its distance."""
    workspace = Workspace(source.sparkSession)
    source_keys_df = source.select(
        column(key).alias("node"), F.lit(True).alias("stays")
    )
    edges_df = destination.select(
        column(key).alias("node"), column(parent_col).alias("target")
    )
    is_deleted = F.isnull("stays")
    edges_df, metrics = workspace.store_measured(
        edges_df.join(source_keys_df, "node", "left"),
        "links",
        deleted=F.count_if(is_deleted),
    )
    deleted_keys = CountedRows(
        edges_df.filter(is_deleted).select("node").toDF("target"), metrics["deleted"]
    )
    paths_df = follow_links(edges_df.filter(~is_deleted), workspace).filter("ended")
    return skew_aware_join(paths_df, deleted_keys, ["target"], "left_semi").select(
        F.col("node").alias(key),
        F.col("target").alias(f"deleted_{key}"),
        F.col("distance").cast("int"),
    )


def follow_links(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Follow each ``node``'s ``target`` until it is null or is not a node in ``edges_df``.

    Returns each row with its final ``target``, the ``distance`` in edges, and ``ended``, which is
    false if the path reaches a cycle. Pointer jumping doubles the distance covered per iteration,
    so the number of iterations is logarithmic in the path length. Only nodes with incoming edges
    take part in the iterations. Each iteration is materialised to truncate the lineage.
    """
    initial_df = edges_df.withColumns(
        {"distance": F.lit(1).cast("bigint"), "ended": F.isnull("target")}
    )
    targets_df = edges_df.select(F.col("target").alias("node")).distinct()
    internal_nodes_df = initial_df.join(targets_df, "node").select(
        "node", "target", "distance", "ended"
    )
    open_count = F.count_if(~F.col("ended"))
    current_df, metrics = workspace.store_measured(
        internal_nodes_df, "walks", open=open_count, nodes=F.count("*")
    )
    known_paths = CountedRows(current_df, metrics["nodes"])
    completed_dfs = []
    prev_open_count = None
    # If an iteration completes no path, all remaining paths lead to cycles.
    while metrics["open"] not in (0, prev_open_count):
        extended_df = _extend_paths(current_df.filter("NOT ended"), known_paths)
        completed_dfs.append(current_df.filter("ended"))
        prev_open_count = metrics["open"]
        current_df, metrics = workspace.store_measured(
            extended_df, "walks", open=open_count
        )
        known_paths = CountedRows(
            union_all([*completed_dfs, current_df]), known_paths.size
        )
    return initial_df.filter("ended").unionByName(
        _extend_paths(initial_df.filter("NOT ended"), known_paths)
    )


def _extend_paths(paths_df: DataFrame, known_paths: CountedRows) -> DataFrame:
    """Extend each path with its target's known path, or mark it ``ended`` if there is none."""
    lookup_df = known_paths.rows.select(
        F.col("node").alias("target"),
        F.struct("target", "distance", "ended").alias("onward"),
    )
    is_terminal = F.isnull("onward")
    extended_df = skew_aware_join(
        paths_df, CountedRows(lookup_df, known_paths.size), ["target"], "left"
    ).withColumns(
        {
            "target": F.when(is_terminal, F.col("target")).otherwise(
                F.col("onward.target")
            ),
            "distance": F.col("distance") + F.coalesce("onward.distance", F.lit(0)),
            "ended": is_terminal | F.col("onward.ended"),
        }
    )
    return extended_df.drop("onward")
