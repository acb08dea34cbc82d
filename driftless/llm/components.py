"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.operators.lookup import skew_aware_join
from driftless.workspace import CountedRows, Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute (node, root) rows from edges (a, b), where root is the component's smallest node.

    Root nodes themselves are omitted. Each iteration hooks nodes to their smallest neighbour,
    flattens the resulting trees by pointer jumping, and contracts the edges to their roots. Both
    loops converge in a logarithmic number of steps. High-degree nodes do not cause skew: their
    neighbours are partially aggregated before the shuffle, and the skew-aware join does not
    shuffle the rows that reference them.
    """
    roots = None
    active_edges = workspace.store_counted(_canonicalize_edges(edges), "links")
    while roots is None or active_edges.size:
        parents = active_edges.rows.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        parents = workspace.store_counted(parents, "hooks")
        if roots is not None:
            parents = CountedRows(
                roots.rows.union(parents.rows), roots.size + parents.size
            )
        roots = _compress_paths(parents, workspace)
        contracted_edges = _map_to_roots(
            _map_to_roots(active_edges.rows, "a", roots), "b", roots
        )
        active_edges = workspace.store_counted(
            _canonicalize_edges(contracted_edges), "links"
        )
    return roots.rows


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``a`` is greater than ``b``."""
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints)


def _map_to_roots(df: DataFrame, node_col: str, roots: CountedRows) -> DataFrame:
    """Replace each node in ``node_col`` with its current root, if it has one."""
    lookup_df = roots.rows.select(
        F.col("node").alias(node_col), F.col("root").alias("target")
    )
    joined_df = skew_aware_join(df, roots._replace(rows=lookup_df), [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("target", node_col)).drop("target")


def _compress_paths(roots: CountedRows, workspace: Workspace) -> CountedRows:
    while True:
        updated_df = _map_to_roots(
            roots.rows.withColumn("before", F.col("root")), "root", roots
        )
        root_changed = (F.col("root") != F.col("before")).alias("moved")
        stored_df, metrics = workspace.store_measured(
            updated_df.select("node", "root", root_changed),
            "roots",
            moved=F.count_if("moved"),
        )
        roots = CountedRows(stored_df.drop("moved"), roots.size)
        if not metrics["moved"]:
            return roots
