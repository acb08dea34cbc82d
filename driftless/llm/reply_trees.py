"""Select conversations from reply trees.

A message table has the columns ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
``score``; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftless.frames import union_all
from driftless.functions.names import column
from driftless.operators.lookup import join_on_values
from driftless.operators.ordering import number_stored_rows
from driftless.workspace import Workspace

PATH_COLUMNS = ("tree_id", "rank", "leaf_id", "score", "n_turns")


def chain_turns(
    turns: DataFrame,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Convert a flat conversation log to a message table where each row replies to the previous.

    Rows are ordered by turn number (gaps allowed, nulls last), with ties broken by role and then
    text (nulls first). Duplicate rows are kept, and rows with a null conversation id form one
    conversation. Numbering uses range partitioning, so a long conversation can span several tasks.
    """
    turns_df = turns.select(
        column(conversation_col).alias("tree_id"),
        column(turn_col).alias("turn"),
        column(role_col).alias("role"),
        column(text_col).alias("text"),
    )
    sort_cols = [F.col("tree_id"), F.asc_nulls_last("turn")]
    sorted_df = turns_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols, "role", "text"
    )
    stored_df = Workspace(turns.sparkSession).store(sorted_df.drop("turn"), "turns")
    # The parent id of a conversation's first row is outside its tree, so that row becomes a root.
    return number_stored_rows(stored_df, "message_id").withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the highest-scoring root-to-leaf paths of each tree.

    Each row has its path's ``tree_id, rank, leaf_id, score, n_turns``, its ``depth`` (1 at the
    root), and its ``role`` and ``text``. A path's score is the mean of its message scores; ties
    are broken by longer path, then by smaller leaf id.

    Ancestors are resolved by pointer jumping, so the number of self-joins is logarithmic in the
    tree depth. The self-joins exclude the text, and only the selected paths are expanded. No task
    has to collect a whole tree or path.

    A message whose parent is null or missing from its tree is a root. Messages in or below a cycle
    have no root and are dropped. Duplicate ids resolve to the row with the highest
    (score, parent, role, text). Null and NaN scores count as 0, and null tree ids form one tree.
    """
    workspace = Workspace(messages.sparkSession)
    score = F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0))
    messages = messages.select(
        "tree_id",
        F.col("message_id").alias("node"),
        score.alias("total"),
        F.col("parent_id").alias("ancestor"),
        "role",
        "text",
    )
    nodes = _deduplicate_messages(messages.drop("role", "text")).select(
        "message.*", "version.*"
    )
    ancestor_tables, rooted_nodes = _build_ancestor_tables(_links(nodes), workspace)

    leaves = rooted_nodes
    if ancestor_tables:
        parents = (
            ancestor_tables[0]
            .select("tree_id", F.col("ancestor").alias("node"))
            .distinct()
        )
        leaves = join_on_values(rooted_nodes, parents, ["tree_id", "node"], "left_anti")
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("score"), F.desc("length"), "node"
    )
    paths = (
        leaves.withColumn("score", F.col("total") / F.col("length"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= branches)
        .withColumns({"leaf_id": F.col("node"), "n_turns": F.col("length")})
        .select(*PATH_COLUMNS, "node", "length")
    )
    for ancestor_table in reversed(ancestor_tables):
        paths = _with_ancestors(paths, ancestor_table)

    paths = workspace.store(
        paths.select(*PATH_COLUMNS, F.col("length").alias("depth"), _message_key()),
        "paths",
    )
    path_messages = paths.join(_deduplicate_messages(messages), "message")
    return path_messages.select(*PATH_COLUMNS, "depth", "version.role", "version.text")


def _message_key() -> Column:
    """One key to group and join by, so that one shuffle serves both; in it, null equals null."""
    return F.struct("tree_id", "node").alias("message")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    version = F.max(F.struct(*messages.drop("tree_id", "node").columns)).alias(
        "version"
    )
    return messages.groupBy(_message_key()).agg(version)


def _links(nodes: DataFrame) -> DataFrame:
    """Return each message with ``ancestor`` set to its parent, or to null for a root."""
    known_ids = nodes.select(
        "tree_id", F.col("node").alias("ancestor"), F.lit(True).alias("known")
    )
    joined_df = join_on_values(nodes, known_ids, ["tree_id", "ancestor"], "left")
    ancestor = F.when(F.col("known"), F.col("ancestor")).alias("ancestor")
    return joined_df.select(
        "tree_id", "node", ancestor, "total", F.lit(1).cast("bigint").alias("length")
    )


def _build_ancestor_tables(
    links: DataFrame, workspace: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4... and each rooted message's depth and total.

    Each row covers ``length`` messages from ``node`` towards the root, whose scores sum to
    ``total``; ``ancestor`` is the next message above them.
    """
    tables = []
    resolved_dfs = []
    level_df = links
    prev_unresolved_count = None
    while True:
        level_df, metrics = workspace.store_measured(
            level_df, "ancestors", climbing=F.count("ancestor")
        )
        resolved_dfs.append(level_df.filter(F.col("ancestor").isNull()))
        # Each iteration resolves at least one message to its root, unless only cycles remain.
        if metrics["climbing"] in (0, prev_unresolved_count):
            return tables, union_all(resolved_dfs)
        prev_unresolved_count = metrics["climbing"]
        tables.append(level_df.filter(F.col("ancestor").isNotNull()))
        ancestors_df = union_all([tables[-1], *resolved_dfs]).select(
            "tree_id",
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "total", "length").alias("above"),
        )
        level_df = join_on_values(
            tables[-1], ancestors_df, ["tree_id", "ancestor"]
        ).select(
            "tree_id",
            "node",
            "above.ancestor",
            (F.col("total") + F.col("above.total")).alias("total"),
            (F.col("length") + F.col("above.length")).alias("length"),
        )


def _with_ancestors(paths: DataFrame, ancestor_table: DataFrame) -> DataFrame:
    """Extend each path with the ancestors that ``ancestor_table`` lists for its current nodes."""
    ancestors_df = ancestor_table.select(
        "tree_id", "node", "ancestor", F.col("length").alias("steps")
    )
    ancestor = F.struct(
        F.col("ancestor").alias("node"),
        (F.col("length") - F.col("steps")).alias("length"),
    )
    node_and_ancestor = F.array(
        F.struct("node", "length"), F.when(F.col("steps").isNotNull(), ancestor)
    )
    joined_df = join_on_values(paths, ancestors_df, ["tree_id", "node"], "left")
    return joined_df.select(*PATH_COLUMNS, F.inline(F.array_compact(node_and_ancestor)))
