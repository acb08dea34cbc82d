"""Format conversations as training text with a loss mask, in a form that parses back losslessly.

Each turn consists of ``<turn ROLE>``, a newline, its text, ``</turn>`` and a newline. In roles and
texts, ``&``, ``<`` and ``>`` are escaped as XML entities, so content cannot inject a delimiter.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from xml.sax.saxutils import unescape

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftless.llm.reply_trees import PATH_COLUMNS, best_branches

OPENING, CLOSING = "<turn %s>\n", "</turn>\n"
TURN_PATTERN = re.compile(OPENING % "([^<>]*)" + "([^<>]*)" + CLOSING)

# The ampersand must come first to avoid double-escaping the other entities.
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def format_reply_trees(
    messages: DataFrame,
    num_branches: int = 1,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_row: int = 4096,
) -> DataFrame:
    """Format each path chosen by ``best_branches`` as one conversation.

    The result has ``tree_id, rank, leaf_id, score, n_turns, part, n_parts``, the ``text``, and
    ``loss_spans``, the code point ranges (end exclusive) of the content from ``trained_roles``.
    A conversation with more than ``turns_per_row`` turns continues in parts 1, 2..., whose texts
    should be concatenated in order.

    A null role or text is treated as empty; an empty text keeps its turn but has no span. Nothing
    is truncated, and empty input produces no rows.
    """
    content = _escape_column("text")
    group_cols = [*PATH_COLUMNS, "part"]
    turns = best_branches(messages, num_branches).select(
        *PATH_COLUMNS,
        "depth",
        F.floor((F.col("depth") - 1) / turns_per_row).alias("part"),
        F.concat(
            F.format_string(OPENING, _escape_column("role")), content, F.lit(CLOSING)
        ).alias("turn"),
        F.when(F.col("role").isin(list(trained_roles)), F.length(content)).alias(
            "trained_chars"
        ),
    )
    # Partitioning by the floating-point score too would make the groupBy below shuffle again.
    part_window = Window.partitionBy("tree_id", "rank", "n_turns", "part")
    running_window = part_window.orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = turns.withColumn(
        "end", F.sum(F.length("turn")).over(running_window) - len(CLOSING)
    )
    span = F.struct((F.col("end") - F.col("trained_chars")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "turn")))
    parts = with_offsets.groupBy(group_cols).agg(
        F.array_join(sorted_turns["turn"], "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("trained_chars") > 0, span))).alias(
            "loss_spans"
        ),
    )
    n_parts = F.ceil(F.col("n_turns") / turns_per_row).alias("n_parts")
    return parts.select(*group_cols, n_parts, "text", "loss_spans")


def parse_formatted_text(
    text: str, loss_spans: Iterable[Mapping]
) -> tuple[list[tuple[str, str]], str]:
    """Return a formatted row's (role, text) turns and the text in its loss spans, both unescaped."""
    turns = [
        (unescape(role), unescape(content))
        for role, content in TURN_PATTERN.findall(text)
    ]
    return turns, "".join(
        unescape(text[span["start"] : span["end"]]) for span in loss_spans
    )


def _escape_column(name: str) -> Column:
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    for character, entity in ESCAPE_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
