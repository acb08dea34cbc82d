"""Compact, replay and audit change data capture (CDC) feeds.

Each message has a key, an ``op``, a commit sequence number and the row after the change. Messages
may be late, duplicated or out of order, so ordering relies only on ``change_seq``. Each key is
reduced by aggregation, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import quote_all
from driftless.operators.diff import KeyedComparison
from driftless.outcome import DELETE, INSERT, UPDATE

SEQUENCE_COL = "change_seq"


def compact_feed(
    feed: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's ``net_op`` and latest values, omitting keys inserted and then deleted."""
    per_key_df = feed.groupBy(quote_all(keys)).agg(
        F.min_by(F.col("op") == INSERT, SEQUENCE_COL).alias("is_new"),
        F.max_by(F.col("op") == DELETE, SEQUENCE_COL).alias("is_gone"),
        F.count_distinct(SEQUENCE_COL).alias("changes"),
        F.max(SEQUENCE_COL).alias("last_seq"),
        F.max_by(F.struct(*quote_all(value_cols)), SEQUENCE_COL).alias("last"),
    )
    net_op = (
        F.when(F.col("is_gone"), DELETE).when(F.col("is_new"), INSERT).otherwise(UPDATE)
    )
    net_changes_df = per_key_df.filter("NOT (is_new AND is_gone)")
    return net_changes_df.select(
        *quote_all(keys), net_op.alias("net_op"), "changes", "last_seq", "last.*"
    )


def latest_messages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message for each key, the only one that affects the result of a replay."""
    latest_message = F.max_by(
        F.struct(*quote_all(feed.columns)), F.struct(SEQUENCE_COL)
    )
    return (
        feed.groupBy(quote_all(keys))
        .agg(latest_message.alias("newest"))
        .select("newest.*")
    )


def replay_feed(state: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge messages into ``state``, which must include ``last_seq`` and ``is_deleted`` columns.

    Deleted keys are kept as tombstones so that an older message cannot restore them. The merge is
    idempotent and independent of message order.
    """
    messages_df = feed.withColumns(
        {"last_seq": F.col(SEQUENCE_COL), "is_deleted": F.col("op") == DELETE}
    )
    combined_df = state.unionByName(messages_df.select(quote_all(state.columns)))
    # Nulls sort first inside a struct, so any message supersedes a row with a null last_seq.
    latest_row = F.max_by(F.struct(*quote_all(state.columns)), F.struct("last_seq"))
    return (
        combined_df.groupBy(quote_all(keys))
        .agg(latest_row.alias("newest"))
        .select("newest.*")
    )


def audit_feed_gaps(
    feed: DataFrame, source: DataFrame, destination: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys that are ``missing``, ``extra`` or ``stale`` after a replay on ``destination``."""
    initial_state_cols = {
        "last_seq": F.lit(None).cast("bigint"),
        "is_deleted": F.lit(False),
    }
    replayed_df = replay_feed(destination.withColumns(initial_state_cols), feed, keys)
    comparison = KeyedComparison(source, replayed_df, keys)
    in_source = comparison.new.isNotNull()
    in_replay = comparison.old["is_deleted"].eqNullSafe(False)
    problem = (
        F.when(in_source & ~in_replay, "missing")
        .when(in_replay & ~in_source, "extra")
        .when(F.col("op") == UPDATE, "stale")
    )
    pairs_df = comparison.pairs()
    audit_df = pairs_df.select(
        *comparison.key_columns(), problem.alias("problem"), "old.last_seq"
    )
    return audit_df.filter("problem IS NOT NULL")
