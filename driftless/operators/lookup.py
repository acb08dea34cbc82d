"""Attaching one fact per key to many rows, when a single key may hold much of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.equality import all_of
from driftless.functions.names import make_unique_name, quote, quote_all
from driftless.functions.sizes import row_bytes
from driftless.workspace import CountedRows

# No lookup broadcasts more facts than this.
MAX_BROADCAST_KEYS = 10_000

# No broadcast here is larger than this.
MAX_BROADCAST_BYTES = 32 << 20

# A key with fewer rows than this cannot hold up a task.
MIN_HOT_ROWS = 5_000

# A key that would add this share to a task's rows is kept out of a shuffle by key.
HOT_TASK_SHARE = 0.1

# With this many hashed buckets per task, one that holds such a key stands out from the others.
BUCKETS_PER_TASK = 40


def skew_aware_join(
    rows: DataFrame,
    facts: CountedRows,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """``join_on_values`` with ``facts`` that have one row per key, whatever the skew of ``rows``.

    Few facts are broadcast. Of many, only those of the most frequent keys are, so that these
    keys' rows stay where they are and the rest shuffle evenly. The frequencies are counted here,
    unless the facts already have them in the column ``rows_per_key``.
    """
    if facts.size <= MAX_BROADCAST_KEYS and fits_broadcast(facts):
        return join_on_values(rows, F.broadcast(facts.rows), keys, how)
    if rows_per_key:
        hot_keys = _hot_keys(facts.rows, keys, rows_per_key)
    else:
        size = make_unique_name("size", keys)
        hot_keys = _hot_keys(
            rows.groupBy(quote_all(keys)).agg(F.count("*").alias(size)), keys, size
        )
    if hot_keys is None:
        return join_on_values(rows, facts.rows, keys, how)
    hot_facts = join_on_values(facts.rows, hot_keys, keys, "left_semi")
    hot_rows = join_on_values(rows, hot_keys, keys, "left_semi")
    other_rows = join_on_values(rows, hot_keys, keys, "left_anti")
    hot_facts = broadcast_if_small(CountedRows(hot_facts, MAX_BROADCAST_KEYS))
    joined = join_on_values(hot_rows, hot_facts, keys, how)
    return joined.union(join_on_values(other_rows, facts.rows, keys, how))


def broadcast_or_skew_join(
    rows: DataFrame,
    facts: CountedRows,
    keys: Sequence[str],
    how: str,
    rows_per_key: str,
) -> DataFrame:
    """Like ``lookup``, for rows so costly to shuffle that all facts are broadcast if they fit."""
    if fits_broadcast(facts):
        return join_on_values(rows, F.broadcast(facts.rows), keys, how)
    return skew_aware_join(rows, facts, keys, how, rows_per_key)


def split_by_keys(
    tables: Sequence[DataFrame],
    chosen: CountedRows,
    keys: Sequence[str],
    rows_per_key: str,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """The tables without the rows of the ``chosen`` keys, and those rows, whatever their skew."""

    def parts(how: str) -> list[DataFrame]:
        return [
            broadcast_or_skew_join(rows, chosen, keys, how, rows_per_key)
            for rows in tables
        ]

    return parts("left_anti"), parts("left_semi")


def split_off_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """The rows that shuffle evenly by key, and those of the hot keys, if there are any.

    Only the hot keys are broadcast, of which there can be just a few per task. To find them, rows
    are counted per hashed bucket first, and per key only in the buckets that are full enough.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*quote_all(keys)), tasks * BUCKETS_PER_TASK)
    per_bucket = dict(rows.groupBy(bucket).count().collect())
    hot_size = max(MIN_HOT_ROWS, HOT_TASK_SHARE * sum(per_bucket.values()) / tasks)
    full = [number for number, count in per_bucket.items() if count >= hot_size]
    size = make_unique_name("size", keys)
    sizes = (
        rows.filter(bucket.isin(full))
        .groupBy(quote_all(keys))
        .agg(F.count("*").alias(size))
    )
    hot_keys = (
        _hot_keys(sizes.filter(F.col(size) >= hot_size), keys, size) if full else None
    )
    if hot_keys is None:
        return rows, None
    other_rows = join_on_values(rows, hot_keys, keys, "left_anti")
    return other_rows, join_on_values(rows, hot_keys, keys, "left_semi")


def broadcast_if_small(side: CountedRows) -> DataFrame:
    """A side of a join: broadcast while it is small, and shuffled beyond that."""
    return F.broadcast(side.rows) if fits_broadcast(side) else side.rows


def fits_broadcast(side: CountedRows) -> bool:
    """Whether the rows are within ``MAX_BROADCAST_BYTES``; if need be, texts are measured."""
    total = side.total_bytes
    if total is None:
        each = row_bytes(side.rows.schema)
        if isinstance(each, int):
            total = each * side.size
        else:
            total = side.size and side.rows.agg(F.zeroifnull(F.sum(each))).first()[0]
    return total <= MAX_BROADCAST_BYTES


def _hot_keys(sizes: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame | None:
    """The most frequent keys, fixed once so that every use of them sees the same."""
    key_bytes = F.lit(row_bytes(sizes.select(quote_all(keys)).schema))
    # Keys too long to be broadcast are left to Spark's own handling of skewed joins.
    is_short = key_bytes <= MAX_BROADCAST_BYTES // MAX_BROADCAST_KEYS
    hot = sizes.filter((F.col(size_col) >= MIN_HOT_ROWS) & is_short).orderBy(
        F.desc(size_col)
    )
    hottest = hot.limit(MAX_BROADCAST_KEYS).select(quote_all(keys))
    if not (found := hottest.toArrow()).num_rows:
        return None
    return F.broadcast(sizes.sparkSession.createDataFrame(found, hottest.schema))


def join_on_values(
    left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti join on shared columns, in which null matches null."""
    on = all_of(
        F.col(f"l.{quote(n)}").eqNullSafe(F.col(f"r.{quote(n)}")) for n in names
    )
    joined = left.alias("l").join(right.alias("r"), on, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(
        "l.*", *[f"r.{quote(n)}" for n in right.columns if n not in names]
    )
