"""Operators for snapshot tables, which store one full extract per ``snapshot_date``.

Only dates that have rows count as snapshots. History and change analysis start with one shuffle
that maps each distinct row to the snapshots containing it, avoiding a comparison per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftless.functions.equality import all_of
from driftless.functions.names import column, make_unique_name, quote_all
from driftless.outcome import DELETE, INSERT, UPDATE

SNAPSHOT_DATE_COL = "snapshot_date"
WORD_BITS = 64


def snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. Safe to collect, as there is at most one per day."""
    return sorted(
        day for (day,) in snapshots.select(SNAPSHOT_DATE_COL).distinct().collect()
    )


def get_snapshot(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the snapshot for one date. Filtering on a literal lets the scan prune other dates."""
    return snapshots.filter(F.col(SNAPSHOT_DATE_COL) == F.lit(snapshot_date)).drop(
        SNAPSHOT_DATE_COL
    )


def first_and_latest_snapshot(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest and latest snapshots; both are empty if there are no rows."""
    min_date, max_date = snapshots.agg(
        F.min(SNAPSHOT_DATE_COL), F.max(SNAPSHOT_DATE_COL)
    ).first()
    return get_snapshot(snapshots, min_date), get_snapshot(snapshots, max_date)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot."""
    return first_and_latest_snapshot(snapshots)[1]


class _Nights:
    """Maps between snapshot dates and zero-based snapshot indices using array lookups."""

    def __init__(self, snapshots: DataFrame) -> None:
        dates = snapshot_dates(snapshots)
        self.count = len(dates)
        self._dates = F.lit(dates).cast("array<date>")

    def number_of(self, snapshot_date: Column) -> Column:
        return (F.array_position(self._dates, snapshot_date) - 1).cast("int")

    def date_of(self, snapshot_idx: Column) -> Column:
        """Return the date at an index, or null if the index is past the last snapshot."""
        return F.get(self._dates, snapshot_idx)


def _bitmap_word_index(snapshot_idx: Column) -> Column:
    return (snapshot_idx / WORD_BITS).cast("int")


def _snapshot_indices_per_row(snapshots: DataFrame, date_index: _Nights) -> DataFrame:
    """Return each distinct ``row`` with the sorted indices of its snapshots in ``held``.

    A bitmap with one bit per snapshot keeps this a hash aggregate; collecting sets would fall
    back to sort-based aggregation.
    """
    data_cols = quote_all(
        name for name in snapshots.columns if name != SNAPSHOT_DATE_COL
    )
    idx = date_index.number_of(F.col(SNAPSHOT_DATE_COL))
    mask_col = make_unique_name("mask", snapshots.columns)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), idx % WORD_BITS)
    bitmap_words = [
        F.bit_or(F.when(_bitmap_word_index(idx) == word_idx, bit))
        for word_idx in range(date_index.count // WORD_BITS + 1)
    ]
    snapshot_indices = F.filter(
        F.sequence(F.lit(0), F.lit(date_index.count)),
        lambda i: F.getbit(F.get(mask_col, _bitmap_word_index(i)), i % WORD_BITS) == 1,
    )
    bitmap_df = snapshots.groupBy(data_cols).agg(F.array(*bitmap_words).alias(mask_col))
    return bitmap_df.select(
        F.struct(*data_cols).alias("row"), snapshot_indices.alias("held")
    )


def _stays(snapshots: DataFrame, date_index: _Nights) -> DataFrame:
    """Return each distinct ``row`` with its interval starts (``arrives``) and ends (``leaves``).

    Both are sorted arrays of snapshot indices. Ends are exclusive: each is the first snapshot
    without the row, which may be one past the last snapshot.
    """
    starts = F.filter(
        "held", lambda idx, pos: ~F.get("held", pos - 1).eqNullSafe(idx - 1)
    )
    inclusive_ends = F.filter(
        "held", lambda idx, pos: ~F.get("held", pos + 1).eqNullSafe(idx + 1)
    )
    ends = F.transform(inclusive_ends, lambda idx: idx + 1)
    versions = _snapshot_indices_per_row(snapshots, date_index)
    return versions.select("row", starts.alias("arrives"), ends.alias("leaves"))


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Return the validity intervals of each distinct row, from ``valid_from`` to ``valid_to``.

    ``valid_to`` is the first snapshot date without the row, or null if the latest snapshot
    contains it. ``nights`` is the number of consecutive snapshots in the interval.
    """
    date_index = _Nights(snapshots)
    intervals = _stays(snapshots, date_index).select(
        "row", F.inline(F.arrays_zip("arrives", "leaves"))
    )
    return intervals.select(
        "row.*",
        date_index.date_of(F.col("arrives")).alias("valid_from"),
        date_index.date_of(F.col("leaves")).alias("valid_to"),
        (F.col("leaves") - F.col("arrives")).alias("nights"),
    )


def restore_snapshot(history: DataFrame, as_of: date) -> DataFrame:
    """Reconstruct the distinct rows of one snapshot from the output of ``snapshot_history``."""
    is_open = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    rows = history.filter((F.col("valid_from") <= as_of) & is_open)
    return rows.drop("valid_from", "valid_to", "nights")


def _key_changes(
    snapshots: DataFrame, keys: Sequence[str], date_index: _Nights
) -> DataFrame:
    """Return one row per ``key`` and snapshot index (``night``) where a version is added or removed.

    ``moves`` counts those versions, ``moves_back`` those also added or removed in the previous
    snapshot, and ``versions`` the versions present afterwards. A key's versions are counted, never
    collected, and its window partition has at most one row per snapshot.
    """
    keyed_df = snapshots.filter(all_of(column(key).isNotNull() for key in keys))
    boundaries = F.flatten(
        F.zip_with("arrives", "leaves", lambda start, end: F.array(start, end))
    )
    key = F.struct(*[f"row.{name}" for name in quote_all(keys)])
    intervals = _stays(keyed_df, date_index).select(
        key.alias("key"), boundaries.alias("in_turn")
    )
    # Even positions are interval starts. The array is never empty, and posexplode_outer keeps
    # Spark from evaluating it a second time just to check that.
    events = intervals.select("*", F.posexplode_outer("in_turn").alias("turn", "night"))
    changed_in_previous = F.get("in_turn", F.col("turn") - 1) == F.col("night") - 1
    per_snapshot = events.groupBy("key", "night").agg(
        F.count("*").alias("moves"),
        F.count_if(changed_in_previous).alias("moves_back"),
        F.sum(1 - 2 * (F.col("turn") % 2)).alias("gained"),
    )
    return per_snapshot.withColumn(
        "versions", F.sum("gained").over(_key_history_window())
    )


def _key_history_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("night")


def snapshot_change_log(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``op`` for each key that changed between ``previous_date`` and the next snapshot.

    A key's state is the set of its distinct rows. Rows with a null key are skipped.
    """
    date_index = _Nights(snapshots)
    op = (
        F.when(F.col("versions") == F.col("gained"), INSERT)
        .when(F.col("versions") == 0, DELETE)
        .otherwise(UPDATE)
    )
    snapshot_idx = F.col("night")
    changes = _key_changes(snapshots, keys, date_index).filter(
        snapshot_idx.between(1, date_index.count - 1)
    )
    return changes.select(
        date_index.date_of(snapshot_idx).alias(SNAPSHOT_DATE_COL),
        "key.*",
        date_index.date_of(snapshot_idx - 1).alias("previous_date"),
        op.alias("op"),
    )


def flapping_keys(
    snapshots: DataFrame, keys: Sequence[str], min_reversals: int = 2
) -> DataFrame:
    """Find keys that keep reverting to their state two snapshots earlier, causing needless writes."""
    date_index = _Nights(snapshots)
    snapshot_idx = F.col("night")
    reverted_count = F.col("moves_back")
    # A key reverts when exactly the versions that changed in the previous snapshot change again.
    is_reversal = (F.col("moves") == reverted_count) & (
        F.lag("moves").over(_key_history_window()) == reverted_count
    )
    duration = F.when(
        F.col("versions") > 0,
        F.lead(snapshot_idx).over(_key_history_window()) - snapshot_idx,
    )
    changes = _key_changes(snapshots, keys, date_index).select(
        "key",
        snapshot_idx.between(1, date_index.count - 1).alias("is_change"),
        (is_reversal & snapshot_idx.between(2, date_index.count - 1)).alias(
            "is_reversal"
        ),
        duration.alias("stay"),
    )
    per_key = changes.groupBy("key").agg(
        F.count_if("is_change").cast("int").alias("changes"),
        F.count_if("is_reversal").cast("int").alias("reversals"),
        F.sum("stay").cast("int").alias("nights_present"),
    )
    flapping = per_key.filter(F.col("reversals") >= min_reversals)
    return flapping.select("key.*", "changes", "reversals", "nights_present")
