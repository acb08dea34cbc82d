"""Key quality analysis: candidate key discovery and the impact of syncing with invalid keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftless.frames import create_local_df
from driftless.functions.equality import all_of, any_of
from driftless.functions.names import quote_all
from driftless.operators.columns import match_columns
from driftless.operators.lookup import split_off_hot_keys
from driftless.operators.snapshots import SNAPSHOT_DATE_COL
from driftless.outcome import RETURN_CODES, Status
from driftless.session import run_concurrently
from driftless.workspace import Workspace

NEAR_KEY_SCHEMA = "key_columns string, column_count int, combinations bigint, is_unique boolean, null_rows bigint"

ColumnSet = tuple[str, ...]


def discover_natural_keys(
    table: DataFrame, min_share: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Find the minimal column sets with cardinality of at least ``min_share`` of the distinct rows.

    Exact distinct counts are computed from the largest set to the smallest. Dropping a column
    never increases cardinality, so subsets of a failing set are pruned. In the worst case the
    number of sets doubles with each column; for a wide table, select the likely key columns first.
    """
    spark = table.sparkSession
    work = Workspace(table.sparkSession)
    distinct_df, row_count, _ = work.store_counted(table.distinct(), "rows")
    all_cols = tuple(sorted(table.columns))

    def profile_candidate(cols: ColumnSet) -> dict[str, object]:
        values = distinct_df.select(quote_all(cols)).toDF(
            *[f"value_{i}" for i in range(len(cols))]
        )
        count_if_null = F.when(any_of(map(F.isnull, values.columns)), F.col("count"))
        value_counts = values.groupBy(values.columns).count()
        cardinality, null_rows = value_counts.agg(
            F.count("*"), F.sum(count_if_null)
        ).first()
        return {
            "key_columns": ",".join(cols),
            "column_count": len(cols),
            "combinations": cardinality,
            "is_unique": cardinality == row_count,
            "null_rows": null_rows or 0,
        }

    near_keys: dict[ColumnSet, dict[str, object]] = {}
    candidates = [all_cols] if row_count else []
    while candidates:
        profiles = zip(
            candidates,
            run_concurrently(spark, profile_candidate, candidates),
            strict=True,
        )
        passed = {
            cols: row
            for cols, row in profiles
            if row["combinations"] >= row_count * min_share
        }
        near_keys |= passed
        subset_counts = Counter(
            subset for cols in passed for subset in combinations(cols, len(cols) - 1)
        )
        candidates = [
            cols
            for cols, n in subset_counts.items()
            if cols and n == len(all_cols) - len(cols)
        ]
    work.clear()
    minimal_keys = [
        row
        for key, row in near_keys.items()
        if not any(set(k) < set(key) for k in near_keys)
    ]
    return create_local_df(spark, minimal_keys, NEAR_KEY_SCHEMA)


def preflight_raw_extracts(
    snapshots: DataFrame, destination: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Predict each extract's ``rc`` and change counts for a set-based sync without key validation.

    Such a sync counts each key's rows in the symmetric difference: one is an insert or a delete,
    two are an update, and more are ignored. Inserting a key that is duplicated in the extract
    violates the primary key and rolls back the sync. The destination is not replicated per
    extract: delete counts are derived from how many destination keys each extract contains.
    """
    shared = match_columns(snapshots, destination, keys)
    shared_cols = quote_all([*shared.keys, *(field.name for field in shared.payload)])
    row_cols = [f"value_{i}" for i in range(len(shared_cols))]
    key_cols = row_cols[: len(shared.keys)]
    extracts = shared.aligned(snapshots).select(
        F.lit(True), SNAPSHOT_DATE_COL, *shared_cols
    )
    combined_df = extracts.union(
        destination.select(F.lit(False), F.lit(None), *shared_cols)
    )
    non_hot_df, hot_df = split_off_hot_keys(
        combined_df.toDF("is_extract", SNAPSHOT_DATE_COL, *row_cols), key_cols
    )
    # Repartition by key so that the per-row and per-key counts share a single shuffle.
    per_key = _count_per_key(
        non_hot_df.repartition(*key_cols), row_cols, key_cols, combine=False
    )
    if hot_df is not None:
        per_key = per_key.union(
            _count_per_key(hot_df, row_cols, key_cols, combine=True)
        )
    destination_count = F.col("known")
    extra_count = F.col("extra_rows")
    missing_count = (destination_count > 0).cast("int") - F.col("matching_rows")
    is_insert = (
        all_of(map(F.isnotnull, key_cols)) & (extra_count == 1) & (missing_count == 0)
    )
    counts = {
        "inserts": F.count_if(is_insert),
        "updates": F.zeroifnull(
            F.sum(F.when(extra_count + missing_count == 2, destination_count))
        ),
        "deletes": destination.count() - F.zeroifnull(F.sum(destination_count)),
    }
    violates_pk = F.bool_or(is_insert & (F.col("copies") > 1))
    per_extract = per_key.filter("is_extract").groupBy(SNAPSHOT_DATE_COL)
    return per_extract.agg(
        F.when(violates_pk, RETURN_CODES[Status.WRITE_FAILED]).otherwise(0).alias("rc"),
        *[
            F.when(violates_pk, 0).otherwise(count).alias(name)
            for name, count in counts.items()
        ],
    )


def _count_per_key(
    df: DataFrame, row_cols: list[str], key_cols: list[str], combine: bool
) -> DataFrame:
    """Count rows per extract and key, and the distinct rows with and without a destination match."""
    row_counts = _sum_per_extract(df, row_cols, {"copies": F.lit(1)}, combine)
    counts = {
        "copies": F.col("copies"),
        "extra_rows": (F.col("known") == 0).cast("int"),
        "matching_rows": F.col("known"),
    }
    return _sum_per_extract(row_counts, key_cols, counts, combine)


def _sum_per_extract(
    df: DataFrame, group_cols: list[str], counts: dict[str, Column], combine: bool
) -> DataFrame:
    """Sum ``counts`` per group for each extract and for the destination.

    ``known`` is the group's row count in the destination. The sums use a single window, which
    takes less memory than an aggregation and a join. With ``combine``, each group is
    pre-aggregated to one row per extract before the window shuffles it to a single task.
    """
    origin_cols = ["is_extract", SNAPSHOT_DATE_COL]
    df = df.select(
        *group_cols,
        *origin_cols,
        *[count.alias(name) for name, count in counts.items()],
    )
    if combine:
        df = df.groupBy(*group_cols, *origin_cols).agg(
            *[F.sum(name).alias(name) for name in counts]
        )
    # Destination rows sort first, so the running sum includes them for every extract.
    running_window = Window.partitionBy(group_cols).orderBy(origin_cols)
    origin_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    destination_count = F.when(F.col("is_extract"), 0).otherwise(F.col("copies"))
    totals = df.select(
        *group_cols,
        *origin_cols,
        *[F.sum(name).over(origin_window).alias(name) for name in counts],
        F.sum(destination_count).over(running_window).alias("known"),
        (F.row_number().over(running_window) == F.rank().over(running_window)).alias(
            "is_first"
        ),
    )
    return totals.filter("is_first").drop("is_first")
