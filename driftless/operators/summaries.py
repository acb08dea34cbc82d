"""Aggregate-based reconciliation, for audits and for remote tables that are too costly to join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftless.frames import union_all
from driftless.functions.digests import combined_digests, wide_row_digest
from driftless.functions.equality import all_of, any_of
from driftless.functions.names import column, make_unique_name, quote_all
from driftless.operators.columns import project_shared_columns
from driftless.operators.lookup import skew_aware_join
from driftless.session import run_concurrently
from driftless.workspace import Workspace

SIDES = ("source", "replica")


def control_totals(
    source: DataFrame,
    destination: DataFrame,
    group_by: Sequence[str],
    amount_col: str,
    entity_col: str,
) -> DataFrame:
    """Compute the row count, total amount and distinct entity count per group and side.

    The metrics are named ``<side>_rows``, ``<side>_<amount_col>`` and ``<side>_<entity_col>``.
    A group is ``balanced`` if all three match.
    """
    input_cols = quote_all([*group_by, entity_col, amount_col])
    group_cols = [f"group_{position}" for position in range(len(group_by))]
    combined_df = union_all(
        df.select(F.lit(side), *input_cols).toDF(
            "side", *group_cols, "entity", "amount"
        )
        for side, df in zip(SIDES, (source, destination), strict=True)
    )
    # Pre-aggregate to one row per entity and side so the distinct count becomes a plain count.
    per_entity = combined_df.groupBy(*group_cols, "side", "entity").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )

    def build_metrics(side: str) -> dict[str, Column]:
        rows, amount, entity = (
            F.when(F.col("side") == side, F.col(name))
            for name in ("rows", "amount", "entity")
        )
        return {
            "rows": F.sum(rows),
            amount_col: F.sum(amount),
            entity_col: F.count(entity),
        }

    metric_names = ["rows", amount_col, entity_col]
    totals = per_entity.groupBy(group_cols).agg(
        *[
            F.zeroifnull(build_metrics(side)[n]).alias(f"{side}_{n}")
            for n in metric_names
            for side in SIDES
        ]
    )
    is_balanced = all_of(
        column(f"source_{name}") == column(f"replica_{name}") for name in metric_names
    )
    return totals.toDF(*group_by, *totals.columns[len(group_cols) :]).withColumn(
        "balanced", is_balanced
    )


def fingerprint_partitions(df: DataFrame, partition_col: str) -> DataFrame:
    """Compute each partition's distinct row count (``payloads``) and 128-bit fingerprint (``print``).

    Only digests are shuffled, and the fingerprint is independent of row order and duplicates.
    """
    digests = df.select(
        column(partition_col).alias("partition"), *wide_row_digest(df.schema.fields)
    )
    per_partition = digests.distinct().groupBy("partition")
    aggregated_df = per_partition.agg(
        F.count("*").alias("payloads"), *combined_digests()
    )
    hex_digest = F.format_string("%016x%016x", "high", "low")
    return aggregated_df.select("partition", "payloads", hex_digest.alias("print"))


def partition_fingerprints(
    source: DataFrame, destination: DataFrame, partition_col: str
) -> DataFrame:
    """Fingerprint each side independently and report whether each partition is ``in_sync``."""
    source_fingerprints, replica_fingerprints = (
        fingerprint_partitions(df, partition_col).alias(side)
        for side, df in zip(
            SIDES, project_shared_columns(source, destination), strict=True
        )
    )
    join_condition = F.expr("source.partition <=> replica.partition")
    joined_df = source_fingerprints.join(replica_fingerprints, join_condition, "full")
    return joined_df.select(
        F.coalesce("source.partition", "replica.partition").alias(partition_col),
        *[
            F.coalesce(f"{side}.payloads", F.lit(0)).alias(f"{side}_payloads")
            for side in SIDES
        ],
        *[F.col(f"{side}.print").alias(f"{side}_print") for side in SIDES],
        F.expr("source.print <=> replica.print").alias("in_sync"),
    )


def drifted_rows(
    source: DataFrame,
    destination: DataFrame,
    fields: Sequence[StructField],
    group_by: str,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the groups whose rows differ on ``fields``.

    ``group_by`` is a SQL expression over those fields. Groups are compared by the sum of their
    128-bit row digests, which takes one scan and shuffles only partial aggregates.
    """
    group_col = make_unique_name("group", [*source.columns, *destination.columns])
    sides = [
        side.withColumn(group_col, F.expr(group_by)) for side in (source, destination)
    ]
    digests = union_all(
        side.select(
            group_col,
            F.lit(sign).cast("decimal(1)").alias("sign"),
            *wide_row_digest(fields),
        )
        for side, sign in zip(sides, (1, -1), strict=True)
    )
    terms = (F.lit(1), F.col("high"), F.col("low"))
    has_drift = any_of(F.sum(F.col("sign") * term) != 0 for term in terms)
    groups = digests.groupBy(group_col).agg(
        has_drift.alias("drifted"), F.count("*").alias("rows")
    )
    drifted = workspace.store_counted(groups.filter("drifted"), "groups")
    source, destination = (
        skew_aware_join(side, drifted, [group_col], "left_semi", "rows")
        for side in sides
    )
    return source.drop(group_col), destination.drop(group_col)


def locate_drift_ranges(
    source: DataFrame, destination: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """Find the ranges of a unique integer key that differ, at each of the decreasing ``widths``.

    Each side is scanned once and summarized at the narrowest width. Each level then compares only
    counts and digests, and only within the ranges that differed at the previous level.
    """
    if any(wide % narrow for wide, narrow in pairwise(widths)):
        raise ValueError(f"Each width must divide the one before it: {widths}")
    workspace = Workspace(source.sparkSession)

    def summarize_ranges(df: DataFrame) -> DataFrame:
        digests = df.select(
            column(key).alias("position"),
            F.lit(1).alias("rows"),
            *wide_row_digest(df.schema.fields),
        )
        return workspace.store(_merge_ranges(digests, widths[-1]), "summary")

    tables = project_shared_columns(source, destination, [key])
    summaries = run_concurrently(workspace.spark, summarize_ranges, tables)
    drift_by_width: dict[int, DataFrame] = {}
    for parent_width, width in pairwise([None, *widths]):
        candidates = summaries
        if parent_width:
            parent_ranges = drift_by_width[parent_width].select(
                F.col("position").alias("suspect")
            )
            in_parent_range = _floor_divide(
                "position", parent_width // widths[-1]
            ) == F.col("suspect")
            candidates = [
                summary.join(parent_ranges, in_parent_range, "left_semi")
                for summary in summaries
            ]
        differing = _differing_ranges(
            *[_merge_ranges(s, width // widths[-1]) for s in candidates]
        )
        drift_by_width[width] = (
            differing if width == widths[-1] else workspace.store(differing, "ranges")
        )
    return union_all(
        ranges.select(F.lit(width).alias("range_width"), "*")
        for width, ranges in drift_by_width.items()
    ).withColumnRenamed("position", "range_no")


def _floor_divide(col_name: str, divisor: int) -> Column:
    """Divide an integer column, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.expr(f"{col_name} DIV {divisor} - IF({col_name} % {divisor} < 0, 1, 0)")


def _merge_ranges(summary: DataFrame, factor: int) -> DataFrame:
    grouped = summary.groupBy(_floor_divide("position", factor).alias("position"))
    return grouped.agg(F.sum("rows").alias("rows"), *combined_digests())


def _differing_ranges(source: DataFrame, replica: DataFrame) -> DataFrame:
    source, replica = (
        summary.select("position", F.struct("rows", "high", "low").alias(side))
        for side, summary in zip(SIDES, (source, replica), strict=True)
    )
    differing = source.join(replica, "position", "full").filter(
        "NOT source <=> replica"
    )
    row_counts = [
        F.coalesce(f"{side}.rows", F.lit(0)).alias(f"{side}_rows") for side in SIDES
    ]
    return differing.select("position", *row_counts)
