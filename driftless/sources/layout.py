"""Helpers for distributing rows across table partitions and write tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name, quote, quote_all

WRITERS_PER_PARTITION = 8

# Assumed metadata overhead of one partition, as the equivalent number of rewritten rows.
ROWS_PER_LISTED_PARTITION = 10


def cluster_for_writing(
    df: DataFrame, partition_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Cluster rows by partition so that tasks do not each write a file to every partition.

    Each partition is salted by key across a few writers. The rebalance hint then coalesces
    small shuffle partitions and splits skewed ones by size.
    """
    salt_col = make_unique_name("salt", df.columns)
    salt_expr = F.pmod(F.hash(F.lit(0), *quote_all(keys)), F.lit(WRITERS_PER_PARTITION))
    salted_df = df.withColumn(salt_col, salt_expr)
    return salted_df.hint(
        "rebalance", *map(column, partition_cols), column(salt_col)
    ).drop(salt_col)


def key_ranges(df: DataFrame, key: str, num_ranges: int | None = None) -> str:
    """Return a SQL partition expression that buckets a numeric key into equal-width ranges.

    A change rewrites a whole partition and a commit lists every partition, so by default both
    partition size and count grow with the square root of the row count. Outlier keys are ignored
    when computing the range width.
    """
    key_value = column(key).cast("double")
    row_count, bounds = df.agg(
        F.count("*"), F.percentile_approx(key_value, [0.001, 0.999])
    ).first()
    low, high = bounds or (0, 0)
    num_ranges = num_ranges or math.isqrt(row_count // ROWS_PER_LISTED_PARTITION) + 1
    return f"floor({quote(key)} / {max(1.0, (high - low) / num_ranges)}D)"
