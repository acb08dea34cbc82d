"""Row numbers and running totals without a single-partition window.

Rows are range-partitioned and the partitions are processed in parallel. Only one aggregate per
partition is exchanged, so neither a large table nor a skewed group ends up in a single task. Range
boundaries are sampled and could change on recomputation, so the partitions are materialized first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftless.frames import create_local_df
from driftless.functions.equality import to_comparable_field
from driftless.functions.names import column, make_unique_name, quote_all
from driftless.operators.lookup import join_on_values
from driftless.workspace import Workspace

# monotonically_increasing_id keeps a row's position within its partition in the low 33 bits.
POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    work: Workspace,
    start_after: int = 0,
) -> DataFrame:
    """Prepend row numbers starting at ``start_after + 1``, in ascending order with nulls first."""
    sort_exprs = [to_comparable_field(column(c), df.schema[c]) for c in order_by]
    indexed_df = (
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .select(
            F.struct("*").alias("row"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(POSITION_MASK).alias("position"),
        )
    )
    return _number_parts(work.store(indexed_df, "sorted"), output_col, start_after)


def number_stored_rows(
    stored_df: DataFrame, output_col: str, start_after: int = 0
) -> DataFrame:
    """Number rows like ``number_rows``, but in Parquet file order, with no sort or shuffle.

    ``stored_df`` must read whole files: it may filter on partition columns only.
    """
    file_metadata = stored_df.metadataColumn("_metadata")
    indexed_df = stored_df.select(
        F.struct(*quote_all(stored_df.columns)).alias("row"),
        file_metadata["file_path"].alias("part"),
        file_metadata["row_index"].alias("position"),
    )
    return _number_parts(indexed_df, output_col, start_after)


def _number_parts(
    indexed_df: DataFrame, output_col: str, start_after: int
) -> DataFrame:
    """Offset each row's position by the row count of all preceding partitions (one per task)."""
    partition_sizes = sorted(indexed_df.groupBy("part").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=start_after + 1)
    offsets = create_local_df(
        indexed_df.sparkSession,
        (
            {"part": part, "start": start}
            for (part, _), start in zip(partition_sizes, starts, strict=False)
        ),
        f"part {indexed_df.schema['part'].dataType.simpleString()}, start bigint",
    )
    joined_df = indexed_df.join(F.broadcast(offsets), "part")
    return joined_df.select(
        (F.col("start") + F.col("position")).alias(output_col), "row.*"
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    work: Workspace,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, up to and including the current row.

    ``order_by`` should be unique within a group, so that ties cannot skew a range partition. The
    running maximum of a (time, value) struct is equivalent to an as-of join.
    """
    agg_specs = {name: (value, F.sum, _null_safe_add) for name, value in sums.items()}
    agg_specs |= {
        name: (value, F.max, F.greatest) for name, value in (maxima or {}).items()
    }
    group_cols = quote_all(group_by)
    order_cols = quote_all(order_by)
    partition_col = make_unique_name("part", df.columns)
    carry_col = make_unique_name("carry", df.columns)
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned_df = work.store(partitioned_df, "ranges")

    group_window = Window.partitionBy(*group_cols).orderBy(partition_col)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = Window.partitionBy(*group_cols, partition_col).orderBy(
        *order_cols
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partition_aggs = []
    carry_exprs = []
    result_exprs = []
    for name, (value, agg_fn, merge_fn) in agg_specs.items():
        partition_aggs.append(agg_fn(value).alias(name))
        carry_exprs.append(agg_fn(column(name)).over(preceding_window).alias(name))
        result_exprs.append(
            merge_fn(F.col(carry_col)[name], agg_fn(value).over(running_window)).alias(
                name
            )
        )

    # Only a group that spans a partition boundary needs a carry-over: at most one row per partition.
    has_carry = F.row_number().over(group_window) > 1
    carry_df = (
        partitioned_df.groupBy(*group_cols, partition_col)
        .agg(*partition_aggs)
        .select(
            *group_cols,
            partition_col,
            F.when(has_carry, F.struct(*carry_exprs)).alias(carry_col),
        )
        .filter(F.col(carry_col).isNotNull())
    )
    # Give each range its own task; hash partitioning would overload some and leave others empty.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = partitioned_df.repartitionById(num_partitions, partition_col)
    joined_df = join_on_values(
        repartitioned_df, F.broadcast(carry_df), [*group_by, partition_col], "left"
    )
    return joined_df.select(*quote_all(df.columns), *result_exprs)


def _null_safe_add(carried: Column, local: Column) -> Column:
    return F.coalesce(carried + local, carried, local)
