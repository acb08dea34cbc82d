"""Set operations on the shared columns of two tables. Repeats count once and null equals null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.equality import all_compare_as_is, to_comparable_field
from driftless.functions.names import column, make_unique_name, quote_all
from driftless.operators.columns import project_shared_columns
from driftless.operators.lookup import skew_aware_join
from driftless.workspace import Workspace

# Labels for the source and destination in reports.
SOURCE_SIDE = "from"
DESTINATION_SIDE = "to"


def count_copies(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return ``source_copies`` and ``destination_copies`` per distinct ``row`` of shared columns.

    Every set operation can be derived from this one shuffle, whereas a pair of ``EXCEPT`` queries
    needs several.
    """
    source, destination = project_shared_columns(source, destination)
    shared_cols = source.columns
    fields = source.schema.fields
    flag_col = make_unique_name("in_source", shared_cols)
    combined_df = source.withColumn(flag_col, F.lit(True)).union(
        destination.withColumn(flag_col, F.lit(False))
    )
    row = F.struct(*quote_all(shared_cols))
    comparable_exprs = [
        to_comparable_field(column(f.name), f).alias(f"form_{i}")
        for i, f in enumerate(fields)
    ]
    row_counts = combined_df.groupBy(comparable_exprs).agg(
        (row if all_compare_as_is(fields) else F.any_value(row)).alias("row"),
        F.count_if(flag_col).alias("source_copies"),
        F.count_if(~F.col(flag_col)).alias("destination_copies"),
    )
    return row_counts.select("row", "source_copies", "destination_copies")


def source_minus_dest(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return source-only rows: new rows and the new versions of changed rows."""
    return (
        count_copies(source, destination)
        .filter("destination_copies = 0")
        .select("row.*")
    )


def dest_minus_source(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return destination-only rows: removed rows and the old versions of changed rows."""
    return count_copies(source, destination).filter("source_copies = 0").select("row.*")


def union_distinct(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the distinct rows present in either table."""
    return count_copies(source, destination).select("row.*")


def same_rows(source: DataFrame, destination: DataFrame) -> bool:
    """Check whether both tables contain the same rows, including duplicate counts."""
    row_counts = count_copies(source, destination)
    return row_counts.filter("source_copies != destination_copies").isEmpty()


def symmetric_diff(
    source: DataFrame, destination: DataFrame, side_col: str = "side"
) -> DataFrame:
    """Return rows present in only one table, tagged ``from`` (source) or ``to`` (destination)."""
    row_counts = count_copies(source, destination)
    unmatched_df = row_counts.filter("source_copies = 0 OR destination_copies = 0")
    side = F.when(F.col("source_copies") > 0, SOURCE_SIDE).otherwise(DESTINATION_SIDE)
    return unmatched_df.select(side.alias(side_col), "row.*")


def with_key_count(
    df: DataFrame, keys: Sequence[str], count_col: str = "key_rows"
) -> DataFrame:
    """Add a column with the number of rows that share each row's key, treating nulls as equal."""
    work = Workspace(df.sparkSession)
    df = work.store(df, "rows")
    key_counts = df.groupBy(quote_all(keys)).agg(F.count("*").alias(count_col))
    duplicate_keys = work.store_counted(
        key_counts.filter(column(count_col) > 1), "counts"
    )
    return skew_aware_join(
        df, duplicate_keys, keys, "left", rows_per_key=count_col
    ).fillna({count_col: 1})
