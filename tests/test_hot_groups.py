"""Test that operators built for skewed keys and deep hierarchies match naive implementations."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftless.operators import lookup
from driftless.operators.foreign_keys import cascade_delete_impact, insert_waves
from driftless.operators.ordering import number_rows, number_stored_rows, running_totals
from tests.support import bag, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, with half in a single group and a sixth in the null group."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 499 END AS g"
    return spark.range(6000).selectExpr("id", group_expr, "nullif(id * 7 % 11, 3) AS x")


def largest_task_share(df):
    partition_sizes = bag(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_row_numbers_are_independent_of_partition_count(
    skewed, work, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    expected_df = skewed.select(
        F.row_number().over(Window.orderBy("g", "id")) + 10, "*"
    )
    assert bag(number_rows(skewed, "n", ["g", "id"], work, start_after=10)) == bag(
        expected_df
    )


def test_stored_rows_are_numbered_across_file_splits(spark, skewed, work, settings):
    path = work.new_path("rows")
    skewed.repartition(3).write.option("parquet.block.size", 2048).parquet(path)
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    numbered_rows = number_stored_rows(spark.read.parquet(path), "n").collect()
    assert sorted(row.n for row in numbered_rows) == list(range(1, 6001))
    assert bag(row[1:] for row in numbered_rows) == bag(skewed)


def test_running_totals_match_window_functions(skewed, work):
    window = Window.partitionBy("g").orderBy("id")
    expected_df = skewed.select("*", F.sum("x").over(window), F.max("x").over(window))
    actual_df = running_totals(
        skewed, ["g"], ["id"], work, {"sum": F.col("x")}, {"max": F.col("x")}
    )
    assert bag(actual_df) == bag(expected_df)
    assert largest_task_share(actual_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_avoids_shuffling_hot_keys(skewed, work, monkeypatch, how):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 5)
    monkeypatch.setattr(lookup, "MIN_HOT_ROWS", 100)
    lookup_table = work.store_counted(
        skewed.groupBy("g").count().filter("g IS NULL OR g < 400"), "facts"
    )
    naive_df = lookup.join_on_values(skewed, lookup_table.rows, ["g"], how)
    skew_aware_df = lookup.skew_aware_join(skewed, lookup_table, ["g"], how)
    assert bag(skew_aware_df) == bag(naive_df)
    assert largest_task_share(naive_df) >= 0.5
    assert largest_task_share(skew_aware_df) < 0.4


def test_skew_aware_join_preserves_hot_key_collation(spark, work, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(lookup, "MIN_HOT_ROWS", 2)
    df, lookup_df = (
        table("k string", *zip(letters)).selectExpr("k COLLATE UNICODE_CI AS k")
        for letters in ("aAaBc", "Ab")
    )
    joined_df = lookup.skew_aware_join(
        df, work.store_counted(lookup_df, "facts"), ["k"]
    )
    assert bag(joined_df) == bag(zip("aAaB"))


def test_only_hot_keys_are_split_off(skewed, monkeypatch):
    monkeypatch.setattr(lookup, "MIN_HOT_ROWS", 1)
    remaining_df, hot_df = lookup.split_off_hot_keys(skewed, ["g"])
    assert bag(hot_df) == bag(skewed.filter("g = 0 OR g IS NULL"))
    assert bag(remaining_df) == bag(skewed.filter("g > 0"))
    assert lookup.split_off_hot_keys(remaining_df, ["g"])[1] is None


def test_foreign_key_operators_handle_deep_hierarchies_and_cycles():
    chain_edges = [(i, i - 1) for i in range(1, 201)]
    cycle_edges = [(1000, 1001), (1001, 1002), (1002, 1000), (1003, 1002)]
    df = table("k int, parent int", (0, None), *chain_edges, *cycle_edges, (2000, 2000))

    levels_df = insert_waves(df, df.filter("k = 0"), "k", "parent")
    blocked_rows = [(*edge, None, True) for edge in cycle_edges]
    insertable_rows = [(k, parent, k, False) for k, parent in chain_edges]
    assert bag(levels_df) == bag(
        [*insertable_rows, *blocked_rows, (2000, 2000, 1, False)]
    )

    impacted_df = cascade_delete_impact(
        df.filter("k NOT IN (0, 150)"), df, "k", "parent"
    )
    assert bag(impacted_df) == bag(
        (k, k // 150 * 150, k % 150) for k, _ in chain_edges if k != 150
    )


def test_few_rows_exceeding_byte_limit_are_not_broadcast(spark, work, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    for length, should_fit in [(10, True), (10_000, False)]:
        df = spark.range(3).selectExpr(
            f"struct(id, repeat('x', {length}) AS remark) AS key"
        )
        lookup_table = work.store_counted(df, "facts")
        assert lookup.fits_broadcast(lookup_table) is should_fit
        assert (
            lookup.fits_broadcast(lookup_table._replace(total_bytes=None)) is should_fit
        )
