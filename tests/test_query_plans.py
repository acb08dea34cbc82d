"""Tests for the physical plan properties that let comparisons scale to large tables."""

import re

import pytest

from driftless import CatalogTable, Sync, classify_changes
from driftless.jobs import audits, comparisons, keyless, rosters, runs
from driftless.jobs.tables import ROSTER_KEY, STAFF_KEY, Tables
from driftless.operators.snapshots import latest_snapshot
from driftless.sources.catalog import in_partitions

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def folder(data_dirs):
    return data_dirs["sf0.001"]


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_keyed_comparison_uses_single_join_and_prunes_unshared_columns(
    spark, folder, plan_of
):
    plan = plan_of(comparisons.classify_changes(spark, folder))
    assert (plan.count("Join"), plan.count("Exchange"), plan.count("FileScan")) == (
        1,
        2,
        2,
    )
    assert not re.search("row_version|badge_code|review_state", plan)


def test_keyless_comparison_uses_single_shuffle_with_partial_aggregation(
    spark, folder, plan_of
):
    plan = plan_of(keyless.keyless_changes(spark, folder))
    assert (
        plan.count("Join"),
        plan.count("Exchange"),
        plan.count("HashAggregate"),
    ) == (0, 1, 2)
    assert not re.search("terminal|pay_batch", plan)


def test_filters_are_pushed_down_to_file_scan(spark, folder, plan_of):
    latest_df = latest_snapshot(Tables(spark, folder)["roster_snapshots"])
    assert "EqualTo(snapshot_date," in plan_of(latest_df)
    updates_df = comparisons.filter_changes(spark, folder)
    assert re.search(r"PartitionFilters: \[[^]]*= update", plan_of(updates_df))


def test_only_invalid_keys_use_sort_aggregate(spark, folder, plan_of):
    tables = Tables(spark, folder)
    source = latest_snapshot(tables["roster_snapshots"])
    replica = tables["roster_replica"]
    plan = plan_of(
        classify_changes(source, replica, ROSTER_KEY, broken_keys="set_aside")
    )
    join_plan, aggregate_plan = plan.split("SortAggregate", 1)
    assert ("FullOuter" in join_plan, join_plan.count("LeftAnti")) == (True, 2)
    assert aggregate_plan.count("LeftSemi") == 2


def test_partition_pruning_uses_typed_literals(spark, folder, plan_of):
    df = spark.range(3).selectExpr("id", "DATE '2025-03-01' + INT(id) AS day")
    table_name = Tables(spark, folder).register_rows("days", df, ["id"], ["day"])
    partition_specs = [{"day": day} for day in ("2025-03-01", "2025-03-02", None)]
    plan = plan_of(in_partitions(table_name.open(spark).read(), partition_specs))
    assert re.search(
        r"PartitionFilters: \[\(day#\d+ IN \(2025-03-01,2025-03-02\) OR isnull", plan
    )


def test_bucketed_tables_need_no_shuffle_after_sync(spark, folder, plan_of):
    tables = Tables(spark, folder)
    bucketed_tables = []
    for name in ("staff_source", "staff_replica"):
        bucketed_table = CatalogTable(
            spark, tables.new_catalog_name(name).qualified(spark)
        )
        bucketed_table.create(
            tables.schema(name), tables.work.new_path(name), STAFF_KEY, buckets=4
        )
        bucketed_table.replace(tables[name])
        bucketed_tables.append(bucketed_table)
    source, replica = bucketed_tables
    assert Sync(source.name, replica).run().counts.total
    changes = classify_changes(source.read(), replica.read(), STAFF_KEY)
    assert "Exchange" not in plan_of(changes)
    assert changes.isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        keyless.assign_surrogate_ids,
        keyless.pair_keyless_edits,
        rosters.flapping_keys,
        rosters.preflight_raw_extracts,
        audits.learn_key_change_matches,
        runs.run_outages,
        runs.run_overlaps,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, folder, plan_of, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", plan_of(job(spark, folder))
    )
