"""Tests for summaries and snapshot histories on inputs larger than the job tables."""

import random
from datetime import date, timedelta

import pytest

from driftless.operators import estimates, key_quality, snapshots
from driftless.operators.summaries import drifted_rows, locate_drift_ranges
from tests.support import bag, table

pytestmark = pytest.mark.usefixtures("spark")


def test_snapshots_can_be_restored_from_long_history():
    rng = random.Random(3)
    snapshot_dates = [date(2024, 1, 1) + timedelta(days=2 * i) for i in range(140)]
    rows = [(day, "a") for day in snapshot_dates]
    rows += [
        (day, v) for day in snapshot_dates for v in (None, "b") if rng.random() < 0.7
    ]
    history_df = snapshots.snapshot_history(
        table("snapshot_date date, v string", *rows, *rows[:9])
    )
    assert bag(history_df.filter("v = 'a'")) == bag(
        [("a", snapshot_dates[0], None, 140)]
    )
    assert sum(row.nights for row in history_df.collect()) == len(rows)
    for restore_date in [snapshot_dates[i] for i in (0, 63, 64, 127, 128, 139)]:
        expected = [(v,) for day, v in rows if day == restore_date]
        assert bag(snapshots.restore_snapshot(history_df, restore_date)) == bag(
            expected
        )


def test_sketches_stay_small_and_accurate_at_capacity(spark):
    source = spark.range(2_000_000)
    replica = spark.range(300_000, 2_100_000)
    estimated_counts = estimates.estimate_change_counts(source, replica).first()
    assert list(estimated_counts) == pytest.approx(
        [2_000_000, 1_800_000, 300_000, 100_000], abs=21_000
    )
    assert (
        sum(len(row.sketch) for row in estimates.sketch_rows(source).collect())
        < 4 * 2**20
    )


def test_key_discovery_is_exact_at_uniqueness_threshold_on_large_table(spark):
    df = spark.range(1_100_000).selectExpr(
        "least(id, 1088999) AS just_enough",
        "least(id, 1088998) AS one_short",
        "id % 20000 AS part",
    )
    assert bag(key_quality.discover_natural_keys(df)) == bag(
        [
            ("just_enough", 1, 1_089_000, False, 0),
            ("one_short,part", 2, 1_100_000, True, 0),
        ]
    )


def test_bloom_filter_uses_four_bytes_per_row(spark):
    bloom_filter = estimates.BloomSummary.of(spark.range(100_000))
    assert 16 * bloom_filter.words.count() <= 4 * 100_000 + 4096
    flagged_df = bloom_filter.flag_new(spark.range(200_000))
    assert flagged_df.filter("id < 100000 AND surely_new").isEmpty()
    assert flagged_df.filter("id >= 100000 AND NOT surely_new").count() < 1000


def test_filter_drifted_groups_drops_matching_groups(work):
    matching_rows = [(1, "a"), (1, None)]
    source = table(
        "g int, v string", *matching_rows, (2, "b"), (2, "b"), (None, "moved")
    )
    replica = table(
        "g int, v string", *reversed(matching_rows), (2, "c"), (2, "c"), (3, "moved")
    )
    drifted_dfs = drifted_rows(source, replica, source.schema.fields, "g", work)
    assert list(map(bag, drifted_dfs)) == [
        bag(source) - bag(matching_rows),
        bag(replica) - bag(matching_rows),
    ]


def test_locate_drift_ranges_isolates_single_drifted_key(spark):
    source = spark.range(-5000, 5000).selectExpr("id", "id % 7 AS v")
    replica = source.selectExpr("id", "IF(id = -1, NULL, v) AS v")
    ranges_df = locate_drift_ranges(source, replica, "id", [1000, 100, 1])
    assert bag(ranges_df) == bag(
        [(1000, -1, 1000, 1000), (100, -1, 100, 100), (1, -1, 1, 1)]
    )
    with pytest.raises(ValueError, match="must divide"):
        locate_drift_ranges(source, replica, "id", [100, 30])
