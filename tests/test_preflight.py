"""Tests for predicting sync outcomes from raw extracts: edge cases, hot keys and shuffle volume."""

import pytest

from driftless.operators import lookup
from driftless.operators.key_quality import preflight_raw_extracts
from tests.support import bag, shuffled_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=[1, 10**9], ids=["hot_keys", "no_hot_keys"])
def outcomes(request, monkeypatch):
    """Return a function that predicts (rc, inserts, updates, deletes) per (key, value) snapshot."""
    monkeypatch.setattr(lookup, "MIN_HOT_ROWS", request.param)

    def predict(extracts, destination):
        rows = [
            (snapshot_date, *row)
            for snapshot_date, extract in extracts.items()
            for row in extract
        ]
        snapshots = table("snapshot_date int, k string, v int", *rows)
        result = preflight_raw_extracts(
            snapshots, table("k string, v int", *destination), ["k"]
        )
        return {row[0]: row[1:] for row in result.collect()}

    return predict


def test_handles_nulls_duplicates_and_conflicting_versions(outcomes):
    destination = [("a", 1), ("b", None)]
    extracts = {
        1: destination * 2,
        2: [("a", 2), ("a", 2), ("c", None), (None, 1), (None, 1)],
        3: [("a", 1), ("a", 2)],
        4: [("c", 1), ("c", 1)],
        5: [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1), ("c", 2)],
        6: [(None, None)],
        None: [("a", None), ("", 1)],
    }
    assert outcomes(extracts, destination) == {
        1: (0, 0, 0, 0),
        2: (0, 1, 1, 1),
        3: (-3, 0, 0, 0),
        4: (-3, 0, 0, 0),
        5: (0, 0, 1, 0),
        6: (0, 0, 0, 2),
        None: (0, 1, 1, 1),
    }


def test_handles_duplicate_and_null_destination_keys(outcomes):
    destination = [("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1)]
    extracts = {
        1: [("a", 1), ("b", 2)],
        2: [("a", 2), (None, 2)],
        3: [("b", 1), ("b", 3)],
    }
    assert outcomes(extracts, destination) == {
        1: (0, 0, 0, 1),
        2: (0, 0, 3, 2),
        3: (-3, 0, 0, 0),
    }


def test_handles_empty_tables(outcomes):
    assert outcomes({}, [("a", 1)]) == {}
    assert outcomes({1: [("a", 1)]}, []) == {1: (0, 1, 0, 0)}


def test_each_row_is_shuffled_once(spark):
    ids = spark.range(60_000, numPartitions=4)
    extracts = ids.selectExpr("id % 3 AS snapshot_date", "id DIV 3 AS k", "id % 3 AS v")
    destination = spark.range(100, 20_010, numPartitions=2).selectExpr(
        "id AS k", "0L AS v"
    )
    with shuffled_rows(spark) as shuffle_counts:
        result = bag(preflight_raw_extracts(extracts, destination, ["k"]))
    assert result == bag(
        [(0, 0, 100, 0, 10), (1, 0, 100, 19_900, 10), (2, 0, 100, 19_900, 10)]
    )
    assert max(shuffle_counts) == 60_000 + 19_910
    assert sum(shuffle_counts) < 1.1 * max(shuffle_counts)


def test_hot_key_is_aggregated_before_shuffle(spark):
    extracts = spark.range(30_000).selectExpr(
        "1 AS snapshot_date", "least(id, 100) AS k", "0 AS v"
    )
    with shuffled_rows(spark) as shuffle_counts:
        result = bag(
            preflight_raw_extracts(extracts, table("k bigint, v int", (100, 1)), ["k"])
        )
    assert result == bag([(1, 0, 100, 1, 0)])
    assert sum(shuffle_counts) < 3000
