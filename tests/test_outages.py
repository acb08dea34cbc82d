"""Streaks of failed runs: odd log entries, hot destinations and the rows shuffled."""

import pytest

from driftless.monitoring.reports import run_outages
from driftless.operators import lookup
from tests.support import bag, shuffled_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")

LOG_ENTRY_SCHEMA = "run_id bigint, to_table string, started_at int, rc int"


def outages(entries):
    """Each outage as (first run, table, first rc, start, failed runs, recovery)."""
    log = entries.selectExpr("*", "'db' AS to_db", "'schema' AS to_schema")
    return bag(run_outages(log).drop("to_db", "to_schema"))


@pytest.mark.parametrize("min_hot_rows", [1, 10, 10**9])
def test_nulls_ties_and_repeated_entries(monkeypatch, min_hot_rows):
    monkeypatch.setattr(lookup, "MIN_HOT_ROWS", min_hot_rows)
    codes = [0, 0, -3, None, 0, 0, 0, 7, 0, -1]
    logged_twice = [(i, "t", i // 2, rc) for i, rc in enumerate(codes)] * 2
    unnamed = [(22, None, None, None), (21, None, 1, -2), (20, None, 2, 0)]
    undated = [(30, "u", None, -4), (31, "u", None, 0), (32, "u", 5, 0)]
    healthy = [(40, "T", 1, 0), (41, "T", 2, 0)]
    assert outages(
        table(LOG_ENTRY_SCHEMA, *logged_twice, *unnamed, *undated, *healthy)
    ) == bag(
        [
            (2, "t", -3, 1, 2, 2),
            (7, "t", 7, 3, 1, 4),
            (9, "t", -1, 4, 1, None),
            (22, None, None, None, 2, 2),
            (30, "u", -4, None, 1, None),
        ]
    )


def test_empty_and_healthy_logs_have_no_outages():
    assert not outages(table(LOG_ENTRY_SCHEMA))
    assert not outages(table(LOG_ENTRY_SCHEMA, (1, "t", 1, 0)))


def test_routine_successes_are_shuffled_once(spark):
    entries = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS run_id",
        "id DIV 200 AS to_table",
        "id AS started_at",
        "INT(id % 200 = 9) AS rc",
    )
    with shuffled_rows(spark) as shuffled:
        found = outages(entries)
    assert found == bag((i, i // 200, 1, i, 1, i + 1) for i in range(9, 20_000, 200))
    assert sum(shuffled) < 1.2 * 20_000


def test_a_run_logged_again_and_again_shrinks_before_the_shuffle(spark):
    entries = spark.range(20_000, numPartitions=4).selectExpr(
        "least(id, 2) AS run_id", "'t' AS to_table", "0 AS started_at", "-3 AS rc"
    )
    with shuffled_rows(spark) as shuffled:
        found = outages(entries)
    assert found == bag([(0, "t", -3, 0, 3, None)])
    assert sum(shuffled) < 200
