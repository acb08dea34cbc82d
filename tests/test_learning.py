"""Tests for the ML models: no leakage of data unavailable at prediction time, and record matching."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from driftless.learning.failures import predict_failure_risk
from driftless.learning.matches import match_changed_keys
from driftless.learning.volume import flag_unusual_volumes
from driftless.monitoring.run_log import DESTINATION_COLUMNS

CUTOFF = date(2025, 3, 1)


@pytest.fixture
def log(spark, data_dirs):
    return spark.read.parquet(f"{data_dirs['sf0.001']}/sync_runs.parquet")


def predictions(predictions_df, column):
    return dict(predictions_df.select("run_id", column).collect())


def test_expected_volume_has_no_target_leakage(log):
    inflated_log = log.withColumn(
        "inserts", F.expr(f"IF(started_at < '{CUTOFF}', inserts, 9999999)")
    )
    baseline_df, inflated_df = (
        flag_unusual_volumes(runs, CUTOFF) for runs in (log, inflated_log)
    )
    assert predictions(inflated_df, "expected_volume") == predictions(
        baseline_df, "expected_volume"
    )
    assert all(predictions(inflated_df, "unusual").values())


def test_predicts_volume_for_unseen_destination(log):
    renamed_log = log.withColumn(
        "to_table", F.expr(f"IF(started_at < '{CUTOFF}', to_table, 'new')")
    )
    assert (
        min(
            predictions(
                flag_unusual_volumes(renamed_log, CUTOFF), "expected_volume"
            ).values()
        )
        > 0
    )


def test_failure_risk_does_not_leak_future_outcomes(log):
    failures_start = "TIMESTAMP_NTZ '2025-03-08 00:00:00'"
    failing_log = log.withColumn(
        "rc", F.expr(f"IF(started_at < {failures_start}, rc, -4)")
    )
    baseline_risks = predictions(predict_failure_risk(log, CUTOFF), "risk")
    failing_risks = predictions(predict_failure_risk(failing_log, CUTOFF), "risk")
    later_runs = log.filter(f"started_at >= {failures_start}").groupBy(
        DESTINATION_COLUMNS
    )
    boundary_runs = later_runs.agg(
        F.min_by("run_id", "started_at"), F.max_by("run_id", "started_at")
    )
    for *_, first_run, last_run in boundary_runs.collect():
        assert failing_risks[first_run] == pytest.approx(baseline_risks[first_run])
        assert failing_risks[last_run] != pytest.approx(baseline_risks[last_run])


def test_common_name_causes_no_false_or_missed_matches(spark):
    # Synthetic records; a third of them share the same name and town.
    people = spark.range(900).selectExpr(
        "id",
        "IF(id % 3 = 0, 'Kim', 'name ' || id) AS name",
        "IF(id % 3 = 0, 'Here', 'town ' || id % 50) AS town",
        "'phone ' || id AS phone",
        "'born ' || id % 400 AS born",
    )
    column_updates = {"id": F.col("id") + 5000, "town": F.lit("moved")}
    rekeyed_df = people.filter("id < 30").withColumns(column_updates)
    source = people.filter("id >= 90").union(rekeyed_df)
    matches = match_changed_keys(
        source, people.filter("id < 800"), "id", people.columns[1:]
    )
    expected = {old_id: old_id + 5000 if old_id < 30 else None for old_id in range(90)}
    assert dict(matches.select("old_id", "new_id").collect()) == expected


def test_disambiguates_similar_records_by_secondary_columns(spark):
    # Synthetic records; each group of four shares a name and town.
    people = spark.range(800).selectExpr(
        "id",
        "'name ' || id DIV 4 AS name",
        "'town ' || id DIV 4 AS town",
        "id DIV 2 AS salary",
        "id % 2 AS grade",
    )
    source = people.withColumn("id", F.expr("IF(id < 6, id + 5000, id)"))
    matches = match_changed_keys(
        source, people, "id", ["name", "town"], ["salary", "grade"]
    )
    assert dict(matches.select("old_id", "new_id").collect()) == {
        n: n + 5000 for n in range(6)
    }
