"""Reports and forecasts based on the sync run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftless.jobs.tables import Tables
from driftless.learning.failures import predict_failure_risk
from driftless.learning.volume import flag_unusual_volumes
from driftless.monitoring import reports

# Models are trained on runs before this date and score the remaining runs.
TRAINING_CUTOFF = date(2025, 3, 1)


def _load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["sync_runs"]


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run outcomes and rows written per database and day.

    A rising share of rows written means that syncing is losing its advantage over a full reload.
    """
    return reports.summarise_run_health(_load_run_log(spark, data_dir))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive sync failures for each destination.

    The replica is stale during an outage. A null ``recovered_at`` means the outage is ongoing.
    """
    return reports.run_outages(_load_run_log(spark, data_dir))


def run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the number of other concurrent runs in the same database.

    Rollbacks that correlate with high concurrency indicate a scheduling problem.
    """
    return reports.run_overlaps(_load_run_log(spark, data_dir))


def suggest_delete_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a delete cap per keyed destination and count the past runs it would have rejected.

    A good cap rejects truncated extracts without blocking normal runs.
    """
    return reports.suggest_delete_caps(_load_run_log(spark, data_dir))


def learn_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the change volume of recent runs from earlier ones and flag runs far above it.

    A run can succeed and still rewrite far more rows than it should.
    """
    return flag_unusual_volumes(_load_run_log(spark, data_dir), TRAINING_CUTOFF)


def learn_run_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of recent runs from features known at their start time.

    High-risk runs can be monitored or rescheduled.
    """
    return predict_failure_risk(_load_run_log(spark, data_dir), TRAINING_CUTOFF)
