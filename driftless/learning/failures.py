"""Predict the probability that a sync run fails, using features available at its start time.

Rejections tend to persist until their cause is fixed, and rollbacks are caused by contention. The
logistic regression therefore uses the destination's last known outcome, its historical failure
rates and the number of concurrent runs in its database.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.functions.equality import any_of
from driftless.monitoring.run_log import (
    DESTINATION_COLUMNS,
    distinct_runs,
    explode_interval_events,
    succeeded,
)
from driftless.operators.ordering import running_totals
from driftless.outcome import RETURN_CODES, Status
from driftless.workspace import Workspace

# A run that has not finished within this timeout no longer counts as active.
STALE_RUN_TIMEOUT = timedelta(minutes=15)

# Pseudo-counts that smooth the failure rates of destinations with little history.
PRIOR_FAILURES = 0.5
PRIOR_RUNS = 20

# Cap on the concurrency feature; additional concurrent runs barely increase the risk.
SATURATING_RUNS = 3

REJECTION_STATUSES = (Status.NO_KEY, Status.NOT_COMPARABLE, Status.EMPTY)


def risk_features(log: DataFrame, work: Workspace) -> DataFrame:
    """Return each run's ``failed`` label and the ``features`` known strictly before it started."""
    known_at = F.when(
        F.isnotnull("finished_at"), F.greatest("started_at", "finished_at")
    )
    # Hashes sort much faster than strings, and a rare collision only adds noise to a feature.
    hashed_keys = F.xxhash64(*DESTINATION_COLUMNS).alias("destination"), F.xxhash64(
        "to_db"
    ).alias("database")
    runs = distinct_runs(
        log, *hashed_keys, "started_at", "rc", known_at.alias("known_at")
    )
    runs = work.store(runs, "runs")
    enriched = _add_run_history(runs, work).join(
        _add_concurrent_run_count(runs, work), "run_id"
    )

    def smoothed_log_rate(name: str) -> Column:
        return F.log((F.col(name) + PRIOR_FAILURES) / (F.col("outcomes") + PRIOR_RUNS))

    last_rc = F.col("last.rc")
    features = F.array(
        any_of(
            last_rc.eqNullSafe(RETURN_CODES[status]) for status in REJECTION_STATUSES
        ).cast("double"),
        # This return code also covers an exceeded cap, which clears sooner than other rejections.
        last_rc.eqNullSafe(RETURN_CODES[Status.NOT_COMPARABLE]).cast("double"),
        smoothed_log_rate("rollbacks"),
        smoothed_log_rate("failures"),
        F.least("under_way", F.lit(SATURATING_RUNS)).cast("double"),
    )
    return enriched.select(
        "run_id",
        "started_at",
        "known_at",
        (~succeeded()).alias("failed"),
        features.alias("features"),
    )


def _add_run_history(runs: DataFrame, work: Workspace) -> DataFrame:
    """Add the destination's outcome counts and latest outcome as of each run's start."""
    is_outcome = F.col("is_end")
    outcome_flags = {
        "outcomes": is_outcome,
        "failures": is_outcome & ~succeeded(),
        "rollbacks": is_outcome
        & F.col("rc").eqNullSafe(RETURN_CODES[Status.WRITE_FAILED]),
    }
    last_outcome = F.when(is_outcome, F.struct("at", "run_id", "rc"))
    events = runs.select("*", explode_interval_events("started_at", "known_at")).filter(
        "at IS NOT NULL"
    )
    counts = {name: flag.cast("int") for name, flag in outcome_flags.items()}
    return _running_totals_at_start(
        events, "destination", work, counts, {"last": last_outcome}
    )


def _add_concurrent_run_count(runs: DataFrame, work: Workspace) -> DataFrame:
    """Count the other runs active in the same database at each run's start, as ``under_way``."""
    released_at = F.least("known_at", F.col("started_at") + F.lit(STALE_RUN_TIMEOUT))
    intervals = runs.withColumn("released_at", released_at)
    events = intervals.select(
        "run_id", "database", explode_interval_events("started_at", "released_at")
    )
    deltas = {"running": F.when(F.col("is_start"), 1).otherwise(-1)}
    active_counts = _running_totals_at_start(events, "database", work, deltas)
    return active_counts.select("run_id", (F.col("running") - 1).alias("under_way"))


def _running_totals_at_start(
    events: DataFrame, partition_col: str, work: Workspace, *totals: dict[str, Column]
) -> DataFrame:
    """Return running totals at each start event, excluding end events with the same timestamp."""
    events = events.withColumn("is_end", ~F.col("is_start"))
    order_cols = ["at", "is_end", "run_id"]
    return running_totals(events, [partition_col], order_cols, work, *totals).filter(
        "is_start"
    )


def predict_failure_risk(log: DataFrame, cutoff: date) -> DataFrame:
    """Train on the runs before ``cutoff`` and predict ``risk`` for runs starting on or after it.

    Runs still in progress at the cutoff are excluded from training to avoid label leakage.
    """
    work = Workspace(log.sparkSession)
    is_test = F.col("started_at").cast("date") >= cutoff
    is_train = F.coalesce("known_at", "started_at").cast("date") < cutoff
    runs, metrics = work.store_measured(
        risk_features(log, work),
        "features",
        examples=F.count_if(is_train),
        failures=F.count_if(is_train & F.col("failed")),
    )
    if 0 < metrics["failures"] < metrics["examples"]:
        risk = _fit_risk_model(runs.filter(is_train))
    else:
        risk = F.lit(
            (metrics["failures"] + PRIOR_FAILURES) / (metrics["examples"] + PRIOR_RUNS)
        )
    return runs.filter(is_test).select("run_id", "failed", risk.alias("risk"))


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression over ``features``."""
    labelled = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("failed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(labelled)
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
