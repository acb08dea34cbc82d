"""Run log reports on health, outages, concurrency and delete caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftless.monitoring.run_log import (
    DESTINATION_COLUMNS,
    distinct_runs,
    rows_written,
    explode_interval_events,
    succeeded,
)
from driftless.operators.lookup import skew_aware_join, split_off_hot_keys
from driftless.operators.ordering import running_totals
from driftless.outcome import RETURN_CODES, Status
from driftless.workspace import Workspace

# Maps each logged return code to its column in the health report.
OUTCOME_COLUMNS = {
    0: "succeeded",
    -1: "no_key",
    -2: "not_compared_or_capped",
    -3: "rolled_back",
    -4: "empty_source",
}


def summarise_run_health(run_log: DataFrame) -> DataFrame:
    """Aggregate run outcomes and the ratio of rows written to source rows, per database and day."""
    runs = distinct_runs(
        run_log,
        "to_db",
        F.col("started_at").cast("date").alias("run_date"),
        "rc",
        "source_rows",
        F.when(succeeded(), rows_written()).otherwise(0).alias("written"),
    )
    rc = F.col("rc")
    is_nonempty_success = succeeded() & (F.col("source_rows") > 0)
    written, read = (
        F.sum(F.when(is_nonempty_success, F.col(name)))
        for name in ("written", "source_rows")
    )
    return runs.groupBy("to_db", "run_date").agg(
        F.count("*").alias("runs"),
        *[F.count_if(rc == code).alias(name) for code, name in OUTCOME_COLUMNS.items()],
        F.count_if(rc.isNull() | ~rc.isin(*OUTCOME_COLUMNS)).alias("unreported"),
        F.sum("written").alias("rows_written"),
        (written / read).alias("write_share"),
    )


def run_outages(run_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs per destination, with its recovery time."""
    workspace = Workspace(run_log.sparkSession)
    # Break ties on rc so both sorts agree even if a run is logged with two different outcomes.
    order_by = ["started_at", "run_id", "rc"]
    # Materialise first, or computing the range bounds would sort the whole log a second time.
    filtered_log = workspace.store(
        _drop_routine_successes(run_log, order_by), "relevant"
    )
    runs = distinct_runs(filtered_log, *DESTINATION_COLUMNS, "started_at", "rc")
    success_flag = succeeded().cast("int")
    with_totals = running_totals(
        runs, DESTINATION_COLUMNS, order_by, workspace, {"successes": success_flag}
    )
    # Gaps and islands: a streak and the success that ends it share a count of prior successes.
    streaks = with_totals.groupBy(
        *DESTINATION_COLUMNS, F.col("successes") - success_flag
    ).agg(
        F.min(F.struct("started_at", "run_id", "rc")).alias("first"),
        F.count_if(~succeeded()).alias("failed_runs"),
        F.max(F.when(succeeded(), F.col("started_at"))).alias("recovered_at"),
    )
    return streaks.filter("failed_runs > 0").select(
        F.col("first.run_id").alias("first_run_id"),
        *DESTINATION_COLUMNS,
        F.col("first.rc").alias("first_rc"),
        F.col("first.started_at").alias("began_at"),
        "failed_runs",
        "recovered_at",
    )


def _drop_routine_successes(run_log: DataFrame, order_by: list[str]) -> DataFrame:
    """Drop successful runs that do not follow a failure, which make up most of a healthy log.

    Hot-key destinations are left unfiltered because they have too many runs for one task to sort.
    """
    entries = run_log.select("run_id", *DESTINATION_COLUMNS, "started_at", "rc")
    regular_df, hot_df = split_off_hot_keys(entries, DESTINATION_COLUMNS)
    window = Window.partitionBy(DESTINATION_COLUMNS).orderBy(order_by)
    is_routine = succeeded() & F.lag(succeeded(), default=True).over(window)
    filtered_df = (
        regular_df.withColumn("is_routine", is_routine)
        .filter("NOT is_routine")
        .drop("is_routine")
    )
    return filtered_df if hot_df is None else filtered_df.union(hot_df)


def run_overlaps(run_log: DataFrame) -> DataFrame:
    """For each run with a positive duration, count the overlapping runs in the same database.

    The count is the runs that start before it finishes, minus those that finish by its start,
    minus the run itself. Both terms are running totals per database, which avoids a self-join.
    """
    timed_runs = run_log.filter(F.col("finished_at") > F.col("started_at"))
    rolled_back = (
        F.col("rc").eqNullSafe(RETURN_CODES[Status.WRITE_FAILED]).alias("rolled_back")
    )
    runs = distinct_runs(timed_runs, "to_db", "started_at", "finished_at", rolled_back)
    run_cols = ["run_id", "to_db", "rolled_back"]
    events = runs.select(
        *run_cols, explode_interval_events("started_at", "finished_at")
    )
    is_start = F.col("is_start")
    counts = {"starts": is_start.cast("int"), "finishes": (~is_start).cast("int")}
    # Finishes sort before starts at equal timestamps, so back-to-back runs do not overlap.
    order_by = ["at", "is_start", "run_id"]
    timeline = running_totals(
        events, ["to_db"], order_by, Workspace(run_log.sparkSession), counts
    )
    overlap_count = (
        F.sum(F.when(is_start, -F.col("finishes")).otherwise(F.col("starts"))) - 1
    )
    per_run = timeline.groupBy(run_cols).agg(overlap_count.alias("overlapping"))
    return per_run.select("run_id", "to_db", "overlapping", "rolled_back")


def suggest_delete_caps(
    run_log: DataFrame, min_runs: int = 20, headroom: int = 2
) -> DataFrame:
    """Suggest a delete cap per keyed destination: ``headroom`` times its p95 delete count."""
    eligible_runs = run_log.filter(
        (F.col("sync_mode") == "keyed") & succeeded() & F.isnotnull("deletes")
    )
    runs = distinct_runs(
        eligible_runs, *DESTINATION_COLUMNS, F.col("deletes").cast("bigint")
    )
    caps = runs.groupBy(DESTINATION_COLUMNS).agg(
        F.count("*").alias("runs"),
        F.max("deletes").alias("max_deletes"),
        F.percentile_approx("deletes", 0.95, accuracy=1000).alias("p95_deletes"),
    )
    caps = caps.filter(F.col("runs") >= min_runs)
    caps = caps.withColumn("suggested_cap", F.col("p95_deletes") * headroom)
    stored_caps = Workspace(run_log.sparkSession).store_counted(caps, "caps")
    over_cap_run_id = F.when(F.col("deletes") > F.col("suggested_cap"), F.col("run_id"))
    grouped = skew_aware_join(
        eligible_runs, stored_caps, DESTINATION_COLUMNS, rows_per_key="runs"
    ).groupBy(caps.columns)
    return grouped.agg(F.count_distinct(over_cap_run_id).alias("would_refuse"))
