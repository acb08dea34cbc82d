"""Run log schema and helpers. The log has one row per sync call, but may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DESTINATION_COLUMNS = ["to_db", "to_schema", "to_table"]

RUN_LOG_SCHEMA = """
    run_id bigint, from_db string, from_schema string, from_table string,
    to_db string, to_schema string, to_table string, sync_mode string, max_deletes_allowed int,
    started_at timestamp_ntz, finished_at timestamp_ntz, source_rows bigint,
    rc int, msg string, updates int, inserts int, deletes int
"""


def distinct_runs(run_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on ``run_id`` and ``columns``. Only these columns are read and shuffled."""
    return run_log.select("run_id", *columns).distinct()


def succeeded() -> Column:
    """Return a null-safe success condition. A run with no return code counts as failed."""
    return F.col("rc").eqNullSafe(0)


def rows_written() -> Column:
    """Sum inserts, updates and deletes, with nulls as 0. Only meaningful for successful runs."""
    inserts, updates, deletes = (
        F.zeroifnull(name).cast("bigint") for name in ("inserts", "updates", "deletes")
    )
    return inserts + updates + deletes


def explode_interval_events(start_col: str, end_col: str) -> Column:
    """Explode an interval into start and end events with the columns ``at`` and ``is_start``."""
    start = F.struct(F.col(start_col).alias("at"), F.lit(True).alias("is_start"))
    end = F.struct(F.col(end_col).alias("at"), F.lit(False).alias("is_start"))
    return F.inline(F.array(start, end))
