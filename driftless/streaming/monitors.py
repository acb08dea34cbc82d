"""Streaming monitoring reports. Late-arriving messages are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from driftless.functions.names import quote_all
from driftless.monitoring.run_log import DESTINATION_COLUMNS, succeeded
from driftless.operators.feed import SEQUENCE_COL
from driftless.operators.lookup import skew_aware_join
from driftless.outcome import DELETE, INSERT
from driftless.sources.folders import FolderTable
from driftless.streaming.sink import upsert, create_merge_writer
from driftless.workspace import Workspace

STATUS_SCHEMA = """
    to_db string, to_schema string, to_table string,
    last_success_at timestamp_ntz, failures_since bigint, alert boolean
"""


def reconcile_streams(
    source_df: DataFrame,
    replica_df: DataFrame,
    columns: Sequence[str],
    table: FolderTable,
) -> DataStreamWriter:
    """Maintain a table of rows whose counts differ between two streams, with both counts.

    Counts are held in streaming state, so the cost of a batch depends on its size plus the
    number of unresolved mismatches.
    """

    def tag_origin(stream_df: DataFrame, is_source: bool) -> DataFrame:
        return stream_df.select(F.struct(*quote_all(columns)), F.lit(is_source)).toDF(
            "row", "is_source"
        )

    counts_df = (
        tag_origin(source_df, True)
        .union(tag_origin(replica_df, False))
        .groupBy("row")
        .agg(
            F.count_if("is_source").alias("source_copies"),
            F.count_if(~F.col("is_source")).alias("replica_copies"),
        )
        .select("row.*", "source_copies", "replica_copies")
    )
    table.ensure(counts_df.schema)

    def merge_batch(
        batch_df: DataFrame, txn_table: FolderTable, workspace: Workspace
    ) -> None:
        txn_table.replace(
            upsert(txn_table.read(), batch_df, columns).filter(
                "source_copies != replica_copies"
            )
        )

    return create_merge_writer(counts_df, table, merge_batch, "update")


def track_change_rates(
    feed: DataFrame, table: FolderTable, late_after: timedelta = timedelta(minutes=10)
) -> DataStreamWriter:
    """Maintain hourly counts of changes, and of those published more than ``late_after`` late.

    Duplicates can arrive arbitrarily late, so every ``change_seq`` is kept in streaming state.
    """
    op = F.col("op")
    delay = F.col("published_at") - F.col("changed_at")
    is_late = (delay > F.lit(late_after)).alias("is_late")
    changes_df = feed.select(SEQUENCE_COL, "op", "changed_at", is_late)
    # Build the hour from its components because date_trunc converts via the session time zone.
    time_parts = [extract("changed_at") for extract in (F.year, F.month, F.day, F.hour)]
    hour_start = F.make_timestamp_ntz(*time_parts, F.lit(0), F.lit(0))
    hourly_df = (
        changes_df.dropDuplicates([SEQUENCE_COL])
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count_if(op == INSERT).alias("inserts"),
            F.count_if(~op.isin(INSERT, DELETE)).alias("updates"),
            F.count_if(op == DELETE).alias("deletes"),
            F.count_if("is_late").alias("late_changes"),
        )
    )
    table.ensure(hourly_df.schema)

    def merge_batch(
        batch_df: DataFrame, txn_table: FolderTable, workspace: Workspace
    ) -> None:
        txn_table.replace(upsert(txn_table.read(), batch_df, ["hour_start"]))

    return create_merge_writer(hourly_df, table, merge_batch, "update")


def track_freshness(
    runs: DataFrame, table: FolderTable, alert_from: int = 2
) -> DataStreamWriter:
    """Maintain each destination's last success time, failure count since then and alert flag.

    A late-arriving success resolves only the failures that precede it, so a running count is not
    enough. Unresolved failures are stored as rows in ``<table>_open_failures``.
    """
    failure_columns = [*DESTINATION_COLUMNS, "run_id", "started_at"]
    table.ensure(StructType.fromDDL(STATUS_SCHEMA))
    table.companion("open_failures").ensure(runs.select(failure_columns).schema)

    def merge_batch(
        batch_df: DataFrame, txn_table: FolderTable, workspace: Workspace
    ) -> None:
        successes_df = batch_df.select(
            *DESTINATION_COLUMNS, F.when(succeeded(), F.col("started_at"))
        )
        last_success = (
            txn_table.read()
            .select(*DESTINATION_COLUMNS, "last_success_at")
            .union(successes_df)
        )
        last_success = last_success.groupBy(DESTINATION_COLUMNS).agg(
            F.max("last_success_at").alias("last_success_at")
        )
        last_success = workspace.store_counted(last_success, "successes")

        failures_table = txn_table.companion("open_failures")
        failures_df = failures_table.read().union(
            batch_df.filter(~succeeded()).select(failure_columns)
        )
        is_open = F.isnull("last_success_at") | (
            F.col("started_at") > F.col("last_success_at")
        )
        open_failures_df = skew_aware_join(
            failures_df, last_success, DESTINATION_COLUMNS
        ).filter(is_open)
        failures_table.replace(open_failures_df.dropDuplicates(["run_id"]))

        failure_count = F.coalesce("count", F.lit(0))
        counts_df = failures_table.read().groupBy(DESTINATION_COLUMNS).count()
        status_df = last_success.rows.join(counts_df, DESTINATION_COLUMNS, "left")
        txn_table.replace(
            status_df.withColumns(
                {"failures_since": failure_count, "alert": failure_count >= alert_from}
            )
        )

    return create_merge_writer(runs.select(*failure_columns, "rc"), table, merge_batch)
