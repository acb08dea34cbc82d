"""Exactly-once delivery of micro-batches into a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from driftless.functions.names import quote_all
from driftless.sources.folders import FolderTable
from driftless.workspace import Workspace

BatchMerge = Callable[[DataFrame, FolderTable, Workspace], None]


def create_merge_writer(
    stream_df: DataFrame,
    table: FolderTable,
    merge_batch: BatchMerge,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that merges each batch into ``table``. The caller triggers and starts it.

    Writes made by ``merge_batch`` are committed atomically with the batch ID. When Spark replays
    the last batch after a restart, the ID shows whether it was already committed. The checkpoint
    is stored alongside the table because the two are only valid together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batch_id = table.version.notes.get("batch_id", -1)
        if batch_id < committed_batch_id:
            raise RuntimeError(
                f"The checkpoint of {table.name} is older than the table"
            )
        if batch_id == committed_batch_id:
            # Force evaluation: stateful operators only save state for batches that are evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        workspace = Workspace(table.spark)
        with table.transaction() as txn_table:
            merge_batch(batch_df, txn_table, workspace)
            txn_table.note(batch_id=batch_id)
        workspace.clear()

    checkpoint_path = f"{table.releases.root}/{table.name}/checkpoint"
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted by key, using null-safe key matching.

    ``updates_df`` is read only once, as required for the output of a stateful operator.
    """
    row_struct = F.struct(*quote_all(target_df.columns)).alias("row")
    combined_df = target_df.select(row_struct, F.lit(0).alias("rank")).union(
        updates_df.select(row_struct, F.lit(1))
    )
    grouped = combined_df.groupBy([f"row.{key}" for key in quote_all(keys)])
    return grouped.agg(F.max_by("row", "rank").alias("newest_row")).select(
        "newest_row.*"
    )
