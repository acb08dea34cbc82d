"""Maintain replicas from streams of change events, new rows or partial snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType

from driftless.functions.digests import row_digest
from driftless.functions.names import make_unique_name, quote_all
from driftless.operators.columns import conform_to_schema, match_columns
from driftless.operators.feed import latest_messages, replay_feed
from driftless.operators.ids import max_surrogate_id, next_ids
from driftless.operators.keyless import resolve_surrogate_id_column
from driftless.operators.lookup import broadcast_if_small
from driftless.operators.ordering import number_stored_rows
from driftless.operators.sets import source_minus_dest
from driftless.operators.snapshots import SNAPSHOT_DATE_COL
from driftless.sources.folders import FolderTable
from driftless.streaming.sink import upsert, create_merge_writer
from driftless.workspace import CountedRows, Workspace


def apply_feed(feed: DataFrame, table: FolderTable) -> DataStreamWriter:
    """Merge a change feed into a keyed table, which should be read with ``live_rows``.

    Adds ``last_seq`` and ``is_deleted`` columns to handle late and duplicate messages safely.
    The table may be partitioned by a function of its key. A batch then rewrites only the
    affected partitions and shuffles only the rows whose keys it contains.
    """
    if not table.is_partitioned_by(table.keys):
        partition_by = table.version.partition_by
        raise ValueError(
            f"A delete has only its key, which does not determine {partition_by}"
        )
    if "last_seq" not in table.read().columns:
        with table.transaction() as txn_table:
            txn_table.add_column("last_seq", LongType(), "NULL")
            txn_table.add_column("is_deleted", BooleanType(), "false")

    def merge_batch(
        batch_df: DataFrame, txn_table: FolderTable, workspace: Workspace
    ) -> None:
        keys = txn_table.keys
        latest_df, row_count, total_bytes = workspace.store_counted(
            latest_messages(batch_df, keys), "messages"
        )
        batch_keys_df = broadcast_if_small(
            CountedRows(latest_df.select(quote_all(keys)), row_count, total_bytes)
        )

        def apply_changes(current_df: DataFrame) -> DataFrame:
            updated_df = replay_feed(
                current_df.join(batch_keys_df, keys, "left_semi"), latest_df, keys
            )
            return current_df.join(batch_keys_df, keys, "left_anti").unionByName(
                updated_df
            )

        txn_table.rewrite(latest_df, apply_changes)

    return create_merge_writer(feed, table, merge_batch)


def live_rows(table: FolderTable) -> DataFrame:
    """Read a table maintained by ``apply_feed``, excluding tombstones."""
    return table.read().filter("NOT is_deleted").drop("is_deleted")


def append_new_payloads(arrivals: DataFrame, table: FolderTable) -> DataStreamWriter:
    """Append distinct new payloads to a keyless table, assigning consecutive surrogate IDs.

    Existing files are never rewritten. If the table is partitioned by a function of its payload,
    each batch is compared only with the matching partitions. The maximum ID is cached with each
    commit and recomputed only after another writer has modified the table.
    """
    current_df = table.read()
    id_field = current_df.schema[resolve_surrogate_id_column(current_df, table.keys)]
    payloads_df = match_columns(arrivals, current_df.drop(id_field.name)).of_source(
        arrivals
    )

    def merge_batch(
        batch_df: DataFrame, txn_table: FolderTable, workspace: Workspace
    ) -> None:
        staged_batch = workspace.store_counted(batch_df, "arrivals")
        new_df = source_minus_dest(
            staged_batch.rows, _find_candidate_matches(staged_batch, txn_table)
        )
        new_df, row_count, _ = workspace.store_counted(new_df, "unseen")
        if row_count:
            new_ids = next_ids(
                id_field, _get_max_id(txn_table, id_field.name), row_count
            )
            numbered_df = number_stored_rows(new_df, id_field.name, new_ids.start - 1)
            txn_table.append(conform_to_schema(numbered_df, current_df.schema))
            txn_table.note(
                highest_id=new_ids[-1], highest_id_at=txn_table.version.revision
            )

    return create_merge_writer(payloads_df, table, merge_batch)


def _get_max_id(table: FolderTable, id_col: str) -> int:
    version = table.version
    if version.notes.get("highest_id_at") == version.revision:
        return version.notes["highest_id"]
    return max_surrogate_id(table.read(), id_col).first().max_id


def _find_candidate_matches(batch: CountedRows, table: FolderTable) -> DataFrame:
    """Prefilter the table to rows that could match the batch, to limit the full comparison."""
    candidates_df = table.read(table.partitions_of(batch.rows))
    # Digests are not collation-aware, so collated columns cannot be used to exclude rows.
    uncollated_fields = [
        field
        for field in batch.rows.schema
        if "collate" not in field.dataType.simpleString()
    ]
    if not uncollated_fields:
        return candidates_df
    digest_col = make_unique_name("digest", candidates_df.columns)
    digest = row_digest(uncollated_fields)
    batch_digests_df = broadcast_if_small(
        CountedRows(batch.rows.select(digest.alias(digest_col)), batch.size)
    )
    return candidates_df.withColumn(digest_col, digest).join(
        batch_digests_df, digest_col, "left_semi"
    )


def mirror_latest_snapshot(pieces: DataFrame, table: FolderTable) -> DataStreamWriter:
    """Upsert the distinct rows of the latest snapshot, each with its ``first_seen`` date.

    Streaming state tracks each payload's first and last date, regardless of how snapshots are
    split or ordered. A row missing from a partial snapshot does not imply a delete, so rows from
    earlier snapshots remain in the mirror until ``finalize_snapshot`` is called.
    """
    payload_cols = [name for name in pieces.columns if name != SNAPSHOT_DATE_COL]
    date_ranges_df = pieces.groupBy(quote_all(payload_cols)).agg(
        F.max(SNAPSHOT_DATE_COL).alias(SNAPSHOT_DATE_COL),
        F.min(SNAPSHOT_DATE_COL).alias("first_seen"),
    )
    table.ensure(date_ranges_df.schema)

    def merge_batch(
        batch_df: DataFrame, txn_table: FolderTable, workspace: Workspace
    ) -> None:
        max_date_expr = F.max(SNAPSHOT_DATE_COL).cast("string")
        batch_df, metrics = workspace.store_measured(
            batch_df, "sightings", newest=max_date_expr
        )
        latest_date = metrics["newest"]
        mirrored_dates = txn_table.version.notes.get("snapshots", [])
        if latest_date and all(
            latest_date >= mirrored_date for mirrored_date in mirrored_dates
        ):
            txn_table.replace(
                upsert(
                    txn_table.read(),
                    batch_df.filter(F.col(SNAPSHOT_DATE_COL) == latest_date),
                    payload_cols,
                )
            )
            txn_table.note(snapshots=sorted({*mirrored_dates, latest_date}))

    return create_merge_writer(date_ranges_df, table, merge_batch, "update")


def finalize_snapshot(table: FolderTable) -> None:
    """Treat the mirror's latest snapshot as complete and delete rows that are not in it.

    Call this between stream runs, once a fully delivered snapshot has been processed.
    """
    with table.transaction() as txn_table:
        mirrored_dates = txn_table.version.notes.get("snapshots", [])
        if len(mirrored_dates) > 1:
            txn_table.replace(
                txn_table.read().filter(F.col(SNAPSHOT_DATE_COL) == mirrored_dates[-1])
            )
            txn_table.note(snapshots=mirrored_dates[-1:])
