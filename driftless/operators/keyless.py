"""Keyless comparison: a single aggregation that counts each payload's occurrences per side."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from driftless.functions.collation import Collation
from driftless.functions.equality import (
    all_compare_as_is,
    to_comparable_field,
    to_comparable_row,
)
from driftless.functions.names import column, make_unique_name, quote_all
from driftless.operators.columns import destination_keys, match_columns
from driftless.operators.lookup import skew_aware_join
from driftless.operators.ordering import running_totals
from driftless.outcome import DELETE, INSERT, Status, SyncError
from driftless.workspace import CountedRows, Workspace

# Maximum number of payload copies that a single row is exploded into.
COPIES_PER_CHUNK = 100_000


class Repeats(StrEnum):
    """How a keyless sync handles duplicate payloads on either side."""

    DISTINCT = "distinct"
    """Deduplicate the source and keep all duplicates in the destination."""

    IGNORE = "ignore"
    """Neither insert nor delete a payload that is duplicated on either side."""

    REFUSE = "refuse"
    """Fail the sync."""

    MIRROR = "mirror"
    """Match the source's row count for each payload, keeping the lowest destination ids."""


def resolve_surrogate_id_column(
    destination: DataFrame, keys: str | Sequence[str]
) -> str:
    """Return the destination's id column, which must be its only key column and an integer."""
    keys = destination_keys(destination, keys)
    if len(keys) > 1 or not isinstance(
        destination.schema[keys[0]].dataType, IntegralType
    ):
        message = (
            f"A keyless sync needs a primary key of one integer column, not {keys}"
        )
        raise SyncError(Status.NO_KEY, message)
    return keys[0]


class KeylessComparison:
    """Compares two tables by matching rows on their payload: all shared columns except the id."""

    def __init__(
        self,
        source: DataFrame,
        destination: DataFrame,
        id_col: str | Sequence[str],
        collation: Collation = None,
    ) -> None:
        self.id_col = resolve_surrogate_id_column(destination, id_col)
        self.columns = match_columns(source, destination.drop(self.id_col))
        self.source = self.columns.of_source(source)
        self.destination = destination
        self.collation = collation
        self.op_col = make_unique_name("op", destination.columns)
        self._forms = [
            f"form_{position}" for position in range(len(self.columns.fields))
        ]

    def tally(self) -> DataFrame:
        """Return ``source_copies``, ``destination_copies`` and the max ``id`` per ``payload``.

        Partial aggregation combines duplicates before the shuffle, so a very frequent payload
        does not cause skew.
        """
        fields = self.columns.fields
        if all_compare_as_is(fields, self.collation):
            name_pairs = zip(self._forms, self.columns.names, strict=True)
            payload = F.struct(
                *[F.col(group_col).alias(name) for group_col, name in name_pairs]
            )
        else:
            payload = F.min_by("payload", to_comparable_row(F.col("payload"), fields))
        combined_df = self._side(self.source, in_source=True).union(
            self._side(self.destination)
        )
        payload_counts = combined_df.groupBy(self._forms).agg(
            payload.alias("payload"),
            F.count_if("in_source").alias("source_copies"),
            F.count_if(~F.col("in_source")).alias("destination_copies"),
            F.max("id").alias("id"),
        )
        return payload_counts.drop(*self._forms)

    @staticmethod
    def op(repeats: Repeats = Repeats.DISTINCT) -> Column:
        """Return the change operation for a row of ``tally``, or null if none is needed."""
        source_count = F.col("source_copies")
        destination_count = F.col("destination_copies")
        is_new = destination_count == 0
        if Repeats(repeats) is Repeats.IGNORE:
            is_new &= source_count == 1
        return F.when(is_new, INSERT).when(
            (source_count == 0) & (destination_count == 1), DELETE
        )

    def changes(
        self, repeats: Repeats = Repeats.DISTINCT, work: Workspace | None = None
    ) -> DataFrame:
        """Return the pending changes as id, payload and op columns. Inserts have a null id."""
        repeats = Repeats(repeats)
        if repeats is Repeats.MIRROR:
            changes = self._evened_out(work or Workspace(self.source.sparkSession))
        else:
            payload_counts = self.tally()
            if repeats is Repeats.REFUSE:
                payload_counts = _refuse_repeats(
                    payload_counts, work or Workspace(self.source.sparkSession)
                )
            changes = payload_counts.withColumn("op", self.op(repeats)).filter(
                F.col("op").isNotNull()
            )
        return changes.select(
            F.col("id").alias(self.id_col), "payload.*", F.col("op").alias(self.op_col)
        )

    def _side(self, table: DataFrame, in_source: bool = False) -> DataFrame:
        tagged_df = table.select(
            F.struct(*quote_all(self.columns.names)).alias("payload"),
            (F.lit(None) if in_source else column(self.id_col)).alias("id"),
            F.lit(in_source).alias("in_source"),
        )
        return self._with_forms(tagged_df)

    def _with_forms(self, rows: DataFrame) -> DataFrame:
        """Add one column per payload field, normalized for comparison."""
        comparable_exprs = ["payload.*"]
        if not all_compare_as_is(self.columns.fields, self.collation):
            payload = F.col("payload")
            comparable_exprs = [
                to_comparable_field(payload[f.name], f, self.collation)
                for f in self.columns.fields
            ]
        return rows.select("*", *comparable_exprs).toDF(*rows.columns, *self._forms)

    def _evened_out(self, work: Workspace) -> DataFrame:
        """Return the inserts and deletes that make each payload's row count match the source."""
        count_diff = F.col("source_copies") - F.col("destination_copies")
        has_excess_duplicates = (count_diff < 0) & (F.col("destination_copies") > 1)
        mismatched_df, metrics = work.store_measured(
            self.tally().filter(count_diff != 0),
            "uneven",
            most_missing=F.max(count_diff),
            contested=F.count_if(has_excess_duplicates),
        )
        insert_counts = mismatched_df.filter(count_diff > 0).select(
            "payload", count_diff.alias("copies")
        )
        if (metrics["most_missing"] or 0) > COPIES_PER_CHUNK:
            insert_counts = _spread_copies(insert_counts)
        exploded_df = insert_counts.select(
            "payload", F.explode(F.sequence(F.lit(1), "copies"))
        )
        deletes = mismatched_df.filter(
            (count_diff < 0) & ~has_excess_duplicates
        ).select("id", "payload")
        if metrics["contested"]:
            duplicated_payloads = CountedRows(
                mismatched_df.filter(has_excess_duplicates), metrics["contested"]
            )
            deletes = deletes.union(self._surplus_copies(duplicated_payloads, work))
        inserts = exploded_df.select(F.lit(None), "payload", F.lit(INSERT))
        return deletes.withColumn("op", F.lit(DELETE)).union(inserts)

    def _surplus_copies(self, contested: CountedRows, work: Workspace) -> DataFrame:
        """Return the destination rows in excess of the source's count. The lowest ids are kept."""
        target_counts = (
            self._with_forms(contested.rows)
            .drop("payload")
            .withColumnRenamed("id", "group")
        )
        duplicates = skew_aware_join(
            self._side(self.destination),
            CountedRows(target_counts, contested.size),
            self._forms,
            rows_per_key="destination_copies",
        ).select("group", "id", "payload", "source_copies")
        ranked_df = running_totals(
            duplicates, ["group"], ["id"], work, {"rank": F.lit(1)}
        )
        return ranked_df.filter(F.col("rank") > F.col("source_copies")).select(
            "id", "payload"
        )


def _spread_copies(insert_counts: DataFrame) -> DataFrame:
    """Split large copy counts into chunks so that they can be exploded in parallel."""
    last_index = F.col("copies") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK))
    chunks = insert_counts.withColumn("done", F.explode(chunk_starts))
    num_partitions = insert_counts.sparkSession.sparkContext.defaultParallelism
    chunks = chunks.repartition(num_partitions, F.to_json("payload"), "done")
    chunk_size = F.least(F.col("copies") - F.col("done"), F.lit(COPIES_PER_CHUNK))
    return chunks.select("payload", chunk_size.alias("copies"))


def _refuse_repeats(payload_counts: DataFrame, work: Workspace) -> DataFrame:
    source_count = F.col("source_copies")
    destination_count = F.col("destination_copies")
    unmatched_df, metrics = work.store_measured(
        payload_counts.filter((source_count != 1) | (destination_count != 1)),
        "unmatched",
        repeated=F.count_if((source_count > 1) | (destination_count > 1)),
    )
    if metrics["repeated"]:
        message = f"{metrics['repeated']} payloads occur more than once in a table"
        raise SyncError(Status.BROKEN_INPUT, message)
    return unmatched_df


def keyless_changes(
    source: DataFrame,
    destination: DataFrame,
    id_col: str,
    repeats: Repeats = Repeats.DISTINCT,
    collation: Collation = None,
) -> DataFrame:
    """Return the rows a keyless sync would delete (with their id) or insert (with a null id)."""
    return KeylessComparison(source, destination, id_col, collation).changes(repeats)


def prepare_keyless_source(
    source: DataFrame, payload: Sequence[str], id_col: str, id_type: str = "bigint"
) -> DataFrame:
    """Build a valid keyless source by deduplicating the payloads and adding a null id column."""
    distinct_df = source.select(quote_all(payload)).distinct()
    return distinct_df.select(F.lit(None).cast(id_type).alias(id_col), "*")
