"""A sync's changeset, materialised once so that guards, writers and reports see the same data."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftless.filesystem import matching_names, read_text, write_text_atomic
from driftless.frames import parse_schema
from driftless.functions.names import column, make_unique_name, quote, quote_all
from driftless.outcome import (
    CHANGE_OPS,
    COLLAPSE,
    DELETE,
    HOLD,
    INSERT,
    SUCCESS_MESSAGE_TEMPLATE,
    UPDATE,
    ChangeCounts,
)

# Written last when a changeset is staged, so it also serves as the completion marker.
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Changeset:
    """Materialised row-level changes to one destination.

    ``rows`` has an ``op`` column and two structs with the destination's schema: ``before`` (null
    for inserts) and ``after`` (null for deletes). ``supplied`` lists the columns that the sync
    sets; for keyless deletes, only those are populated in ``before``. Rows with op ``hold``
    record skipped keys and do not modify the destination.

    ``recalled`` lists the non-key columns for which ``before`` is guaranteed to contain the
    stored values. ``basis`` is the ``hash_input_files`` digest of the destination at comparison
    time, if known.
    """

    rows: DataFrame
    keys: list[str]
    supplied: list[str]
    counts: ChangeCounts
    new_ids: range = range(0)
    recalled: Sequence[str] = ()
    basis: str | None = None

    @classmethod
    def empty(cls, destination: DataFrame) -> Changeset:
        """Create an empty changeset with the schema of ``destination``."""
        return cls(as_changes(destination.limit(0), INSERT), [], [], ChangeCounts())

    @classmethod
    def from_flat(
        cls,
        changes: DataFrame,
        keys: Sequence[str],
        op_col: str = "op",
        counts: ChangeCounts | None = None,
    ) -> Changeset:
        """Build a changeset from flat changes; the inverse of ``flat``.

        The old values of an update are unknown, apart from its key. Database destinations accept
        a subset of columns, while file tables require full rows.
        """
        data_cols = [name for name in changes.columns if name != op_col]
        counts = counts or ChangeCounts(*changes.agg(*change_counts(op_col)).first())
        rows = changes.select(
            _change_envelope(F.struct(*quote_all(data_cols)), column(op_col))
        )
        return cls(rows, list(keys), data_cols, counts)

    def stamped(self, col_name: str, value: Column) -> Changeset:
        """Return a copy with ``col_name`` set to ``value`` in every written row."""
        rows = self.rows.withColumn(
            "after", F.col("after").withField(quote(col_name), value)
        )
        return dataclasses.replace(self, rows=rows, supplied=[*self.supplied, col_name])

    def written(self) -> DataFrame:
        """Return the inserted rows and the new versions of updated rows."""
        return filter_changes(self.rows, INSERT, UPDATE, COLLAPSE).select("after.*")

    def displaced(self) -> DataFrame:
        """Return the deleted rows and the old versions of updated rows."""
        return filter_changes(self.rows, DELETE, UPDATE, COLLAPSE).select("before.*")

    def held(self) -> DataFrame:
        """Return one source row for each skipped key."""
        return filter_changes(self.rows, HOLD).select("after.*")

    def displaced_keys(self) -> DataFrame:
        """Return the keys of deleted and updated rows. Only the key columns are read."""
        return self.displaced().select(quote_all(self.keys))

    def untouched(self, destination: DataFrame) -> DataFrame:
        """Return the destination rows that are neither updated nor deleted."""
        if self.counts.only_inserts:
            return destination
        unchanged = destination.join(self.displaced_keys(), self.keys, "left_anti")
        return unchanged.select(quote_all(destination.columns))

    def apply_to(self, destination: DataFrame) -> DataFrame:
        """Return the destination with the changes applied, using one anti-join for all ops."""
        return self.untouched(destination).unionByName(self.written())

    def flat(self) -> DataFrame:
        """Return one row per change: the destination's columns plus a uniquely named op column."""
        changes = filter_changes(self.rows, *CHANGE_OPS)
        rows = changes.select(F.coalesce("after", "before").alias("row"), "op")
        op_col = make_unique_name("op", rows.schema["row"].dataType.names)
        return rows.select("row.*", F.col("op").alias(op_col))


def as_changes(df: DataFrame, op: str) -> DataFrame:
    """Convert full destination rows into changeset inserts or deletes."""
    return df.select(_change_envelope(F.struct("*"), F.lit(op)))


def _change_envelope(row: Column, op: Column) -> list[Column]:
    before = F.when(op != INSERT, row)
    after = F.when(op != DELETE, row)
    return [before.alias("before"), after.alias("after"), op.alias("op")]


def filter_changes(changes: DataFrame, *ops: str, op_col: str = "op") -> DataFrame:
    """Filter changes to the given ops. A staged changeset reads only the matching partitions."""
    return changes.filter(column(op_col).isin(*ops))


def change_counts(op_col: str = "op") -> list[Column]:
    """Return aggregate expressions that count ``inserts``, ``updates`` and ``deletes``."""
    op = column(op_col)
    return [
        F.count_if(op == op_type).alias(f"{op_type}s")
        for op_type in (INSERT, UPDATE, DELETE)
    ]


def sync_report(changes: DataFrame, op_col: str = "op") -> DataFrame:
    """Build the single-row result of applying ``changes``, assuming the guards have passed."""
    message = F.format_string(SUCCESS_MESSAGE_TEMPLATE, "deletes", "inserts", "updates")
    counts_df = changes.agg(*change_counts(op_col))
    return counts_df.select(F.lit(0).alias("rc"), message.alias("msg"), "*")


def stage_changeset(
    changes: DataFrame, path: str, op_col: str = "op"
) -> tuple[DataFrame, ChangeCounts]:
    """Write ``changes`` to a new directory partitioned by op; return the staged data and counts.

    The counts are observed in the write tasks, whose results Spark accepts exactly once.
    """
    spark = changes.sparkSession
    observation = Observation()
    metrics = [
        *change_counts(op_col),
        F.count_if(column(op_col) == COLLAPSE).alias("collapses"),
    ]
    changes.observe(observation, *metrics).write.partitionBy(op_col).parquet(path)
    write_text_atomic(spark, f"{path}/{SCHEMA_FILE}", changes.schema.json())
    return spark.read.schema(changes.schema).parquet(path), ChangeCounts(
        **observation.get
    )


def read_changeset(spark: SparkSession, path: str) -> DataFrame:
    """Read a changeset staged by another process. Raises if the write did not complete."""
    schema_path = f"{path}/{SCHEMA_FILE}"
    if not matching_names(spark, schema_path):
        raise FileNotFoundError(f"There is no complete changeset at {path}")
    return spark.read.schema(parse_schema(read_text(spark, schema_path))).parquet(path)
