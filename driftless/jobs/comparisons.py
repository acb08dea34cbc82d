"""Dry-run jobs that compare a source with its replica and explain the differences."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.frames import create_local_df, union_all
from driftless.functions import equality
from driftless.functions.collation import ignore_case_and_padding
from driftless.jobs.tables import STAFF_KEY, TIMECARD_ID, Tables
from driftless.operators import changeset, columns, diff, explain, guards, sets
from driftless.outcome import OUTCOME_SCHEMA, UPDATE, SyncError
from driftless.plans.result import report
from driftless.sources import scan

# Per-column tolerances for the known precision loss when copying between systems.
STAFF_TOLERANCES = {
    "salary": Decimal("0.01"),
    "fte": 0.000001,
    "modified_at": timedelta(seconds=1),
}


def _load_staff_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    return *Tables(spark, data_dir).pair("staff"), STAFF_KEY


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff replica from the catalog by database, schema and table name.

    Scheduled syncs resolve their tables the same way.
    """
    table_name = Tables(spark, data_dir).register("staff_replica")
    return scan.scan_table(spark, table_name.qualified(spark))


def project_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project both staff tables onto their shared columns and union them, labelled by ``side``.

    Columns are matched by name because the two tables order them differently.
    """
    sides = (sets.SOURCE_SIDE, sets.DESTINATION_SIDE)
    projected = zip(
        sides,
        columns.project_shared_columns(*_load_staff_inputs(spark, data_dir)),
        strict=True,
    )
    return union_all(
        df.select(F.lit(side).alias("side"), "*") for side, df in projected
    )


def check_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff column's sync role, with its null count and maximum string length per side.

    Run this before the first sync to find excluded columns and values that would not fit.
    """
    return guards.check_shared_columns(*_load_staff_inputs(spark, data_dir))


def rows_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the source and replica rows differ for each key present in both staff tables.

    The comparison is null-safe, so the flag is never null: null equals null and differs from any
    non-null value.
    """
    comparison = diff.KeyedComparison.of_shared_columns(
        *_load_staff_inputs(spark, data_dir)
    )
    differs = equality.rows_differ(
        comparison.new, comparison.old, comparison.columns.payload
    )
    return comparison.pairs("inner").select(
        *comparison.key_columns(), differs.alias("differs")
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people that a staff sync would insert, update or delete.

    This is the dry run of ``sync_keyed``; equal rows do not appear.
    """
    return diff.classify_changes(
        *_load_staff_inputs(spark, data_dir), broken_keys=diff.BrokenKeys.TRUST
    )


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a staff sync's expected return code, message and counts, including guard failures.

    Use this to estimate the size of a sync without staging or writing any data.
    """
    try:
        guards.guard_empty_source(Tables(spark, data_dir)["staff_source"])
        return changeset.sync_report(classify_changes(spark, data_dir))
    except SyncError as error:
        outcome = report("staff_replica", error.outcome)
        return create_local_df(spark, [outcome.as_row()], OUTCOME_SCHEMA)


def stage_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the staff changeset with its payload columns and read it back as a consumer would.

    Staging gives all consumers a consistent snapshot, even if the source changes later.
    """
    tables = Tables(spark, data_dir)
    changes = diff.classify_changes(
        *tables.pair("staff"),
        STAFF_KEY,
        with_payload=True,
        broken_keys=diff.BrokenKeys.TRUST,
    )
    path = tables.work.new_path("changes")
    changeset.stage_changeset(changes, path)
    return changeset.read_changeset(spark, path)


def filter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the updates from the staged staff changeset, skipping its other files.

    Consumers often need only one change type.
    """
    return changeset.filter_changes(stage_changeset(spark, data_dir), UPDATE)


def source_minus_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and updated staff source rows that are missing from the replica.

    These are the only rows that must be transferred to bring the replica up to date.
    """
    return sets.source_minus_dest(*Tables(spark, data_dir).pair("staff"))


def dest_minus_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct replica bookings that are missing from the timecard source.

    They were deleted or corrected in the source, so a sync would delete them.
    """
    source, replica = Tables(spark, data_dir).pair("timecard")
    return sets.dest_minus_source(source, replica.drop(TIMECARD_ID))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of the source and replica access grants.

    This is the upper bound on anyone's access while the two tables are out of sync.
    """
    return sets.union_distinct(*Tables(spark, data_dir).pair("access"))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each cell that a staff sync would change.

    Use this to see why a row is classified as an update.
    """
    return explain.changed_columns(*_load_staff_inputs(spark, data_dir))


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each staff column causes an update, and how often it is the only cause.

    A column that is often the only cause is noisy, and excluding it would avoid those writes.
    """
    return explain.column_change_profile(*_load_staff_inputs(spark, data_dir))


def drift_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending staff changes per department, with a grand total.

    Drift concentrated in one department suggests a cause specific to that department.
    """
    return explain.drift_by_group(*_load_staff_inputs(spark, data_dir), "department")


def compare_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staff updates as real changes or differences only in case or trailing spaces.

    A case-insensitive database would treat the latter as unchanged.
    """
    return explain.compare_collated(
        *_load_staff_inputs(spark, data_dir), ignore_case_and_padding
    )


def compare_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staff updates as real changes or rounding noise within tolerance.

    Salaries, FTE values and timestamps lose precision when they are copied between systems.
    """
    return explain.compare_with_tolerance(
        *_load_staff_inputs(spark, data_dir), STAFF_TOLERANCES
    )


def compare_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify differing staff profiles as value changes, formatting changes or malformed JSON.

    Key order and whitespace can change whenever a document is reserialised.
    """
    return explain.compare_json_column(*_load_staff_inputs(spark, data_dir), "profile")
