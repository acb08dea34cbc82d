"""Test helpers for building small DataFrames, comparing results and simulating crashes."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftless import FolderTable, Releases
from driftless.frames import create_local_df


def table(schema, *rows):
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return create_local_df(SparkSession.builder.getOrCreate(), records, schema)


def bag(rows):
    """Return rows as a multiset, treating NaNs as equal and rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return frozenset(map(_normalize_value, value.items()))
    return value


def counts(outcome):
    """Return a sync outcome as a (return code, inserts, updates, deletes) tuple."""
    return (
        outcome.rc,
        outcome.counts.inserts,
        outcome.counts.updates,
        outcome.counts.deletes,
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet files in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def list_files(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write row count of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        row_counts.append(
            jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )


class SimulatedCrash(BaseException):
    """Simulates a killed process. The library never handles this exception."""


class StoppingReleases(Releases):
    """Raises `SimulatedCrash` instead of the n-th publish, or just after it if `after` is set."""

    def __init__(self, releases, at_publish, after=False):
        super().__init__(releases.spark, releases.root)
        self.remaining, self.after = at_publish, after

    def publish(self, changed):
        self.remaining -= 1
        if self.remaining or self.after:
            super().publish(changed)
        if not self.remaining:
            raise SimulatedCrash


def with_simulated_crash(folder_table, at_publish, after=False):
    return folder_table.within(
        StoppingReleases(folder_table.releases, at_publish, after)
    )


def reopen_table(folder_table):
    """Reopen the table from storage, as a new process would."""
    return FolderTable(
        Releases(folder_table.spark, folder_table.releases.root), folder_table.name
    )
