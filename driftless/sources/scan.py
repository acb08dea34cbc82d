"""Read tables by name or path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(
    spark: SparkSession, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a catalog table by its qualified name, or files if ``name`` is a path.

    The schema is inferred on each call, so a column dropped from the source is detected
    rather than read as nulls that would overwrite valid destination values.
    """
    if "/" in name:
        return spark.read.format(file_format).load(name)
    return spark.table(name)
