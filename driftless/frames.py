"""Shared DataFrame utilities."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as outcomes or offsets, as a local relation."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def depends_only_on(expression: str, df: DataFrame) -> bool:
    """Return whether a SQL expression can be resolved using only the columns of ``df``."""
    try:
        df.selectExpr(expression)
    except AnalysisException:
        return False
    return True


def parse_schema(schema_json: str) -> StructType:
    """Parse a schema serialized with ``StructType.json``."""
    return StructType.fromJson(json.loads(schema_json))
