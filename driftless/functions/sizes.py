"""In-memory row size estimates for deciding whether a DataFrame can be broadcast."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StructField,
    StructType,
)

from driftless.functions.names import quote

# Per-value overhead in a hash table, excluding variable-length data.
CELL_BYTES = 24


def row_bytes(fields: Iterable[StructField]) -> int | Column:
    """Estimate row size in bytes: an int if all fields are fixed-width, otherwise a Column."""
    columns: list[tuple[str, DataType]] = [
        (quote(field.name), field.dataType) for field in fields
    ]
    length_exprs = []
    for path, data_type in columns:
        if isinstance(data_type, StructType):
            columns += [
                (f"{path}.{quote(field.name)}", field.dataType) for field in data_type
            ]
        elif not isinstance(data_type, BooleanType | DatetimeType | NumericType):
            length_exprs.append(f"zeroifnull(octet_length(CAST({path} AS STRING)))")
    fixed_bytes = len(columns) * CELL_BYTES
    return (
        F.expr(" + ".join([f"{fixed_bytes}L", *length_exprs]))
        if length_exprs
        else fixed_bytes
    )
