"""Row digests for comparing data when the rows themselves cannot be transferred."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from driftless.functions.names import column


def row_digest(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Compute a 64-bit digest of the given columns. Equal rows have equal digests.

    Spark's hash skips nulls, which would make ``('a', null)`` and ``(null, 'a')`` collide, so
    every value is prefixed with a null flag.
    """
    parts = [
        part for f in fields for part in _with_null_flag(column(f.name), f.dataType)
    ]
    return F.xxhash64(F.lit(seed), *parts)


def value_digest(field: StructField) -> Column:
    """Compute the digest of a single column, returning null for null values."""
    return F.when(column(field.name).isNotNull(), row_digest([field]))


def wide_row_digest(fields: Sequence[StructField]) -> list[Column]:
    """Compute a 128-bit digest as two 64-bit columns, ``high`` and ``low``."""
    return [
        row_digest(fields, seed=1).alias("high"),
        row_digest(fields, seed=2).alias("low"),
    ]


def combined_digests() -> list[Column]:
    """Return commutative, associative aggregates that XOR the 128-bit digests of distinct rows."""
    return [F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")]


def _with_null_flag(value: Column, data_type: DataType) -> list[Column]:
    return [value.isNull(), _to_hashable(value, data_type)]


def _to_hashable(value: Column, data_type: DataType) -> Column:
    """Hash nested values recursively so that inner nulls and boundaries affect the digest."""
    if isinstance(data_type, StructType):
        return F.xxhash64(
            *[p for f in data_type for p in _with_null_flag(value[f.name], f.dataType)]
        )
    if isinstance(data_type, ArrayType):
        hashes = F.transform(
            value,
            lambda item: F.xxhash64(*_with_null_flag(item, data_type.elementType)),
        )
        return F.xxhash64(hashes)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entry_hashes = F.transform(
            F.map_entries(value), lambda item: _to_hashable(item, entry_type)
        )
        return F.xxhash64(F.sort_array(entry_hashes))
    return value
