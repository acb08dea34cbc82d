"""Helpers for memory-bounded Python execution on executors and size-checked broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from driftless.shipping import ship_library
from driftless.workspace import CountedRows

Value = TypeVar("Value")

# Python workers process slices of up to this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20

MAX_MODEL_BYTES = 256 << 20


def utf8_bytes(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF over column slices; it must return one value per input."""
    ship_library(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch):
                yield pa.array(func(values), arrow_type)

    # Mark as nondeterministic so the optimizer does not inline it into a filter and run it twice.
    return F.arrow_udf(apply_to_slices, data_type).asNondeterministic()


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the slices of each partition; it must yield dicts of columns by name."""
    ship_library(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in slices(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply_to_slices, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    output_schema: str | StructType,
    rows_per_batch: int = 1024,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` consumes and yields an iterator of rows."""

    def apply_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        results = func(iter_rows(batches))
        while batch := list(islice(results, rows_per_batch)):
            yield {name: [row[name] for row in batch] for name in batch[0]}

    return map_slices(df, apply_to_rows, output_schema)


def slices(values: Value) -> Iterator[Value]:
    """Split an Arrow array or batch into slices of at most ``SLICE_BYTES``, or of a single row."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        middle = len(values) // 2
        yield from slices(values[:middle])
        yield from slices(values[middle:])
    elif len(values):
        yield values


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a partition, materializing one slice at a time."""
    for batch in batches:
        yield from batch.to_pylist()


def broadcast_model(spark: SparkSession, model: Value) -> Broadcast[Value]:
    """Broadcast a model, raising ``ValueError`` if it is too large for a Python worker."""
    if (size := len(pickle.dumps(model))) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {size} bytes is above the limit of {MAX_MODEL_BYTES}"
        )
    return spark.sparkContext.broadcast(model)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(counted: CountedRows, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by hash, shuffling only about twice that many."""
    sample_key = hash_uniform(*counted.rows.columns)
    return (
        counted.rows.where(sample_key * counted.size <= 2 * size)
        .distinct()
        .orderBy(sample_key)
        .limit(size)
    )
