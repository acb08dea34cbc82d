"""Match source columns to destination columns and align their schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from driftless.functions.names import column, quote_all
from driftless.outcome import Status, SyncError

# Field metadata keys under which Spark stores column defaults as SQL expressions: the default
# for new rows, and the backfill value for files written before the column was added.
DEFAULT_METADATA_KEY = "CURRENT_DEFAULT"
BACKFILL_METADATA_KEY = "EXISTS_DEFAULT"


@dataclass(frozen=True)
class SharedColumns:
    """Destination fields that also exist in the source, in destination column order."""

    fields: list[StructField]
    keys: list[str]
    source_names: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_fields(self) -> list[StructField]:
        """The key fields, in the order of ``keys``."""
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[key] for key in self.keys]

    @property
    def payload(self) -> list[StructField]:
        """The shared non-key fields."""
        return [field for field in self.fields if field.name not in self.keys]

    def aligned(self, source: DataFrame) -> DataFrame:
        """Align the source's shared columns with the destination's names and collations."""
        if renames := {
            src: dest for dest, src in self.source_names.items() if src != dest
        }:
            source = source.withColumnsRenamed(renames)
        collation_casts = {
            field.name: column(field.name).cast(field.dataType)
            for field in self.fields
            if isinstance(field.dataType, StringType)
            and field.dataType != source.schema[field.name].dataType
        }
        return source.withColumns(collation_casts) if collation_casts else source

    def of_source(self, source: DataFrame) -> DataFrame:
        """Align the source and select the shared columns."""
        return self.aligned(source).select(quote_all(self.names))

    def of_destination(self, destination: DataFrame) -> DataFrame:
        """Select the shared columns from the destination."""
        return destination.select(quote_all(self.names))


def spellings(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Map ``names`` to the matching column names in ``df``, omitting any that are missing.

    Matching respects ``spark.sql.caseSensitive``.
    """
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    normalize = str if case_sensitive else str.lower
    actual_names = {normalize(name): name for name in df.columns}
    return {
        name: actual_names[normalize(name)]
        for name in names
        if normalize(name) in actual_names
    }


def same_type(left: DataType, right: DataType) -> bool:
    """Compare types, ignoring nullability at any depth and top-level string collation."""
    both_strings = isinstance(left, StringType) and isinstance(right, StringType)
    return both_strings or left.simpleString() == right.simpleString()


def destination_keys(destination: DataFrame, keys: str | Sequence[str]) -> list[str]:
    """Resolve ``keys`` to destination column names, raising if none are given or any is missing."""
    if not keys:
        raise SyncError(Status.NO_KEY, "The destination has no primary key")
    keys = [keys] if isinstance(keys, str) else keys
    resolved_names = spellings(destination, keys)
    if missing := [key for key in keys if key not in resolved_names]:
        raise SyncError(Status.NO_KEY, f"The destination lacks key columns {missing}")
    return [resolved_names[key] for key in keys]


def match_columns(
    source: DataFrame, destination: DataFrame, keys: Sequence[str] = ()
) -> SharedColumns:
    """Match columns by name, raising ``SyncError`` if the tables cannot be compared on ``keys``."""
    keys = destination_keys(destination, keys) if keys else []
    source_names = spellings(source, destination.columns)
    if missing := [key for key in keys if key not in source_names]:
        raise SyncError(
            Status.NOT_COMPARABLE, f"The source lacks key columns {missing}"
        )
    fields = [field for field in destination.schema if field.name in source_names]
    if not fields:
        raise SyncError(Status.NOT_COMPARABLE, "The tables share no column to compare")
    source_types = {field.name: field.dataType for field in source.schema}
    for field in fields:
        source_type = source_types[source_names[field.name]]
        if not same_type(source_type, field.dataType):
            raise SyncError(
                Status.NOT_COMPARABLE,
                f"Column {field.name} is {source_type.simpleString()} in the source "
                f"but {field.dataType.simpleString()} in the destination",
            )
    return SharedColumns(fields, keys, source_names)


def project_shared_columns(
    source: DataFrame, destination: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Project both tables to their shared columns, using the destination's names and order."""
    shared_columns = match_columns(source, destination, keys)
    return shared_columns.of_source(source), shared_columns.of_destination(destination)


def with_defaults(schema: StructType, defaults: Mapping[str, str]) -> StructType:
    """Add column defaults, as SQL expressions, to a schema that does not come from a catalog."""

    def add_default(field: StructField) -> StructField:
        if field.name not in defaults:
            return field
        metadata = {**field.metadata, DEFAULT_METADATA_KEY: defaults[field.name]}
        return StructField(field.name, field.dataType, field.nullable, metadata)

    return StructType([add_default(field) for field in schema])


def default_value(field: StructField) -> Column:
    """Return the value to insert for a column missing from the source: its default, or null."""
    return F.expr(field.metadata.get(DEFAULT_METADATA_KEY, "NULL")).cast(field.dataType)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing ones with their defaults."""
    input_names = spellings(df, schema.names)
    input_types = {f.name: f.dataType for f in df.schema}

    def conform_column(field: StructField) -> Column:
        if field.name not in input_names:
            return default_value(field)
        input_name = input_names[field.name]
        types_match = same_type(input_types[input_name], field.dataType)
        return (
            column(input_name)
            if types_match
            else column(input_name).cast(field.dataType)
        )

    return df.select([conform_column(field).alias(field.name) for field in schema])
