"""Cast values to a destination column's type using database assignment semantics."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

# Field metadata key where Spark stores a string column's declared type, such as varchar(100).
DECLARED_TEXT_METADATA = "__CHAR_VARCHAR_TYPE_STRING"

# String formats that a database accepts, ignoring surrounding spaces. Spark's casts alone would
# also accept "NaN", "1d", a bare year, or a date with trailing characters.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
TYPE_PATTERNS = {
    NumericType: r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?",
    DateType: _TIMESTAMP,
    TimestampNTZType: _TIMESTAMP,
    TimestampType: _TIMESTAMP + "(Z| ?[-+][0-9]{2}:[0-9]{2})?",
}


def get_declared_length(field: StructField) -> int | None:
    """Return the declared length of a CHAR or VARCHAR column, or None if it has no limit."""
    declared_type = field.metadata.get(DECLARED_TEXT_METADATA, "")
    match = re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def try_convert(
    value: Column, target: StructField, max_length: int | None = None
) -> Column:
    """Cast ``value`` to the type of ``target``, returning null if the conversion fails.

    Decimals are rounded half up to the target scale. Casts to integers truncate the fraction and
    casts to dates drop the time. Numeric overflow and malformed strings yield null, as do strings
    over the length limit unless the excess is only trailing spaces.
    """
    converted = value.try_cast(target.dataType)
    is_string = F.typeof(value).startswith("string")
    text = value.cast("string")
    for type_class, pattern in TYPE_PATTERNS.items():
        if isinstance(target.dataType, type_class):
            converted = F.when(
                ~is_string | text.rlike(rf"\A *{pattern} *\z"), converted
            )
    if isinstance(target.dataType, FloatType | DoubleType):
        # Spark casts an overflowing number to infinity instead of failing.
        overflows = (F.abs(converted) == float("inf")) & ~text.endswith("Infinity")
        return F.when(~overflows, converted)
    limit = max_length or get_declared_length(target)
    if limit is None:
        return converted
    return F.when(
        F.length(F.rtrim(converted)) <= limit, F.left(converted, F.lit(limit))
    )
