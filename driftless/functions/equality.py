"""Null-safe value equality for all column types.

Null equals only null, NaN equals NaN and -0.0 equals 0.0. Rows are compared value by value rather
than by hash or concatenation, so collisions cannot cause false matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from driftless.functions.collation import Collation, TextRule, resolve_text_rule

Tolerance = int | float | Decimal | timedelta


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true."""
    return _tree_reduce(operator.add, [c.cast("int") for c in conditions] or [F.lit(0)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    """Reduce terms as a balanced tree, since a linear chain overflows the stack on wide tables."""
    if len(terms) <= 2:
        return reduce(combine, terms)
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )


def compares_as_is(data_type: DataType, rule: TextRule | None = None) -> bool:
    """Return whether Spark's built-in equality can compare this type without normalization."""
    if isinstance(data_type, StringType):
        return rule is None
    if isinstance(data_type, ArrayType):
        return compares_as_is(data_type.elementType, rule)
    if isinstance(data_type, StructType):
        return all(compares_as_is(field.dataType, rule) for field in data_type)
    return not isinstance(data_type, MapType)


def to_comparable(
    value: Column, data_type: DataType, rule: TextRule | None = None
) -> Column:
    """Normalize ``value`` so that it can be compared, grouped and sorted.

    Recursively converts maps to sorted entry arrays and applies ``rule`` to strings.
    """
    if compares_as_is(data_type, rule):
        return value
    if isinstance(data_type, StringType):
        return rule(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType, rule)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(
            to_comparable(F.map_entries(value), ArrayType(entry_type), rule)
        )
    normalized = [
        to_comparable(value[f.name], f.dataType, rule).alias(f.name) for f in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*normalized))


def to_comparable_field(
    value: Column, field: StructField, collation: Collation = None
) -> Column:
    """Apply ``to_comparable`` to a column, using the rule that ``collation`` defines for it."""
    return to_comparable(
        value, field.dataType, resolve_text_rule(collation, field.name)
    )


def all_compare_as_is(
    fields: Iterable[StructField], collation: Collation = None
) -> bool:
    """Return whether ``compares_as_is`` is true for all ``fields``."""
    return all(
        compares_as_is(f.dataType, resolve_text_rule(collation, f.name)) for f in fields
    )


def to_comparable_row(
    row: Column, fields: Sequence[StructField], collation: Collation = None
) -> Column:
    """Apply ``to_comparable`` to a row struct with exactly ``fields``. Null rows stay null."""
    if all_compare_as_is(fields, collation):
        return row
    normalized = [
        to_comparable_field(row[f.name], f, collation).alias(f.name) for f in fields
    ]
    return F.when(row.isNotNull(), F.struct(*normalized))


def values_differ(
    left: Column, right: Column, field: StructField, collation: Collation = None
) -> Column:
    """Check whether two row structs differ in ``field``. The result is never null."""
    left_value = to_comparable_field(left[field.name], field, collation)
    return ~left_value.eqNullSafe(
        to_comparable_field(right[field.name], field, collation)
    )


def rows_differ(
    left: Column,
    right: Column,
    fields: Iterable[StructField],
    collation: Collation = None,
) -> Column:
    """Check whether two row structs differ in any of ``fields``. The result is never null."""
    return any_of(values_differ(left, right, field, collation) for field in fields)


def within(left: Column, right: Column, tolerance: Tolerance) -> Column:
    """Check whether two numeric or datetime values differ by at most ``tolerance``.

    Returns false if either value is null, NaN or infinite.
    """
    return F.coalesce(F.abs(left - right) <= F.lit(tolerance), F.lit(False))
