"""Helpers for column names containing special characters such as dots and backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a name with backticks so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Apply ``quote`` to each name."""
    return [quote(name) for name in names]


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quote(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    used_names = {existing.lower() for existing in existing_names}
    while name.lower() in used_names:
        name += "_"
    return name
