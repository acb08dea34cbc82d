"""Semantic comparison of JSON documents."""

from __future__ import annotations

import json
import re
from collections.abc import Hashable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from driftless.shipping import ship_library

# Matches one RFC 8259 token and any trailing whitespace.
_TOKEN_PATTERN = re.compile(
    r"""(?: (?P<string>"(?:[^"\\]++|\\.)*+")
          | (?P<whole>-?(?:0|[1-9][0-9]*))(?:\.(?P<fraction>[0-9]+))?(?:[eE](?P<power>[-+]?[0-9]+))?
          | (?P<literal>true|false|null)
          | (?P<mark>[][{}:,])
        )[ \t\n\r]*""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def compare_json(left: Column, right: Column) -> Column:
    """Compare two unequal JSON strings by value.

    Returns ``one_null``, ``unreadable``, ``same_value`` or ``different``. Each string must contain
    exactly one strictly valid object, nested to any depth. Key order and whitespace are ignored,
    duplicate keys resolve to their last value, and numbers are compared exactly.

    Spark's parser accepts trailing text, rejects duplicate keys and loses precision on long
    numbers, so the strings are parsed in a pandas UDF instead.
    """
    ship_library(SparkSession.active())
    return F.pandas_udf(_verdicts, "string")(left, right)


def _verdicts(firsts: pd.Series, seconds: pd.Series) -> pd.Series:
    return pd.Series(list(map(_compare_json_pair, firsts, seconds)), dtype=object)


def _compare_json_pair(first: str | None, second: str | None) -> str:
    if pd.isna(first) or pd.isna(second):
        return "one_null"
    value_ids: dict[Hashable, int] = {}
    try:
        is_equal = _intern_json_value(first, value_ids) == _intern_json_value(
            second, value_ids
        )
    except ValueError:
        return "unreadable"
    return "same_value" if is_equal else "different"


def _intern_json_value(text: str, value_ids: dict[Hashable, int]) -> int:
    """Parse a JSON object, intern it in ``value_ids`` and return its ID. Equal values share an ID.

    Containers are represented by the IDs of their children. This keeps the representation flat,
    so deeply nested input cannot overflow the call stack.
    """
    stack: list[list[str | int]] = [[]]
    string_ids = set()
    for kind, value in _tokens(text):
        if kind in _CLOSING_BRACKETS:
            stack.append([kind])
        elif kind in (":", ","):
            stack[-1].append(kind)
        elif len(stack) == 1 or (kind == "]" and len(stack) == 2):
            raise ValueError("Expected one object")
        else:
            if kind in ("}", "]"):
                value = _contents(stack.pop(), kind, string_ids)
            stack[-1].append(
                value_id := value_ids.setdefault((kind, value), len(value_ids))
            )
            if kind == "string":
                string_ids.add(value_id)
    [[value_id]] = stack
    return int(value_id)


def _contents(tokens: list[str | int], closing: str, string_ids: set[int]) -> Hashable:
    """Validate an array or object and return its canonical, hashable form.

    ``tokens`` holds the opening bracket followed by alternating value IDs and separators.
    """
    values, separators = tokens[1::2], tokens[2::2]
    expected = [
        ":" if closing == "}" and i % 2 == 0 else "," for i in range(len(values) - 1)
    ]
    if (
        _CLOSING_BRACKETS[tokens[0]] != closing
        or separators != expected
        or ":" in values
        or "," in values
    ):
        raise ValueError("Misplaced punctuation")
    if closing == "]":
        return tuple(values)
    if not string_ids.issuperset(values[::2]):
        raise ValueError("A member's name must be a string")
    return frozenset(dict(zip(values[::2], values[1::2], strict=True)).items())


def _tokens(text: str) -> Iterator[tuple[str, Hashable]]:
    position = len(text) - len(text.lstrip(" \t\n\r"))
    while position < len(text):
        if not (token := _TOKEN_PATTERN.match(text, position)):
            raise ValueError(f"No JSON token at {position}")
        position = token.end()
        if token["string"]:
            yield "string", json.loads(token["string"])
        elif token["whole"]:
            yield "number", _normalize_number(
                token["whole"], token["fraction"] or "", token["power"] or "0"
            )
        else:
            yield token["literal"] or token["mark"], None


def _normalize_number(integer_part: str, fraction: str, raw_exponent: str) -> Hashable:
    """Normalize a number to its sign, significant digits and exponent, with arbitrary precision."""
    digits = (integer_part + fraction).lstrip("-0")
    significand = digits.rstrip("0")
    exponent = (
        int(Decimal(raw_exponent)) - len(fraction) + len(digits) - len(significand)
    )
    return (integer_part[0] == "-", significand, exponent) if significand else 0
