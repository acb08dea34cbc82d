"""Strict parsing of delimited text files that keeps each invalid line with its error reason."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftless.filesystem import matching_names
from driftless.functions.names import quote_all
from driftless.operators.lookup import skew_aware_join
from driftless.workspace import Workspace

LINE_SCHEMA = "raw_line string"
LINES_PER_PART = 1_000_000
BYTE_ORDER_MARK = "\ufeff"

# Accepted formats per type. Spark's casts alone also allow signs, whitespace and partial dates.
VALUE_PATTERNS = {
    "int": r"\A[0-9]{1,9}\z",
    "bigint": r"\A[0-9]{1,18}\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


@dataclass(frozen=True)
class LineField:
    """One field of a line. Empty values parse as null unless ``if_empty`` sets an error reason."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    if_empty: str | None = None
    if_malformed: str = "bad_value"

    def value(self, text: Column) -> Column:
        """Cast ``text`` to the field's type, returning null if it is malformed."""
        if self.data_type == "string":
            return text if self.if_empty else F.nullif(text, F.lit(""))
        typed = text.try_cast(self.data_type)
        pattern = VALUE_PATTERNS.get(self.data_type)
        return F.when(text.rlike(pattern), typed) if pattern else typed


def read_lines(spark: SparkSession, path: str, line_break: str = "\n") -> DataFrame:
    """Read every ``raw_line`` at ``path``, including blank lines, with its ``file_name``.

    Files that ``write_lines`` split into parts keep their original file name.
    """
    if matching_names(spark, f"{path}/file_name=*"):
        schema = f"{LINE_SCHEMA}, file_name string, part bigint"
        lines = spark.read.schema(schema).text(path, lineSep=line_break)
        return lines.select("file_name", "raw_line")
    lines = spark.read.schema(LINE_SCHEMA).text(path, lineSep=line_break)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), "raw_line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write (``file_name``, ``line_no``, ``raw_line``) as text files that round-trip unchanged.

    Readers strip a leading byte order mark, so one is prepended to each file. This preserves a
    first line that itself starts with that character.
    """
    partition_cols = ["file_name", "part"]
    parts_df = lines.withColumn("part", F.floor(F.col("line_no") / LINES_PER_PART))
    is_first = (
        F.row_number().over(Window.partitionBy(partition_cols).orderBy("line_no")) == 1
    )
    with_bom = F.concat_ws("", F.when(is_first, BYTE_ORDER_MARK), "raw_line")
    df = parts_df.withColumn("raw_line", with_bom).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    df.select(*partition_cols, "raw_line").write.partitionBy(partition_cols).text(
        path, lineSep="\n"
    )


def parse_lines(
    lines: DataFrame, fields: Sequence[LineField], separator: str = "|"
) -> DataFrame:
    """Parse each ``raw_line`` into typed fields, with its first error (or null) in ``reason``.

    Lines are split on every separator, without quoting or trimming. Errors are checked in this
    order: ``field_count``, an empty required field, ``too_long``, a malformed value. An invalid
    line keeps any fields that can be parsed, so that its key can still be protected from deletion.
    """
    split_df = lines.withColumn("texts", F.split("raw_line", re.escape(separator)))
    raw_fields = [
        (field, F.get("texts", position)) for position, field in enumerate(fields)
    ]
    reason = F.when(F.size("texts") != len(fields), "field_count")
    for field, text in raw_fields:
        if field.if_empty:
            reason = reason.when(text == "", field.if_empty)
    for field, text in raw_fields:
        if field.max_length:
            reason = reason.when(F.length(text) > field.max_length, "too_long")
    for field, text in raw_fields:
        if field.data_type != "string":
            reason = reason.when(
                (text != "") & field.value(text).isNull(), field.if_malformed
            )
    typed_cols = [field.value(text).alias(field.name) for field, text in raw_fields]
    return split_df.select(
        *quote_all(lines.columns), *typed_cols, reason.alias("reason")
    )


def faulty_lines(
    lines: DataFrame,
    fields: Sequence[LineField],
    keys: Sequence[str],
    separator: str = "|",
) -> DataFrame:
    """Return the lines that cannot be loaded, each with its ``reason``.

    Well-formed lines that share a key but have different values are flagged as a ``conflict``.
    """
    parsed_df = parse_lines(lines, fields, separator)
    values = F.when(
        F.isnull("reason"), F.struct(*quote_all(field.name for field in fields))
    )
    conflict = F.when(F.min(values) != F.max(values), "conflict").alias("conflict")
    conflicts = (
        parsed_df.groupBy(quote_all(keys)).agg(conflict).filter("conflict IS NOT NULL")
    )
    conflicts = Workspace(lines.sparkSession).store_counted(conflicts, "conflicts")
    flagged_df = skew_aware_join(parsed_df, conflicts, keys, "left").select(
        *quote_all(lines.columns), F.coalesce("reason", "conflict").alias("reason")
    )
    return flagged_df.filter("reason IS NOT NULL")
