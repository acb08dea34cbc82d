"""Helpers for small-file I/O and listings on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in Spark's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way in any context."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of files and directories matching a glob pattern, in sorted order."""
    file_system, glob_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or ()
    ]


def last_glob_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last result of ``matching_names`` without fetching the others from the JVM."""
    file_system, glob_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def hash_input_files(df: DataFrame) -> str:
    """Hash the input file paths of ``df``. Relies on Spark never reusing a data file name."""
    string_utils = java_class(df.sparkSession, "org.apache.hadoop.util.StringUtils")
    # Concatenate in the JVM, since Py4J fetches a Java array with one call per element.
    paths = string_utils.join("\n", df._jdf.inputFiles()).splitlines()
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has already published {path}")
