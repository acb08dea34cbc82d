"""Distribute this library to executors that do not have it installed."""

from __future__ import annotations

from contextlib import closing
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from driftless.filesystem import resolve_hadoop_path
from driftless.workspace import Workspace

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so that UDFs defined after this call can import it."""
    package_dir = Path(__file__).parent
    with _lock:
        # A package imported from an archive was already submitted with the application.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{Workspace(spark).new_path('library')}/{package_dir.name}-{uuid4().hex}.zip"
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
