"""Command-line interface for running a sync or a job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import textwrap
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from driftless import jobs
from driftless.functions.collation import database_collation
from driftless.plans.calls import Sync
from driftless.session import build_session
from driftless.sources.catalog import CatalogTable, PartitionedCatalogTable
from driftless.sources.connection import Database
from driftless.sources.database import DatabaseTable
from driftless.sources.destination import Destination
from driftless.sources.folders import FolderTable
from driftless.sources.releases import Releases


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``driftless.jobs`` that take ``(spark, data_dir)``."""
    modules = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``sync``, ``job`` and ``jobs`` subcommands."""
    parser = argparse.ArgumentParser(
        prog="driftless", description="Compare and sync tables."
    )
    parser.add_argument("--master", help="Spark master; by default the configured one")
    commands = parser.add_subparsers(required=True)

    sync = commands.add_parser("sync", help="make a destination match its source")
    sync.set_defaults(run=_sync)
    sync.add_argument("source", help="catalog name or Parquet path")
    sync.add_argument(
        "destination", help="catalog name, or <root>/<name> of a folder table"
    )
    sync.add_argument(
        "--source-url", help="JDBC URL; the source is then <schema>.<table>"
    )
    sync.add_argument("--destination-url", help="the same for the destination")
    sync.add_argument("--mode", choices=["keyed", "keyless"], default="keyed")
    sync.add_argument(
        "--key", nargs="+", help="by default the destination's primary key"
    )
    sync.add_argument(
        "--max-deletes", type=int, help="refuse to delete more rows than this"
    )
    sync.add_argument(
        "--collation", type=database_collation, help="such as Latin1_General_CI_AS"
    )
    sync.add_argument(
        "--by-partition",
        action="store_true",
        help="repoint a partitioned catalog table partition by partition, which is not atomic",
    )
    sync.add_argument(
        "--run-id", help="shared by a run's attempts, so that a retry tidies up"
    )
    sync.add_argument(
        "--dry-run", action="store_true", help="compare and report, but do not write"
    )

    job = commands.add_parser("job", help="run a job on a folder of Parquet tables")
    job.set_defaults(run=_job)
    job.add_argument("name", choices=sorted(available_jobs()), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="a new folder for the result; by default some rows are shown"
    )

    commands.add_parser("jobs", help="list the jobs").set_defaults(run=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. For a sync, this is the negated return code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftless").setLevel(logging.INFO)
    if options.run is _list_jobs:
        return _list_jobs()
    return options.run(spark or build_session(options.master), options)


def _sync(spark: SparkSession, options: argparse.Namespace) -> int:
    source = options.source
    if options.source_url:
        source = _open_destination(spark, source, options.source_url)
    if options.by_partition:
        destination = PartitionedCatalogTable(spark, options.destination)
    else:
        destination = _open_destination(
            spark, options.destination, options.destination_url
        )
    sync = Sync(
        source,
        destination,
        options.mode,
        options.key,
        run_id=options.run_id,
        max_deletes=options.max_deletes,
        collation=options.collation,
    )
    outcome = sync.run(dry_run=options.dry_run)
    print(json.dumps(outcome.as_row()))
    return -outcome.rc


def _open_destination(spark: SparkSession, name: str, url: str | None) -> Destination:
    if url:
        schema, _, table = name.partition(".")
        return DatabaseTable(Database(spark, url), schema, table)
    root, _, table = name.rpartition("/")
    return (
        FolderTable(Releases(spark, root), table) if root else CatalogTable(spark, name)
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = available_jobs()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _list_jobs() -> int:
    entries = [
        f"{name}\n{textwrap.indent(inspect.getdoc(job), '    ')}"
        for name, job in sorted(available_jobs().items())
    ]
    print("\n\n".join(entries))
    return 0
