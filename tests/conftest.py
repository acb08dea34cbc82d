"""Shared pytest fixtures: the Spark session and the input data directories for the jobs."""

import os

import pytest

from driftless import FolderTable, Releases, build_session
from driftless.workspace import Workspace
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Tests read past stage metrics, and Spark evicts skipped stages as soon as the limit is hit.
        "spark.ui.retainedStages": "1000000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This time zone has DST transitions in the tested date range; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: the provided datasets and small generated edge-case ones."""
    root = os.environ["TEST_DATA_DIR"]
    provided_dirs = {name: f"{root}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1")}
    empty_tables_by_dataset = {
        "awkward": (),
        "empty_sources": awkward_tables.SOURCE_TABLES,
        "empty_replicas": awkward_tables.REPLICA_TABLES,
    }
    generated_dirs = {
        name: awkward_tables.write(tmp_path_factory.mktemp(name), without_rows=tables)
        for name, tables in empty_tables_by_dataset.items()
    }
    return provided_dirs | generated_dirs


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Releases(spark, str(tmp_path / "store"))


@pytest.fixture
def stored(store, work):
    """Return a factory that creates a ``FolderTable`` seeded with a DataFrame."""

    def create_table(df, keys, name="replica", **table_options):
        path = work.new_path(name)
        df.write.parquet(path)
        return FolderTable(store, name).create(
            df.schema, keys, initial_data=path, **table_options
        )

    return create_table


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable partition coalescing and auto-broadcast so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
