"""Tests for publishing to folder and catalog destinations: writes, atomicity and read isolation."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from driftless import (
    CatalogTable,
    PartitionedCatalogTable,
    Sync,
    TableName,
    sync_by_name,
    sync_keyed,
    sync_many,
)
from driftless.filesystem import write_text_atomic
from driftless.operators.changeset import read_changeset, stage_changeset
from driftless.outcome import ACTION_ERRORS
from driftless.sources.catalog import in_partitions
from tests.support import (
    SimulatedCrash,
    bag,
    counts,
    list_files,
    reopen_table,
    with_simulated_crash,
    table,
)

KEY_VALUE_SCHEMA = "k int, v string"
OLD_ROWS = [(1, "a"), (2, "b"), (3, "c")]
NEW_ROWS = [(1, "a"), (2, "changed"), (4, "d")]

pytestmark = pytest.mark.usefixtures("spark")


def test_sync_is_idempotent_and_cleans_up_staging_data(stored, store):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    pre_sync_df = replica.read()
    sync = Sync(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica)
    assert counts(sync.run()) == (0, 1, 1, 1)
    written_files = list_files(store.root)
    assert counts(sync.run()) == (0, 0, 0, 0)
    assert list_files(store.root) == written_files
    assert sync.work.is_empty()
    assert bag(reopen_table(replica).read()) == bag(NEW_ROWS)
    assert bag(pre_sync_df) == bag(OLD_ROWS)


def test_check_constraint_violation_rolls_back_entire_write(stored):
    replica = stored(
        table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], checks=["length(v) < 3"]
    )
    outcome = Sync(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica).run()
    assert counts(outcome) == (-3, 0, 0, 0)
    assert "length(v) < 3" in outcome.msg
    assert bag(reopen_table(replica).read()) == bag(OLD_ROWS)


def test_check_constraints_allow_nulls_and_skip_unchanged_rows(stored):
    replica = stored(
        table(KEY_VALUE_SCHEMA, (1, "too long"), (2, "b")),
        ["k"],
        checks=["length(v) < 3"],
    )
    assert counts(
        Sync(table(KEY_VALUE_SCHEMA, (1, "too long"), (2, None)), replica).run()
    ) == (0, 0, 1, 0)


def test_inserts_are_appended(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    files_before = set(replica.read().inputFiles())
    assert counts(
        Sync(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica, ops=["insert"]).run()
    ) == (0, 1, 0, 0)
    assert files_before < set(replica.read().inputFiles())
    assert bag(replica.read()) == bag([*OLD_ROWS, (4, "d")])


def test_only_changed_partitions_are_rewritten(stored):
    initial_rows = [
        (1, "stays", "x"),
        (2, "a/b=*", "moves"),
        (3, None, "y"),
        (4, "", "z"),
        (5, "g", "w"),
    ]
    replica = stored(
        table("k int, part string, own string", *initial_rows),
        ["k"],
        partition_by="part",
    )
    folders_before = replica.version.folders
    source = table("k int, part string", (1, "stays"), (2, "Ünï"), (3, None))
    assert counts(Sync(source, replica).run()) == (0, 0, 1, 2)
    assert bag(replica.read()) == bag(
        [(1, "stays", "x"), (2, "Ünï", "moves"), (3, None, "y")]
    )
    assert replica.version.folders["stays"] == folders_before["stays"]
    assert len(replica.version.folders) == 3


def test_partitioned_sync_handles_session_time_zone_change(stored, settings):
    df = table(KEY_VALUE_SCHEMA, *OLD_ROWS)
    replica = stored(df, ["k"], partition_by="date(timestamp_seconds(k))")
    settings({"spark.sql.session.timeZone": "UTC"})
    assert Sync(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica).run().ok
    assert bag(replica.read()) == bag(NEW_ROWS)


def test_transaction_commits_successful_syncs_atomically(stored, store):
    first, second = (
        stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], name)
        for name in ("first", "second")
    )
    failing = stored(
        table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], "failing", checks=["false"]
    )
    replicas = [first, failing, second]
    releases_dir = Path(store.root, "_releases")
    initial_release_count = len(list(releases_dir.glob("*.json")))
    with store.transaction() as txn:
        outcomes = [
            Sync(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica.within(txn)).run()
            for replica in replicas
        ]
        assert bag(first.within(txn).read()) == bag(NEW_ROWS)
        assert bag(reopen_table(first).read()) == bag(OLD_ROWS)
    assert [outcome.rc for outcome in outcomes] == [0, -3, 0]
    assert [bag(reopen_table(replica).read()) for replica in replicas] == [
        bag(NEW_ROWS),
        bag(OLD_ROWS),
        bag(NEW_ROWS),
    ]
    assert len(list(releases_dir.glob("*.json"))) == initial_release_count + 1


def test_transaction_rolls_back_on_exception(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    with pytest.raises(SimulatedCrash), replica.transaction() as txn:
        txn.replace(table(KEY_VALUE_SCHEMA, *NEW_ROWS))
        raise SimulatedCrash
    assert bag(replica.read()) == bag(OLD_ROWS)


def test_rejects_nested_transactions(stored):
    with stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"]).transaction() as txn:
        with pytest.raises(TypeError, match="do not nest"), txn.transaction():
            pass


def test_transaction_does_not_overwrite_concurrent_write(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    with pytest.raises(FileExistsError), replica.transaction() as txn:
        txn.append(table(KEY_VALUE_SCHEMA, (9, "loses")))
        reopen_table(replica).replace(table(KEY_VALUE_SCHEMA, *NEW_ROWS))
    assert bag(replica.read()) == bag(NEW_ROWS)
    [superseded_folder] = replica.superseded_folders()
    assert not any(superseded_folder in file for file in replica.read().inputFiles())


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_sync_can_be_retried(stored, after_publishing):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    source = table("v string", ("a",), ("z",))
    interrupted_sync = Sync(
        source,
        with_simulated_crash(replica, 1, after_publishing),
        "keyless",
        run_id="../night 1",
    )
    with pytest.raises(SimulatedCrash):
        interrupted_sync.run()
    other_table = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], "other")
    assert (
        Sync(table(KEY_VALUE_SCHEMA), other_table, run_id="../night 1").run().rc == -4
    )
    assert not interrupted_sync.work.is_empty()
    retry = Sync(source, reopen_table(replica), "keyless", run_id="../night 1")
    assert counts(retry.run()) == ((0, 0, 0, 0) if after_publishing else (0, 1, 0, 2))
    assert bag(reopen_table(replica).read()) == bag([(1, "a"), (2, "z")])
    assert interrupted_sync.work.is_empty()


def test_publish_ignores_source_changes_made_after_comparison(spark, stored, tmp_path):
    path = str(tmp_path / "source")
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    table(KEY_VALUE_SCHEMA, *NEW_ROWS).write.parquet(path)
    with sync_keyed(spark.read.parquet(path), replica.read(), ["k"]) as result:
        table(KEY_VALUE_SCHEMA, (9, "later")).write.parquet(path, mode="overwrite")
        result.publish(replica)
    assert bag(replica.read()) == bag(NEW_ROWS)


def test_one_failure_does_not_stop_concurrent_syncs(spark, stored):
    valid_df = table(KEY_VALUE_SCHEMA, *NEW_ROWS)
    sources = {
        "a": valid_df,
        "b": "no_such_table",
        "c": table(KEY_VALUE_SCHEMA),
        "d": valid_df,
    }
    replicas = {
        name: stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], name)
        for name in sources
    }
    outcomes = sync_many(
        spark, [Sync(sources[name], replicas[name]) for name in sources]
    )
    assert dict(outcomes.select("table_name", "rc").collect()) == {
        "a": 0,
        "b": -2,
        "c": -4,
        "d": 0,
    }
    contents = [bag(replica.read()) for replica in replicas.values()]
    assert contents == [bag(NEW_ROWS), bag(OLD_ROWS), bag(OLD_ROWS), bag(NEW_ROWS)]


def test_partially_written_changeset_is_not_readable(spark, work):
    path = work.new_path("changes")
    op = F.when(F.col("id") < 7, "insert").otherwise(F.raise_error("bad disk"))
    with pytest.raises(ACTION_ERRORS):
        stage_changeset(spark.range(8).withColumn("op", op), path)
    with pytest.raises(FileNotFoundError):
        read_changeset(spark, path)


def test_atomic_write_does_not_overwrite_existing_release(spark, tmp_path):
    write_text_atomic(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        write_text_atomic(spark, f"{tmp_path}/1.json", "second")
    assert (tmp_path / "1.json").read_text() == "first"


@pytest.fixture
def in_catalog(spark, tmp_path):
    """Return a factory that creates managed catalog tables via DDL, each in its own database."""

    def create_table(ddl, rows):
        table_name = TableName("spark_catalog", f"db_{uuid4().hex}", "people")
        spark.sql(
            f"CREATE DATABASE {table_name.schema} LOCATION '{tmp_path / table_name.schema}'"
        )
        spark.sql(
            f"CREATE TABLE {table_name.qualified(spark)} {ddl} "
            "TBLPROPERTIES ('driftless.primary_key' = 'k')"
        )
        insert_sql = f"INSERT INTO {table_name.qualified(spark)} (k, v) TABLE {{rows}}"
        spark.sql(insert_sql, rows=table(KEY_VALUE_SCHEMA, *rows))
        return table_name

    return create_table


def test_catalog_sync_preserves_file_format_and_column_defaults(spark, in_catalog):
    source = in_catalog("(v string, k int) USING parquet", NEW_ROWS)
    replica = in_catalog(
        "(k int, v string, state string DEFAULT 'old') USING orc", OLD_ROWS
    )
    spark.sql(
        f"ALTER TABLE {replica.qualified(spark)} ALTER COLUMN state SET DEFAULT 'new'"
    )
    assert counts(sync_by_name(spark, source, replica, max_deletes=0)) == (-2, 0, 0, 0)
    assert counts(sync_by_name(spark, source, replica)) == (0, 1, 1, 1)
    synced_df = spark.table(replica.qualified(spark))
    assert bag(synced_df) == bag(
        [(1, "a", "old"), (2, "changed", "old"), (4, "d", "new")]
    )
    assert all(file.endswith(".orc") for file in synced_df.inputFiles())
    assert [t.name for t in spark.catalog.listTables(replica.schema)] == ["people"]


def test_varchar_length_violation_rolls_back_catalog_sync(spark, in_catalog):
    source = in_catalog("(k int, v string) USING parquet", NEW_ROWS)
    replica = in_catalog("(k int, v varchar(3)) USING parquet", OLD_ROWS)
    outcome = sync_by_name(spark, source, replica)
    assert (outcome.rc, "length limitation" in outcome.msg) == (-3, True)
    assert bag(spark.table(replica.qualified(spark))) == bag(OLD_ROWS)


def test_error_message_includes_table_names(spark, in_catalog):
    source, replica = (
        in_catalog("(k int, v string) USING parquet", rows) for rows in ([], OLD_ROWS)
    )
    outcome = sync_by_name(spark, source, replica)
    assert outcome.rc == -4
    assert (
        source.qualified(spark) in outcome.msg
        and replica.qualified(spark) in outcome.msg
    )


PARTITIONED = "(k int, v string) USING parquet PARTITIONED BY (v)"
PARTITIONED_ROWS_BEFORE = [
    (1, "stays"),
    (2, "moves"),
    (3, None),
    (4, None),
    (5, "it's 5%/a b"),
]
PARTITIONED_ROWS_AFTER = [
    (1, "stays"),
    (2, "new 10%20"),
    (3, None),
    (5, "it's 5%/a b"),
    (6, "it's 5%/a b"),
]


@pytest.mark.parametrize("kind", ["folders", "catalog", "catalog partitions"])
def test_publish_fails_if_destination_changed_since_comparison(
    spark, stored, in_catalog, kind
):
    if kind == "folders":
        replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    elif kind == "catalog":
        replica = in_catalog("(k int, v string) USING parquet", OLD_ROWS).open(spark)
    else:
        replica = in_catalog(PARTITIONED, OLD_ROWS).open(spark, by_partition=True)
    source_rows = [*OLD_ROWS, (4, "d")]
    first, stale = (
        sync_keyed(table(KEY_VALUE_SCHEMA, *source_rows), replica.read(), ["k"])
        for _ in range(2)
    )
    assert [result.publish(replica).rc for result in (first, first, stale)] == [
        0,
        -3,
        -3,
    ]
    assert bag(replica.read()) == bag(source_rows)


def test_partitioned_table_is_rejected_before_comparison_unless_by_partition(
    spark, in_catalog
):
    replica = in_catalog(PARTITIONED, OLD_ROWS)
    unreadable_df = spark.range(1).select(
        F.raise_error("compared").cast("int").alias("k")
    )
    outcome = Sync(unreadable_df, CatalogTable(spark, replica.qualified(spark))).run()
    assert (outcome.rc, "by partition" in outcome.msg) == (-3, True)

    files_before = set(spark.table(replica.qualified(spark)).inputFiles())
    source = in_catalog(PARTITIONED, [*OLD_ROWS, (4, "c")])
    assert counts(sync_by_name(spark, source, replica, by_partition=True)) == (
        0,
        1,
        0,
        0,
    )
    [replaced_file] = files_before - set(
        spark.table(replica.qualified(spark)).inputFiles()
    )
    assert "v=c" in replaced_file


def test_only_changed_multi_column_partitions_are_written(spark, in_catalog):
    rows = [(1, "a"), (1, None), (2, "a"), (2, None)]
    table_name = in_catalog(
        "(own int, k int, v string) USING parquet PARTITIONED BY (k, v)", rows
    )
    replica = table_name.open(spark, by_partition=True)
    files_before = set(replica.read().inputFiles())
    partition_specs = [{"k": "1", "v": "a"}, {"k": "2", "v": None}]
    assert bag(in_partitions(replica.read(), partition_specs).drop("own")) == bag(
        [rows[0], rows[3]]
    )
    sync = Sync(
        table(KEY_VALUE_SCHEMA, (2, "a"), (2, "b")),
        replica,
        keys=["k", "v"],
        broken_keys="set_aside",
    )
    assert counts(sync.run()) == (0, 1, 0, 1)
    assert len(files_before & set(replica.read().inputFiles())) == 3
    assert bag(replica.read().drop("own")) == bag([*rows[1:], (2, "b")])


def test_only_changed_catalog_partitions_get_new_locations(spark, in_catalog, tmp_path):
    replica = PartitionedCatalogTable(
        spark, in_catalog(PARTITIONED, PARTITIONED_ROWS_BEFORE).qualified(spark)
    )
    files_before = list_files(tmp_path)
    input_files_before = set(replica.read().inputFiles())
    assert counts(
        Sync(table(KEY_VALUE_SCHEMA, *PARTITIONED_ROWS_AFTER), replica).run()
    ) == (0, 1, 1, 1)
    assert bag(replica.read()) == bag(PARTITIONED_ROWS_AFTER)
    [unchanged_file] = input_files_before & set(replica.read().inputFiles())
    assert "v=stays" in unchanged_file
    assert spark.sql(f"SHOW PARTITIONS {replica.name}").count() == 4
    assert files_before < list_files(tmp_path)


def test_failed_partition_swap_is_rolled_back(spark, in_catalog, monkeypatch):
    replica = PartitionedCatalogTable(
        spark, in_catalog(PARTITIONED, PARTITIONED_ROWS_BEFORE).qualified(spark)
    )
    original_point = replica._point
    should_fail = iter([False, False, True])

    def fail_on_third_call(*args):
        if next(should_fail, False):
            raise OSError("the catalog is down")
        original_point(*args)

    monkeypatch.setattr(replica, "_point", fail_on_third_call)
    assert (
        Sync(table(KEY_VALUE_SCHEMA, *PARTITIONED_ROWS_AFTER), replica).run().rc == -3
    )
    assert bag(replica.read()) == bag(PARTITIONED_ROWS_BEFORE)
