"""Tests for keyed comparison and sync using small handcrafted tables."""

import pytest
from pyspark.sql import functions as F

from driftless import (
    BrokenKeys,
    Sync,
    classify_changes,
    ignore_case_and_padding,
    sync_keyed,
)
from driftless.operators import apply, sets
from driftless.operators.columns import with_defaults
from driftless.operators.explain import differing_columns
from driftless.outcome import SyncError
from driftless.plans.keyed import sync_incremental, sync_screened, sync_soft_delete
from tests.support import bag, counts, shuffled_rows, table

KEY_VALUE_SCHEMA = "k int, v string"
PEOPLE_SCHEMA = "FirstName string, LastName string, Department string"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def office():
    # Fictional records from the keyed golden example in FIXTURES.md.
    source = table(
        PEOPLE_SCHEMA,
        ("Oscar", "Martinez", "Accounting"),
        ("Phyllis", "Vance", "Sales"),
        ("Stanley", "Hudson", "Sales"),
    )
    destination = table(
        PEOPLE_SCHEMA,
        ("Kevin", "Malone", "Accounting"),
        ("Oscar", "Martinez", "Corporate"),
        ("Stanley", "Hudson", None),
    )
    return source, destination, ["FirstName", "LastName"]


def test_classifies_changes_by_composite_key(office):
    assert bag(classify_changes(*office)) == bag(
        [
            ("Kevin", "Malone", "delete"),
            ("Oscar", "Martinez", "update"),
            ("Phyllis", "Vance", "insert"),
            ("Stanley", "Hudson", "update"),
        ]
    )


def test_set_differences_include_both_versions_of_updated_rows(office):
    source, destination, _ = office
    assert bag(sets.source_minus_dest(source, destination)) == bag(source)
    assert bag(sets.dest_minus_source(source, destination)) == bag(destination)


def test_sync_reports_counts_and_matches_stepwise_apply(office):
    source, destination, keys = office
    result = sync_keyed(*office)
    message = "  Rows deleted:1 \r  Rows inserted:1 \r  Rows updated:2 \r"
    assert bag(result.report) == bag([(0, message, 1, 2, 1)])

    changes = classify_changes(*office)
    stepwise_df = apply.apply_deletes(destination, changes, keys)
    stepwise_df = apply.apply_inserts(stepwise_df, source, changes, keys)
    stepwise_df = apply.apply_updates(stepwise_df, source, changes, keys)
    assert bag(result.table) == bag(stepwise_df) == bag(source)


@pytest.mark.parametrize(
    ("source", "destination", "cap", "expected"),
    [
        pytest.param([], [(1, "a")], None, (-4, 0, 0, 0), id="empty source"),
        pytest.param([], [], None, (-4, 0, 0, 0), id="both empty"),
        pytest.param([(1, "a")], [], None, (0, 1, 0, 0), id="first load"),
        pytest.param(
            [(1, None)], [(1, None)], None, (0, 0, 0, 0), id="null equals null"
        ),
        pytest.param([(1, None)], [(1, "a")], None, (0, 0, 1, 0), id="value to null"),
        pytest.param([(2, "a")], [(1, "a")], None, (0, 1, 0, 1), id="key changes"),
        pytest.param([(1, "x")], [(1, "a"), (2, "b")], 1, (0, 0, 1, 1), id="cap met"),
        pytest.param(
            [(1, "x")], [(1, "a"), (2, "b")], 0, (-2, 0, 0, 0), id="cap exceeded"
        ),
        pytest.param(
            [(None, "a"), (1, "a")], [(1, "a")], None, (-5, 0, 0, 0), id="null key"
        ),
        pytest.param([(1, "a"), (1, "a")], [], None, (-5, 0, 0, 0), id="copies"),
        pytest.param(
            [(1, "a"), (1, "b")], [(2, "a")], 0, (-5, 0, 0, 0), id="two versions"
        ),
        pytest.param(
            [(1, "a")], [(1, "a"), (1, "b")], None, (-5, 0, 0, 0), id="broken replica"
        ),
    ],
)
def test_edge_cases(source, destination, cap, expected):
    result = sync_keyed(
        table(KEY_VALUE_SCHEMA, *source),
        table(KEY_VALUE_SCHEMA, *destination),
        ["k"],
        cap,
    )
    assert counts(result.outcome) == expected
    assert bag(result.table) == bag(source if result.outcome.ok else destination)


@pytest.mark.parametrize(
    ("source_columns", "keys", "rc", "mentions"),
    [
        (["k", "v"], [], -1, "no primary key"),
        (["k", "v"], ["other"], -1, "other"),
        (["v"], ["k"], -2, "lacks key"),
        (["k", "length(v) AS v"], ["k"], -2, "int in the source but string"),
        (["k", "string(raise_error('bad disk')) AS v"], ["k"], -2, "bad disk"),
    ],
)
def test_reports_key_schema_and_read_errors(source_columns, keys, rc, mentions, work):
    df = work.store(table(KEY_VALUE_SCHEMA, (1, "a")), "rows")
    outcome = sync_keyed(df.selectExpr(*source_columns), df, keys).outcome
    assert outcome.rc == rc
    assert mentions in outcome.msg


def test_rejects_variant_columns(spark):
    df = spark.sql("SELECT 1 AS k, parse_json('{}') AS v")
    assert sync_keyed(df, df, ["k"]).outcome.rc == -2


def test_matches_columns_by_name_and_preserves_destination_only_columns():
    source = table("extra int, V string, K int", (9, "new", 1), (9, "b", 2))
    destination = table(
        "k int, note string, v string, state string", (1, "mine", "old", "seen")
    )
    destination = destination.to(
        with_defaults(destination.schema, {"state": "'fresh'"})
    )
    synced_df = sync_keyed(source, destination, ["K"]).table
    assert synced_df.columns == destination.columns
    assert bag(synced_df) == bag([(1, "mine", "new", "seen"), (2, None, "b", "fresh")])


@pytest.mark.parametrize("broken_keys", BrokenKeys)
def test_supports_special_and_reserved_column_names(broken_keys):
    column_names = [
        "a.b",
        "op",
        "new",
        "old",
        "key_0",
        "x `y`",
        "before",
        "row",
        "count",
        "side",
    ]
    schema = ", ".join(f"c{i} int" for i in range(len(column_names)))
    source = table(schema, (1,) * 10, (2,) * 10).toDF(*column_names)
    destination = table(schema, (1,) + (0,) * 9, (3,) * 10).toDF(*column_names)
    result = sync_keyed(source, destination, ["a.b"], broken_keys=broken_keys)
    assert counts(result.outcome) == (0, 1, 1, 1)
    assert bag(result.table) == bag(source)
    assert result.changes.columns == [*column_names, "op_"]


def test_supports_wide_tables(spark):
    source = spark.range(3).selectExpr("id", *[f"id + {i} AS c{i}" for i in range(400)])
    destination = source.withColumn("c399", F.nullif("c399", F.lit(400)))
    assert counts(sync_keyed(source, destination, ["id"]).outcome) == (0, 0, 1, 0)


def test_compares_nested_types_by_value(spark):
    def make_df(*values):
        return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t(k, m, a)")

    source = make_df(
        "(1, map('a', 1, 'b', 2), array(map(1, 0D, 2, double('NaN'))))",
        "(2, map('a', null), array())",
    )
    destination = make_df(
        "(1, map('b', 2, 'a', 1), array(map(2, double('NaN'), 1, -0D)))",
        "(2, map(), array())",
    )
    assert bag(differing_columns(source, destination, ["k"])) == bag(
        [(2, "update", True, False)]
    )
    assert sets.source_minus_dest(source, destination).select("k").collect() == [(2,)]
    result = sync_keyed(source, destination, ["k"], broken_keys=BrokenKeys.SET_ASIDE)
    assert counts(result.outcome) == (0, 0, 1, 0)


def test_set_aside_skips_null_and_conflicting_keys():
    source = table(
        KEY_VALUE_SCHEMA,
        (None, "n"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, None),
        (3, "c"),
        (3, "d"),
    )
    destination = table(
        KEY_VALUE_SCHEMA, (2, "held"), (4, "gone"), (4, "gone"), (5, "x"), (5, "y")
    )
    result = sync_keyed(source, destination, ["k"], broken_keys=BrokenKeys.SET_ASIDE)
    assert counts(result.outcome) == (0, 1, 0, 1)
    assert bag(result.table) == bag([(1, "a"), (2, "held"), (5, "x"), (5, "y")])


def test_deduplicates_identical_destination_rows_without_counting_a_change():
    source = table(KEY_VALUE_SCHEMA, (1, "a"))
    result = sync_keyed(
        source, source.union(source), ["k"], broken_keys=BrokenKeys.SET_ASIDE
    )
    assert counts(result.outcome) == (0, 0, 0, 0)
    assert bag(result.table) == bag(source)


@pytest.mark.parametrize("collation", [ignore_case_and_padding, "UTF8_LCASE_RTRIM"])
def test_collated_sync_preserves_destination_case_and_padding(collation):
    source = table("k string, v string", ("ann ", "OPS"), ("BO", "Law"), ("Cy", "Tax"))
    destination = table("k string, v string", ("Ann", "Ops "), ("Bo", "Ops"))
    synced_df = sync_keyed(source, destination, ["k"], collation=collation).table
    assert bag(synced_df) == bag([("Ann", "Ops "), ("Bo", "Law"), ("Cy", "Tax")])
    assert synced_df.dtypes == destination.dtypes


@pytest.mark.parametrize("broken_keys", BrokenKeys)
def test_uses_declared_column_collation(stored, broken_keys):
    df = table("k string, v string", ("Ann", "a"), ("Bo", "b"))
    replica = stored(df.selectExpr("k COLLATE UTF8_LCASE AS k", "v"), ["k"])
    source = table("k string, v string", ("ANN", "a"), ("bo", "B"))
    assert counts(Sync(source, replica, broken_keys=broken_keys).run()) == (0, 0, 1, 0)
    assert bag(replica.read()) == bag([("Ann", "a"), ("Bo", "B")])


def test_soft_delete_is_idempotent_and_restores_reappearing_keys():
    source = table(KEY_VALUE_SCHEMA, (1, "a"), (2, "back"))
    destination_rows = [(2, "back", True), (3, "leaves", False), (4, "left", True)]
    result = sync_soft_delete(
        source,
        table(f"{KEY_VALUE_SCHEMA}, is_deleted boolean", *destination_rows),
        ["k"],
    )
    assert counts(result.outcome) == (0, 1, 1, 1)
    assert bag(result.table) == bag(
        [(1, "a", False), (2, "back", False), (3, "leaves", True), (4, "left", True)]
    )
    assert counts(sync_soft_delete(source, result.table, ["k"]).outcome) == (0, 0, 0, 0)


def test_incremental_sync_applies_deletes_when_no_rows_exceed_watermark():
    source = table(
        f"{KEY_VALUE_SCHEMA}, version int", (1, "unseen edit", 5), (3, "late entry", 1)
    )
    destination = table(f"{KEY_VALUE_SCHEMA}, version int", (1, "a", 5), (2, "b", 4))
    result = sync_incremental(source, destination, ["k"], "version")
    assert counts(result.outcome) == (0, 0, 0, 1)
    assert bag(result.table) == bag([(1, "a", 5)])


def test_incremental_sync_supports_binary_row_version_as_watermark():
    schema = f"{KEY_VALUE_SCHEMA}, version binary"
    source = table(schema, (1, "stale", b"\x00\xfe"), (2, "fresh", b"\x00\xff"))
    result = sync_incremental(
        source, table(schema, (1, "a", b"\x00\xfe")), ["k"], "version"
    )
    assert bag(result.table.drop("version")) == bag([(1, "a"), (2, "fresh")])


def test_dry_run_rejects_duplicate_keys():
    duplicates_df = table(KEY_VALUE_SCHEMA, (1, "a"), (1, "b"))
    with pytest.raises(SyncError, match="repeated keys"):
        classify_changes(duplicates_df, duplicates_df, ["k"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("screen_by", ["k DIV 100", "v DIV 100"])
def test_screened_sync_does_not_shuffle_keys_of_unchanged_groups(spark, screen_by):
    df = spark.range(20_000).selectExpr("id AS k", "id AS v")
    with shuffled_rows(spark) as shuffle_counts:
        result = sync_screened(df.replace(7, 8, "v"), df, ["k"], screen_by)
    assert counts(result.outcome) == (0, 0, 1, 0)
    assert sum(shuffle_counts) < 2000


def test_screened_sync_detects_duplicate_key_in_unchanged_group():
    result = sync_screened(
        table(KEY_VALUE_SCHEMA, (1, "a"), (1, "b")),
        table(KEY_VALUE_SCHEMA, (1, "a")),
        ["k"],
        "v",
    )
    assert result.outcome.rc == -5
