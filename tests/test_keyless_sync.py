"""Tests for keyless comparison and sync using small handcrafted tables."""

import pytest
from pyspark.sql import functions as F

from driftless import (
    Repeats,
    Sync,
    SyncError,
    ignore_case_and_padding,
    keyless_changes,
    sync_keyless,
)
from driftless.operators import apply, keyless, lookup
from driftless.operators.guards import check_keyless_contract
from tests.support import bag, counts, shuffled_rows, table

PEOPLE_SCHEMA = "ID int, FirstName string, LastName string, Department string"

pytestmark = pytest.mark.usefixtures("spark")


def sync(source, destination, **options):
    """Run a keyless sync from a sequence of payload values into an {id: value} destination."""
    source_df = table("v string", *[(value,) for value in source])
    return sync_keyless(
        source_df, table("id int, v string", *destination.items()), "id", **options
    )


def test_replaces_changed_rows_and_preserves_ids_of_unchanged_rows():
    # Fictional records from the keyless golden example in FIXTURES.md.
    source = table(
        PEOPLE_SCHEMA,
        (None, "Stanley", "Hudson", "Sales"),
        (None, "Phyllis", "Vance", "Sales"),
        (None, "Oscar", "Martinez", "Accounting"),
        (None, "Michael", "Scott", "Corporate"),
    )
    destination = table(
        PEOPLE_SCHEMA,
        (1, "Kevin", "Malone", "Accounting"),
        (2, "Stanley", "Hudson", None),
        (3, "Oscar", "Martinez", "Corporate"),
        (4, "Michael", "Scott", "Corporate"),
    )
    result = sync_keyless(source, destination, "ID")
    assert counts(result.outcome) == (0, 3, 0, 3)
    assert result.outcome.new_ids == range(5, 8)
    assert result.table.dtypes == destination.dtypes
    assert sorted(result.table.collect()) == [
        (4, "Michael", "Scott", "Corporate"),
        (5, "Oscar", "Martinez", "Accounting"),
        (6, "Phyllis", "Vance", "Sales"),
        (7, "Stanley", "Hudson", "Sales"),
    ]


@pytest.mark.parametrize(
    ("source", "destination", "repeats", "expected"),
    [
        pytest.param("ba", {}, "distinct", {1: "a", 2: "b"}, id="first load"),
        pytest.param(
            "ac", {1: "a", 2: "b"}, "refuse", {1: "a", 2: "c"}, id="id reused"
        ),
        pytest.param("c", {7: "a", 9: "b"}, "distinct", {1: "c"}, id="all replaced"),
        pytest.param(
            "ab", {-5: "a"}, "distinct", {-5: "a", -4: "b"}, id="negative ids"
        ),
        pytest.param("aa", {}, "distinct", {1: "a"}, id="source copies count once"),
        pytest.param("aab", {}, "ignore", {1: "b"}, id="source copies ignored"),
        pytest.param(
            "b",
            {1: "a", 2: "a"},
            "distinct",
            {1: "a", 2: "a", 3: "b"},
            id="copies stay",
        ),
        pytest.param(
            "abb", {4: "a", 9: "a"}, "mirror", {4: "a", 5: "b", 6: "b"}, id="mirrored"
        ),
    ],
)
def test_id_assignment_and_duplicate_handling(source, destination, repeats, expected):
    assert bag(sync(source, destination, repeats=repeats).table) == bag(
        expected.items()
    )


@pytest.mark.parametrize(
    ("source", "destination", "options", "rc"),
    [
        pytest.param("", {1: "a"}, {}, -4, id="empty source"),
        pytest.param(
            "b", {1: "a"}, {"scope": "v < 'b'"}, -4, id="empty inside the scope"
        ),
        pytest.param("b", {1: "a"}, {"max_deletes": 0}, -2, id="cap exceeded"),
        pytest.param("ab", {2**31 - 1: "a"}, {}, -2, id="id overflow"),
        pytest.param("aa", {}, {"repeats": "refuse"}, -5, id="source repeats"),
        pytest.param(
            "b", {1: "a", 2: "a"}, {"repeats": "refuse"}, -5, id="destination repeats"
        ),
    ],
)
def test_rejected_sync_leaves_destination_unchanged(source, destination, options, rc):
    result = sync(source, destination, **options)
    assert counts(result.outcome) == (rc, 0, 0, 0)
    assert bag(result.table) == bag(destination.items())


def test_id_must_be_a_single_unique_integer_column():
    df = table("id int, n int, v string", (1, 1, "a"), (2, 1, "b"))
    assert sync_keyless(df, df, ["id", "n"]).outcome.rc == -1
    assert sync_keyless(df, df, "v").outcome.rc == -1
    assert sync_keyless(df.select("id"), df, "id").outcome.rc == -2
    assert sync_keyless(df.filter("v = 'a'"), df, "n").outcome.rc == -5
    assert sync_keyless(df, df.replace(2, None), "id").outcome.rc == -5
    with pytest.raises(SyncError, match="repeated keys"):
        check_keyless_contract(df, df, "n")


def test_detects_value_moved_to_another_column():
    source = table("a string, b string", ("x", None))
    destination = table("id int, a string, b string", (1, None, "x"))
    assert bag(keyless_changes(source, destination, "id")) == bag(
        [(None, "x", None, "insert"), (1, None, "x", "delete")]
    )


@pytest.mark.parametrize("repeats", [Repeats.DISTINCT, Repeats.MIRROR])
def test_compares_payloads_using_collation(repeats):
    result = sync(
        ["A ", "b"],
        {3: "a", 4: "A"},
        collation=ignore_case_and_padding,
        repeats=repeats,
    )
    expected = (
        {3: "a", 4: "b"} if repeats is Repeats.MIRROR else {3: "a", 4: "A", 5: "b"}
    )
    assert bag(result.table) == bag(expected.items())


@pytest.mark.parametrize("options", [{}, {"ordered_ids": False}, {"repeats": "mirror"}])
def test_supports_special_column_names_and_map_values(spark, options):
    column_names = [
        "the.id",
        "op",
        "payload",
        "id",
        "part",
        "row",
        "_metadata",
        "form_0",
    ]
    df = spark.range(4).selectExpr(*["id"] * 7, "map(id, 'x')").toDF(*column_names)
    result = sync_keyless(df.filter("op > 0"), df.filter("op < 2"), "the.id", **options)
    assert counts(result.outcome) == (0, 2, 0, 1)
    assert bag(result.table.drop("the.id")) == bag(df.filter("op > 0").drop("the.id"))


@pytest.mark.usefixtures("as_if_large")
def test_mirrors_skewed_payloads_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(keyless, "COPIES_PER_CHUNK", 700)
    source = spark.range(9000).select(F.when(F.col("id") < 4000, "shrinks").alias("v"))
    destination = spark.range(1, 20001, 2).withColumn("v", F.lit("shrinks"))
    synced_df = sync_keyless(
        source, destination, "id", repeats="mirror", ordered_ids=False
    ).table
    retained_rows = [(i, "shrinks") for i in range(1, 8000, 2)]
    assert bag(synced_df) == bag(
        retained_rows + [(i, None) for i in range(8000, 13000)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_out_of_scope_rows_are_not_shuffled_and_highest_ids_are_reused(
    spark, stored, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(50_000).selectExpr("id", "id >= 49990 AS is_open", "id AS v")
    replica = stored(df, ["id"], partition_by="is_open")
    source = df.replace(49_999, -1, "v")
    with shuffled_rows(spark) as shuffle_counts:
        outcome = Sync(source, replica, "keyless", scope="is_open").run()
    assert (counts(outcome), list(outcome.new_ids)) == ((0, 1, 0, 1), [49_999])
    assert 0 < sum(shuffle_counts) < 200


def test_apply_keyless_inserts_rejects_id_overflow():
    changes = table("id int, v string, op string", (None, "b", "insert"))
    with pytest.raises(SyncError, match="do not fit"):
        apply.apply_keyless_inserts(
            table("id int, v string", (2**31 - 1, "a")), changes, "id"
        )
