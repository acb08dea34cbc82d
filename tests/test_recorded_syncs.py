"""Tests for syncs with history, archive, undo, quarantine and conflict tables or resumable logs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from driftless import FolderTable, Sync
from driftless.plans import history, nightly
from driftless.plans.batches import sync_in_batches
from driftless.plans.merge import merge_into
from driftless.plans.quarantine import (
    sync_converting_types,
    sync_from_text_files,
    sync_with_quarantine,
)
from driftless.sources.delimited import LineField, read_lines, write_lines
from driftless.sources.layout import key_ranges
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
NEW_ROWS = [(1, "a"), (2, None), (4, "d")]
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))

pytestmark = pytest.mark.usefixtures("spark")


def test_history_adds_versions_only_for_changed_rows(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    history.initialize_history(replica, MONDAY)
    history.sync_with_history(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica, TUESDAY)
    history.sync_with_history(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica, WEDNESDAY)
    assert bag(history.all_versions(replica)) == bag(
        [
            (1, "a", MONDAY, None, None),
            (2, "b", MONDAY, TUESDAY, "update"),
            (2, None, TUESDAY, None, None),
            (3, "c", MONDAY, TUESDAY, "delete"),
            (4, "d", TUESDAY, None, None),
        ]
    )


def test_history_is_not_published_when_sync_fails(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], checks=["k < 4"])
    history.initialize_history(replica, MONDAY)
    assert (
        history.sync_with_history(
            table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica, TUESDAY
        ).rc
        == -3
    )
    assert replica.companion("history").read().isEmpty()


def test_deletes_are_archived_once(stored):
    initial_df = table(
        f"{KEY_VALUE_SCHEMA}, own string", (1, "a", "x"), (2, "b", "y"), (3, "c", "z")
    )
    replica = stored(initial_df, ["k"])
    source = table("v string", ("a",), ("d",))
    for expected in [(0, 1, 0, 2), (0, 0, 0, 0)]:
        assert counts(history.sync_archiving_deletes(source, replica)) == expected
    archive_df = replica.companion("archive").read()
    assert bag(archive_df) == bag([(2, "b", "y", True), (3, "c", "z", False)])


def test_undo_restores_previous_rows_only_once(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    history.sync_with_undo(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica)
    assert bag(replica.read()) == bag(NEW_ROWS)
    assert counts(history.undo_sync(reopen_table(replica))) == (0, 1, 1, 1)
    assert history.undo_sync(replica).rc == -5
    assert bag(replica.read()) == bag(OLD_ROWS)


def test_undo_is_rejected_after_subsequent_write(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    history.sync_with_undo(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica)
    Sync(table(KEY_VALUE_SCHEMA, (3, "later")), replica).run()
    assert history.undo_sync(replica).rc == -5


def test_null_and_conflicting_keys_are_quarantined_with_reason(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    source = table(
        KEY_VALUE_SCHEMA, (None, "n"), (1, "a"), (1, "a"), (2, "x"), (2, "y")
    )
    quarantine = replica.companion("quarantine")
    assert counts(sync_with_quarantine(source, replica, quarantine)) == (0, 0, 0, 1)
    assert bag(quarantine.read()) == bag(
        [("null_key", (None, "n")), ("conflict", (2, "x")), ("conflict", (2, "y"))]
    )


def test_malformed_line_does_not_cause_delete(stored, tmp_path):
    # The malformed input file is synthetic test data.
    (tmp_path / "day.txt").write_text("1;new\n2;cut;here\n\nx;y\n")
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    fields = [LineField("k", "int"), LineField("v")]
    quarantine = replica.companion("quarantine")
    result = sync_from_text_files(
        f"{tmp_path}/day.txt", fields, replica, quarantine, ";"
    )
    assert counts(result) == (0, 0, 1, 1)
    assert bag(replica.read()) == bag([(1, "new"), (2, "b")])
    assert bag(quarantine.read().select("reason", "row.raw_line")) == bag(
        [("field_count", "2;cut;here"), ("field_count", ""), ("bad_value", "x;y")]
    )


def test_text_round_trip_preserves_lines_and_file_names(spark, tmp_path):
    lines = [
        ("001", 1, "\ufeffAnn|Oak"),
        ("001", 2, ""),
        ("a/b 5%.txt", 3, ""),
        ("001", 4, "\ufeff\r"),
    ]
    write_lines(
        table("file_name string, line_no int, raw_line string", *lines),
        f"{tmp_path}/day",
    )
    assert bag(read_lines(spark, f"{tmp_path}/day")) == bag(
        (name, line) for name, _, line in lines
    )


def test_quarantine_is_published_atomically_with_replica(stored):
    replica = stored(
        table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"], checks=["v <> 'rejected'"]
    )
    quarantine = replica.companion("quarantine")
    assert sync_with_quarantine(
        table(KEY_VALUE_SCHEMA, *OLD_ROWS, (None, "first")), replica, quarantine
    ).ok
    for row, limit, expected_rc in [(OLD_ROWS[0], 0, -2), ((1, "rejected"), None, -3)]:
        source = table(KEY_VALUE_SCHEMA, row, (None, "later"))
        assert (
            sync_with_quarantine(source, replica, quarantine, limit).rc == expected_rc
        )
        assert bag(quarantine.read().select("row.v")) == bag([("first",)])
    with pytest.raises(SimulatedCrash):
        sync_with_quarantine(
            table(KEY_VALUE_SCHEMA, *NEW_ROWS),
            replica,
            with_simulated_crash(quarantine, 1, after=True),
        )
    assert (bag(replica.read()), quarantine.read().count()) == (bag(NEW_ROWS), 0)


def test_each_batch_writes_only_its_key_ranges(spark, stored):
    df = spark.range(2000)
    replica = stored(df, ["id"], partition_by=key_ranges(df, "id", 20))
    initial_files = list_files(replica.address)
    assert counts(sync_in_batches(df.filter("id % 10 > 0"), replica, batches=4)) == (
        0,
        0,
        0,
        200,
    )
    new_files = [
        file
        for file in list_files(replica.address) - initial_files
        if file.suffix == ".parquet"
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 1.2 * 2000


def test_failed_casts_are_quarantined_and_rounding_is_idempotent(stored):
    prices_df = table("k int, price int", (1, 5), (2, 6), (3, 7))
    replica = stored(prices_df.selectExpr("k", "CAST(price AS DECIMAL(3, 1))"), ["k"])
    source = table(
        "k string, price double", ("1", 1.46), ("2", 100.0), ("four", 1.0), (" 5", None)
    )
    quarantine = replica.companion("quarantine")
    for expected in [(0, 1, 1, 1), (0, 0, 0, 0)]:
        assert counts(sync_converting_types(source, replica, quarantine)) == expected
    assert bag(replica.read()) == bag([(1, 1.5), (2, 6), (5, None)])
    assert bag(quarantine.read().select("reason", "row.original")) == bag(
        [("misfit:price", ("2", 100.0)), ("misfit:k", ("four", 1.0))]
    )


def test_merge_preserves_local_edits_and_records_conflicts(stored):
    schema = "k int, a int, b int"
    base = table(schema, (1, 0, 0), (2, 0, 0), (3, 0, 0))
    upstream = table(schema, (1, 5, 0), (2, 5, 0), (4, 0, 0))
    replica = stored(table(schema, (1, 0, 7), (2, 7, 0), (3, 0, 0)), ["k"])
    merge_into(base, upstream, replica)
    assert bag(replica.read()) == bag([(1, 5, 7), (2, 7, 0), (4, 0, 0)])
    expected_conflict = ((2,), "conflict", (2, 0, 0), (2, 5, 0), (2, 7, 0))
    assert bag(replica.companion("conflicts").read()) == bag([expected_conflict])


def test_batched_sync_resumes_from_staged_changes(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    with pytest.raises(SimulatedCrash):
        sync_in_batches(
            table(KEY_VALUE_SCHEMA, *NEW_ROWS),
            with_simulated_crash(replica, at_publish=3),
            batches=3,
        )
    assert bag(reopen_table(replica).read()) == bag(OLD_ROWS[:2])

    result = sync_in_batches(
        table(KEY_VALUE_SCHEMA, (9, "not read")), reopen_table(replica), batches=3
    )
    assert counts(result) == (0, 1, 1, 1)
    assert bag(replica.read()) == bag(NEW_ROWS)
    log_df = (
        replica.companion("batches").read().select("batch_no", "last_k", "rows_after")
    )
    assert bag(log_df) == bag([(1, 3, 2), (2, 2, 2), (3, 4, 3)])


def test_staged_batches_are_discarded_after_external_write(stored):
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS), ["k"])
    with pytest.raises(SimulatedCrash):
        sync_in_batches(
            table(KEY_VALUE_SCHEMA, *NEW_ROWS),
            with_simulated_crash(replica, at_publish=2),
            batches=2,
        )
    Sync(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica).run()
    assert counts(
        sync_in_batches(table(KEY_VALUE_SCHEMA, *NEW_ROWS), replica, batches=2)
    ) == (0, 0, 0, 0)
    assert bag(replica.read()) == bag(NEW_ROWS)


@pytest.fixture
def snapshots():
    rows_by_date = {
        MONDAY: OLD_ROWS,
        TUESDAY: [*OLD_ROWS, (4, "d")],
        WEDNESDAY: [*OLD_ROWS, (4, "d"), (5, "e")],
    }
    rows = [
        (day, *row)
        for day, snapshot_rows in rows_by_date.items()
        for row in snapshot_rows
    ]
    return table(f"snapshot_date date, {KEY_VALUE_SCHEMA}", *rows)


def test_replay_resumes_at_first_unlogged_delivery(stored, snapshots):
    snapshot_dates = [MONDAY, WEDNESDAY, TUESDAY]
    delivery_rows = [
        (day, datetime(2025, 3, 6, hour)) for hour, day in enumerate(snapshot_dates)
    ]
    deliveries_df = table(
        "snapshot_date date, arrived_at timestamp_ntz", *delivery_rows
    )
    replica = stored(table(KEY_VALUE_SCHEMA, *OLD_ROWS[:2]), ["k"])
    with pytest.raises(SimulatedCrash):
        nightly.replay_deliveries(
            deliveries_df, snapshots, with_simulated_crash(replica, 3, after=True)
        )
    log_df = nightly.replay_deliveries(deliveries_df, snapshots, reopen_table(replica))
    assert bag(
        log_df.select("snapshot_date", "outcome", "inserts", "rows_after")
    ) == bag(
        [
            (MONDAY, "applied", 1, 3),
            (WEDNESDAY, "applied", 2, 5),
            (TUESDAY, "stale", 0, 5),
        ]
    )


def test_keyless_snapshot_sync_resumes_and_preserves_surrogate_keys(store, snapshots):
    schema = table(f"id int, {KEY_VALUE_SCHEMA}, inserted_on date").schema
    replica = FolderTable(store, "replica").create(schema, ["id"])
    with pytest.raises(SimulatedCrash):
        nightly.follow_snapshots_keyless(
            snapshots, with_simulated_crash(replica, at_publish=2)
        )
    initial_rows = bag(replica.read())
    results = nightly.follow_snapshots_keyless(snapshots, reopen_table(replica))
    assert sorted(row[0] for row in initial_rows) == [1, 2, 3]
    assert list(results) == [TUESDAY, WEDNESDAY]
    assert bag(replica.read()) == initial_rows + bag(
        [(4, 4, "d", TUESDAY), (5, 5, "e", WEDNESDAY)]
    )
