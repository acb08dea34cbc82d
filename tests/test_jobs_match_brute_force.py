"""Test jobs with no SQL equivalent using Python references, exact counts or held-out accuracy."""

import json
import math
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from driftless import Sync
from driftless.jobs import audits, comparisons, rosters, runs, streams
from driftless.jobs.streams_sql import APPENDED_BOOKINGS
from driftless.jobs.tables import TIMECARD_PAYLOAD, Tables
from driftless.jobs.tables_sql import (
    ACCESS_CHANGES_CTES,
    BOOKING_CHANGES_CTES,
    ROSTER_COLUMNS,
    STAFF_OPS_CTES,
)
from tests.support import bag, sql_rows

SMALL_DATASETS = ["sf0.001", "awkward", "empty_sources", "empty_replicas"]
LARGE_DATASETS = ["sf0.01", "sf0.1"]
CUTOFF = datetime(2025, 3, 1)


@pytest.fixture
def folder(request, data_dirs):
    return data_dirs[request.param]


def parametrize_datasets(*names):
    return pytest.mark.parametrize("folder", names, indirect=True)


def extracts(data_dir):
    extracts_by_date = defaultdict(set)
    for snapshot_date, *row in sql_rows(
        data_dir, f"SELECT snapshot_date, {ROSTER_COLUMNS} FROM roster_snapshots"
    ):
        extracts_by_date[snapshot_date].add(tuple(row))
    return extracts_by_date


@parametrize_datasets("sf0.001", "awkward", "empty_sources")
def test_nightly_replay(spark, folder):
    replica = {
        row[:2]: row[2:]
        for row in sql_rows(folder, f"SELECT {ROSTER_COLUMNS} FROM roster_replica")
    }
    extracts_by_date = extracts(folder)
    applied_dates = []
    expected = []
    for snapshot_date, _ in sql_rows(
        folder, "FROM roster_deliveries ORDER BY arrived_at, snapshot_date"
    ):
        versions_by_key = defaultdict(list)
        for row in extracts_by_date[snapshot_date]:
            if None not in row[:2]:
                versions_by_key[row[:2]].append(row[2:])
        valid_rows = {
            key: versions[0]
            for key, versions in versions_by_key.items()
            if len(versions) == 1
        }
        deleted_keys = replica.keys() - versions_by_key.keys()
        if any(applied_date > snapshot_date for applied_date in applied_dates):
            outcome = ("stale", None, 0, 0, 0)
        elif not extracts_by_date[snapshot_date]:
            outcome = ("empty", -4, 0, 0, 0)
        elif 5 * len(deleted_keys) > len(replica):
            outcome = ("too_many_deletes", -2, 0, 0, 0)
        else:
            updates = sum(
                replica.get(key, values) != values for key, values in valid_rows.items()
            )
            outcome = (
                "applied",
                0,
                len(valid_rows.keys() - replica.keys()),
                updates,
                len(deleted_keys),
            )
            replica = {
                key: values
                for key, values in replica.items()
                if key not in deleted_keys
            } | valid_rows
            applied_dates.append(snapshot_date)
        expected.append((snapshot_date, *outcome, len(replica)))
    assert bag(rosters.sync_nightly_replay(spark, folder)) == bag(expected)


@parametrize_datasets("sf0.001", "awkward", "empty_sources")
def test_keyless_nightly(spark, folder):
    insert_dates = {}
    for snapshot_date, rows in sorted(extracts(folder).items()):
        insert_dates = {row: insert_dates.get(row, snapshot_date) for row in rows}
    result = sorted(rosters.sync_keyless_nightly(spark, folder).collect())
    assert bag(row[1:] for row in result) == bag(
        (*row, snapshot_date) for row, snapshot_date in insert_dates.items()
    )
    assert len({row.row_id for row in result if row.row_id > 0}) == len(result)
    assert [row.inserted_on for row in result] == sorted(insert_dates.values())


@parametrize_datasets("sf0.01", "awkward")
def test_linguistic_collation(spark, folder):
    def normalize_width_and_kana(text, form):
        normalized = unicodedata.normalize(form, text).rstrip(" ")
        return normalized.translate(
            {code: code - 0x60 for code in range(ord("ァ"), ord("ヶ") + 1)}
        )

    def group_by_collated_key(rows):
        groups = defaultdict(list)
        for row in rows:
            if None not in row[:2]:
                first_name = (
                    normalize_width_and_kana(row[0], "NFKC")
                    .replace("I", "ı")
                    .replace("İ", "i")
                    .lower()
                )
                last_name = normalize_width_and_kana(row[1], "NFKD").lower()
                groups[
                    first_name,
                    "".join(c for c in last_name if not unicodedata.combining(c)),
                ].append(row)
        return groups

    def distinct_payloads(rows):
        return {
            (
                department
                and unicodedata.normalize("NFD", department).lower().rstrip(" "),
                *other_values,
            )
            for _, _, department, *other_values in rows
        }

    source, replica = (
        group_by_collated_key(
            sql_rows(folder, f"SELECT {ROSTER_COLUMNS} FROM roster_intl_{side}")
        )
        for side in ("source", "replica")
    )
    expected = []
    for key in source.keys() | replica.keys():
        if (
            len(replica[key]) > 1
            or len(distinct_payloads(source[key])) > 1
            or distinct_payloads(source[key]) == distinct_payloads(replica[key])
        ):
            expected += replica[key]
        elif source[key]:
            min_row = min(source[key], key=lambda row: (*row[:2], row[2] or ""))
            expected.append((replica[key] or [min_row])[0][:2] + min_row[2:])
    assert bag(rosters.sync_linguistic_collation(spark, folder)) == bag(expected)


@parametrize_datasets("sf0.01", "awkward", "empty_sources")
def test_json_payload_comparison(spark, folder):
    def canonicalize(text):
        try:
            document = json.loads(text, parse_int=float)
        except ValueError:
            return None
        return (
            json.dumps(document, sort_keys=True) if isinstance(document, dict) else None
        )

    def classify_pair(*texts):
        if None in texts:
            return "one_null"
        canonical_forms = set(map(canonicalize, texts))
        return (
            "unreadable"
            if None in canonical_forms
            else "same_value" if len(canonical_forms) == 1 else "different"
        )

    pairs = sql_rows(
        folder,
        """SELECT staff_id, s.profile, r.profile
        FROM staff_source s JOIN staff_replica r USING (staff_id)""",
    )
    expected = [(key, classify_pair(new, old)) for key, new, old in pairs if new != old]
    assert bag(comparisons.compare_json_payload(spark, folder)) == bag(expected)


@parametrize_datasets(*SMALL_DATASETS)
def test_appended_bookings(spark, folder):
    appended_rows = streams.stream_keyless_append(spark, folder).collect()
    [(max_row_id,)] = sql_rows(
        folder, "SELECT coalesce(max(row_id), 0) FROM timecard_replica"
    )
    assert bag(row[1:] for row in appended_rows) == bag(
        sql_rows(folder, APPENDED_BOOKINGS)
    )
    assert sorted(row.row_id - max_row_id for row in appended_rows) == list(
        range(1, len(appended_rows) + 1)
    )


@parametrize_datasets(*SMALL_DATASETS, "sf0.01")
def test_fingerprints_match_iff_partitions_are_in_sync(spark, folder):
    expected_sql = f"""
        WITH {BOOKING_CHANGES_CTES}
        SELECT work_date, count(*) FILTER (in_source > 0), count(*) FILTER (in_replica > 0),
               bool_and(in_source > 0 AND in_replica > 0)
        FROM copies GROUP BY 1"""
    partitions = audits.partition_fingerprints(spark, folder).collect()
    assert bag((*partition[:3], partition.in_sync) for partition in partitions) == bag(
        sql_rows(folder, expected_sql)
    )
    for partition in partitions:
        assert (partition.source_print == partition.replica_print) == partition.in_sync
        assert (partition.source_print is None) == (partition.source_payloads == 0)


@parametrize_datasets(*SMALL_DATASETS, *LARGE_DATASETS)
def test_change_estimates_are_within_one_percent_of_total(spark, folder):
    [(total_count, *exact_counts)] = sql_rows(
        folder,
        f"""WITH {BOOKING_CHANGES_CTES}
        SELECT count(*), count(*) FILTER (in_source > 0), count(*) FILTER (in_replica > 0),
               count(*) FILTER (in_replica = 0), count(*) FILTER (in_source = 0)
        FROM copies""",
    )
    [estimates] = audits.estimate_change_counts(spark, folder).collect()
    assert list(estimates) == pytest.approx(exact_counts, abs=total_count / 100)


@parametrize_datasets(*SMALL_DATASETS, "sf0.1")
def test_column_profiles(spark, folder):
    profiles = {
        row[:2]: row[2:] for row in audits.approx_column_drift(spark, folder).collect()
    }
    assert len(profiles) == 2 * len(TIMECARD_PAYLOAD)
    for (side, column), (row_count, null_count, distinct_count) in profiles.items():
        table_name = {"from": "timecard_source", "to": "timecard_replica"}[side]
        aggregates = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        [exact_counts] = sql_rows(folder, f"SELECT {aggregates} FROM {table_name}")
        assert (row_count, null_count, distinct_count) == (
            *exact_counts[:2],
            pytest.approx(exact_counts[2], rel=0.04),
        )


@parametrize_datasets(*SMALL_DATASETS, *LARGE_DATASETS)
def test_bloom_filter_flags_only_new_rows_and_misses_few(spark, folder):
    new_grants = set(sql_rows(folder, f"WITH {ACCESS_CHANGES_CTES} FROM granted"))
    result = audits.approx_new_rows(spark, folder).collect()
    flagged_new = {row[:2] for row in result if row.surely_new}
    grants = sql_rows(folder, f"WITH {ACCESS_CHANGES_CTES} FROM grants")
    assert bag(row[:2] for row in result if row.surely_new is not None) == bag(grants)
    assert flagged_new <= new_grants
    assert len(new_grants - flagged_new) <= max(3, len(new_grants) / 100)


@parametrize_datasets(*SMALL_DATASETS, *LARGE_DATASETS)
def test_audit_samples_about_ten_percent_of_each_op(spark, folder):
    exact_counts = dict(
        sql_rows(
            folder, f"WITH {STAFF_OPS_CTES} SELECT op, count(*) FROM ops GROUP BY 1"
        )
    )
    sample = audits.sample_audit(spark, folder).collect()
    assert sorted(row.op for row in sample) == ["delete", "insert", "keep", "update"]
    for op, sampled_count, estimated_count in sample:
        key_count = exact_counts.get(op, 0)
        assert estimated_count == 10 * sampled_count
        assert abs(sampled_count - key_count / 10) <= (
            2 + 1.5 * math.sqrt(key_count) if key_count else 0
        )


@parametrize_datasets(*SMALL_DATASETS, *LARGE_DATASETS)
def test_changed_keys_are_matched(spark, folder):
    columns = "staff_id, first_name, last_name, email, hired_on, manager_id"
    deleted_rows, inserted_rows = (
        sql_rows(
            folder,
            f"SELECT {columns} FROM {left_table} ANTI JOIN {right_table} USING (staff_id)",
        )
        for left_table, right_table in [
            ("staff_replica", "staff_source"),
            ("staff_source", "staff_replica"),
        ]
    )
    candidate_pairs = [
        (old[0], new[0])
        for old in deleted_rows
        for new in inserted_rows
        if sum(a is not None and a == b for a, b in zip(old[1:], new[1:], strict=True))
        >= 3
    ]
    candidate_counts = Counter(key for pair in candidate_pairs for key in pair)
    unambiguous_pairs = [
        pair
        for pair in candidate_pairs
        if candidate_counts[pair[0]] == candidate_counts[pair[1]] == 1
    ]
    unmatched_keys = [old[0] for old in deleted_rows if not candidate_counts[old[0]]]

    result = audits.learn_key_change_matches(spark, folder).collect()
    matches = {old: new for old, new, _ in result if new is not None}
    assert sorted(row.old_staff_id for row in result) == sorted(
        old[0] for old in deleted_rows
    )
    assert len(set(matches.values())) == len(matches)
    assert all(
        score is None if new is None else 0 <= score <= 1 for _, new, score in result
    )
    assert (
        len(unambiguous_pairs) < 15
        or statistics.mean(matches.get(old) == new for old, new in unambiguous_pairs)
        >= 0.9
    )
    assert (
        len(unmatched_keys) < 15
        or statistics.mean(old in matches for old in unmatched_keys) <= 0.05
    )


def logged_runs(data_dir, label_expr, condition="true"):
    """Split logged runs at `CUTOFF` into training labels by destination and held-out runs by ID."""
    train_labels, holdout_runs = defaultdict(list), {}
    columns = f"run_id, started_at, {label_expr} AS target, to_db, to_schema, to_table"
    rows = sql_rows(
        data_dir, f"SELECT DISTINCT {columns} FROM sync_runs WHERE {condition}"
    )
    for run_id, started_at, label, *destination in rows:
        if started_at < CUTOFF:
            train_labels[tuple(destination)].append(label)
        else:
            holdout_runs[run_id] = (tuple(destination), label)
    return train_labels, holdout_runs


@parametrize_datasets("awkward", "empty_sources", *LARGE_DATASETS)
def test_volume_model_beats_destination_median_baseline(spark, folder):
    volume_expr = (
        "coalesce(inserts, 0)::BIGINT + coalesce(updates, 0) + coalesce(deletes, 0)"
    )
    train_labels, holdout_runs = logged_runs(folder, volume_expr, "rc = 0")
    result = runs.learn_change_volume(spark, folder).collect()
    assert bag(row[:2] for row in result) == bag(
        (run_id, label) for run_id, (_, label) in holdout_runs.items()
    )
    for row in result:
        assert 0 <= row.expected_volume < math.inf
        assert row.unusual == (row.volume > 10 + 5 * row.expected_volume)

    def mean_absolute_log_error(pairs):
        return statistics.mean(
            abs(math.log1p(predicted) - math.log1p(actual))
            for predicted, actual in pairs
        )

    if len(holdout_runs) >= 500:
        medians = {
            destination: statistics.median(labels)
            for destination, labels in train_labels.items()
        }
        baseline_error = mean_absolute_log_error(
            (medians[destination], label)
            for destination, label in holdout_runs.values()
        )
        assert (
            mean_absolute_log_error((row.expected_volume, row.volume) for row in result)
            < 0.7 * baseline_error
        )


def area_under_roc(scores_and_labels):
    pair_counts = Counter(scores_and_labels)
    negatives_below = 0
    area = 0
    for score in sorted({score for score, _ in pair_counts}):
        area += pair_counts[score, True] * (
            negatives_below + pair_counts[score, False] / 2
        )
        negatives_below += pair_counts[score, False]
    return area / negatives_below / (pair_counts.total() - negatives_below)


@parametrize_datasets("awkward", "empty_sources", *LARGE_DATASETS)
def test_risk_model_beats_destination_failure_rate_baseline(spark, folder):
    train_labels, holdout_runs = logged_runs(folder, "rc IS DISTINCT FROM 0")
    result = runs.learn_run_failure_risk(spark, folder).collect()
    assert bag(row[:2] for row in result) == bag(
        (run_id, label) for run_id, (_, label) in holdout_runs.items()
    )
    assert all(0 <= row.risk <= 1 for row in result)
    if len(holdout_runs) >= 500:
        failure_rates = {
            destination: statistics.mean(labels)
            for destination, labels in train_labels.items()
        }
        baseline_auc = area_under_roc(
            (failure_rates[destination], failed)
            for destination, failed in holdout_runs.values()
        )
        assert (
            area_under_roc((row.risk, row.failed) for row in result)
            > baseline_auc + 0.05
        )


@parametrize_datasets("awkward", "empty_sources")
def test_sync_report_matches_dry_run_outcome(spark, folder):
    tables = Tables(spark, folder)
    outcome = Sync(tables["staff_source"], tables.copy("staff_replica")).run(
        dry_run=True
    )
    assert comparisons.sync_report(spark, folder).first().asDict() == outcome.as_row()
