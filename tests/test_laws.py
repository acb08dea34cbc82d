"""Property-based tests for invariants that hold for any pair of tables."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftless import classify_changes, sync_keyed, sync_keyless
from driftless.operators.sets import symmetric_diff
from tests.support import bag, counts, table

VALUES_SCHEMA = "a string, b string, x double"
texts = st.sampled_from([None, "", "a", "A", "a "])
payloads = st.tuples(
    texts, texts, st.sampled_from([None, 0.0, -0.0, float("nan"), 1.5])
)
keyed_tables = st.dictionaries(st.integers(-3, 8), payloads, min_size=1, max_size=9)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

pytestmark = pytest.mark.usefixtures("spark")


def make_keyed_table(values_by_key):
    return table(
        f"k int, {VALUES_SCHEMA}",
        *[(key, *values) for key, values in values_by_key.items()],
    )


@few_examples
@given(keyed_tables, keyed_tables, keyed_tables)
def test_keyed_sync_converges(common, source_only, dest_only):
    source = make_keyed_table(common | source_only)
    destination = make_keyed_table(common | dest_only)
    result = sync_keyed(source, destination, ["k"])
    _, inserts, _, deletes = counts(result.outcome)
    assert bag(result.table) == bag(source)
    assert len(common | source_only) == len(common | dest_only) + inserts - deletes
    assert classify_changes(source, result.table, ["k"]).isEmpty()


@few_examples
@given(keyed_tables, keyed_tables, keyed_tables)
def test_classify_changes_matches_symmetric_diff(common, source_only, dest_only):
    source = make_keyed_table(common | source_only)
    destination = make_keyed_table(common | dest_only)
    side_by_key = {}
    for row in symmetric_diff(source, destination).collect():
        side_by_key[row.k] = "both" if row.k in side_by_key else row.side
    op_by_side = {"from": "insert", "to": "delete", "both": "update"}
    expected = [(key, op_by_side[side]) for key, side in side_by_key.items()]
    assert bag(classify_changes(source, destination, ["k"])) == bag(expected)


@few_examples
@given(keyed_tables, st.lists(payloads, max_size=6), keyed_tables, st.booleans())
def test_keyless_sync_preserves_ids_and_assigns_contiguous_new_ids(
    common, source_only, dest_only, ordered_ids
):
    source = table(VALUES_SCHEMA, *common.values(), *source_only)
    destination = make_keyed_table(common | dest_only)
    result = sync_keyless(
        source, destination, "k", repeats="mirror", ordered_ids=ordered_ids
    )
    synced_rows = bag(result.table)
    new_ids = result.outcome.new_ids
    retained_rows = Counter(
        row for row in synced_rows.elements() if row[0] not in new_ids
    )
    assert bag(row[1:] for row in synced_rows.elements()) == bag(source)
    assert retained_rows <= bag(destination)
    assert new_ids.start == max((row[0] for row in retained_rows), default=0) + 1
    assert sorted(row[0] for row in (synced_rows - retained_rows).elements()) == list(
        new_ids
    )
