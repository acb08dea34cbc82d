"""Test distributed consistent hashing against a sequential reference implementation."""

from bisect import bisect_left
from collections import Counter

import pytest

from driftless.functions.digests import row_digest
from driftless.llm.sharding import ConsistentHashRing, assign_shards, write_shards
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import bag, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def assign_shards_sequentially(positions, ring, slack):
    capacities = ring.capacities(len(positions), slack)
    loads = Counter()
    for position, key in sorted(positions):
        node_index = bisect_left(ring.points, position)
        while (
            loads[shard := ring.owners[node_index % len(ring.points)]]
            == capacities[shard]
        ):
            node_index += 1
        yield key, shard, loads[shard]
        loads[shard] += 1


@pytest.mark.parametrize("slack", [0, 0.1])
def test_full_shard_overflows_to_next_ring_node(spark, slack):
    keys_df = spark.range(3001)
    ring = ConsistentHashRing(7, virtual_nodes=3)
    positions = keys_df.select(row_digest(keys_df.schema), "id").collect()
    assert bag(assign_shards(keys_df, ["id"], ring, slack=slack)) == bag(
        assign_shards_sequentially(positions, ring, slack)
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    keys_df = spark.range(20_000)
    before, after = (
        dict(
            assign_shards(keys_df, ["id"], ConsistentHashRing(num_shards))
            .select("id", "shard")
            .collect()
        )
        for num_shards in (20, 21)
    )
    assert set(Counter(before.values()).values()) == {1000}
    assert set(Counter(after.values()).values()) == {952, 953}
    assert sum(before[key] != after[key] for key in before) < 2 * len(before) / 21


def test_shards_stay_balanced_with_hot_key_and_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000] * 2),
        *[(None, "same")] * 30,
        *[(1, t) for t in "abcde"],
    ]
    docs_df = with_clashing_columns(table(DOCS_SCHEMA, *rows))
    ring = ConsistentHashRing(5)
    sharded_df = assign_shards(docs_df, ["doc_id"], ring)
    assert bag(sharded_df.drop("shard", "slot")) == bag(docs_df)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        (shard, slot)
        for shard, size in enumerate([11, 11, 11, 10, 10])
        for slot in range(size)
    ]
    assert bag(assign_shards(docs_df.repartition(3), ["doc_id"], ring)) == bag(
        sharded_df
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert bag(spark.read.parquet(f"{tmp_path}/shards/shard=4")) == bag(
        sharded_df.filter("shard = 4").drop("shard")
    )


def test_empty_input_produces_no_assignments(spark):
    assert (
        assign_shards(table(DOCS_SCHEMA), ["doc_id"], ConsistentHashRing(3)).collect()
        == []
    )
