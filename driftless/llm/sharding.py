"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.digests import row_digest
from driftless.functions.names import column, quote_all
from driftless.llm.tasks import broadcast_model, make_arrow_udf
from driftless.operators.ordering import number_rows
from driftless.workspace import Workspace


class ConsistentHashRing:
    """A hash ring over the 64-bit integers with ``virtual_nodes`` points per shard.

    A shard's points depend only on its index, so adding a shard does not move existing points.
    """

    def __init__(self, shards: int, virtual_nodes: int = 256) -> None:
        if shards < 1 or virtual_nodes < 1:
            raise ValueError("A ring needs at least one shard and one virtual node")
        names = (
            f"{shard}/{node}"
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        digests = b"".join(
            blake2b(name.encode(), digest_size=8).digest() for name in names
        )
        points = np.frombuffer(digests, "<i8")
        order = np.argsort(points, kind="stable")
        self.shards = shards
        self.points = points[order]
        self.owners = order // virtual_nodes

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        """Split ``num_rows * (1 + slack)`` into shard capacities that differ by at most one."""
        base, remainder = divmod(num_rows + math.ceil(num_rows * slack), self.shards)
        return [base + (shard < remainder) for shard in range(self.shards)]

    def fill(self, rows_per_arc: dict[int, int], slack: float) -> np.ndarray:
        """Assign rows in ring order, each to the first point clockwise whose shard has capacity.

        Arc ``i`` ends at point ``i``; the arc after the last point wraps around to the first.
        Consecutive rows usually go to the same shard, so the result is run-length encoded as
        (first row number, shard, first slot).
        """
        capacities = self.capacities(sum(rows_per_arc.values()), slack)
        loads = [0] * self.shards
        runs = []
        assigned = 0
        point = 0
        for arc, remaining in sorted(rows_per_arc.items()):
            # Points skipped by earlier rows are still full, so there is no need to revisit them.
            point = max(point, arc)
            while remaining:
                shard = self.owners[point % len(self.owners)]
                if run_length := min(remaining, capacities[shard] - loads[shard]):
                    runs.append((assigned, shard, loads[shard]))
                    loads[shard] += run_length
                    assigned = assigned + run_length
                    remaining = remaining - run_length
                else:
                    point += 1
        return np.array(runs, np.int64).reshape(-1, 3)


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    ring: ConsistentHashRing,
    *,
    slack: float = 0.0,
    shard_col: str = "shard",
    slot_col: str = "slot",
) -> DataFrame:
    """Add or replace each row's shard and slot (a contiguous, zero-based index within the shard).

    No shard exceeds its share of the rows times ``1 + slack``, rounded up; without slack, shard
    sizes differ by at most one row. Adding a shard moves roughly that shard's share of the rows,
    plus some overflow rows; more slack means less overflow.

    Rows are sorted once by ring position. Only one count per arc is collected to the driver, and
    no shard has to be processed by a single task.

    Null keys are treated like any other key. Rows with equal keys share a ring position, are
    ordered by row digest, and overflow into subsequent shards as usual, so shards stay balanced
    even with a hot key. Duplicate rows each get their own slot. The result is independent of input
    order and partitioning, and is empty for an empty input.
    """
    if slack < 0:
        raise ValueError("With negative slack the rows would not fit")
    spark = df.sparkSession
    hashed_df = df.select(
        F.struct(*quote_all(df.columns)).alias("given"),
        row_digest(df.select(quote_all(keys)).schema).alias("position"),
        row_digest(df.schema).alias("digest"),
        # Tiebreaker that allows identical rows to be split across tasks.
        F.spark_partition_id().alias("origin"),
    )
    sort_cols = ["position", "digest", "origin"]
    numbered_df = number_rows(
        hashed_df, "number", sort_cols, Workspace(spark), start_after=-1
    )

    points = broadcast_model(spark, ring.points)
    arc_udf = make_arrow_udf(
        spark,
        lambda positions: np.searchsorted(points.value, positions.to_numpy()),
        "bigint",
    )
    rows_per_arc = (
        numbered_df.select(arc_udf("position").alias("arc"))
        .groupBy("arc")
        .count()
        .collect()
    )
    runs = broadcast_model(spark, ring.fill(dict(rows_per_arc), slack))

    def lookup_assignments(row_numbers: pa.Array) -> pa.Array:
        first_rows, shards, first_slots = runs.value.T
        run_idx = np.searchsorted(first_rows, row_numbers.to_numpy(), "right") - 1
        slots = first_slots[run_idx] + row_numbers.to_numpy() - first_rows[run_idx]
        return pa.StructArray.from_arrays(
            [shards[run_idx].astype(np.int32), slots], ["shard", "slot"]
        )

    assignment_udf = make_arrow_udf(
        spark, lookup_assignments, "struct<shard: int, slot: bigint>"
    )
    passthrough_cols = [
        F.col("given")[name].alias(name)
        for name in df.drop(shard_col, slot_col).columns
    ]
    return numbered_df.withColumn("seat", assignment_udf("number")).select(
        *passthrough_cols,
        F.col("seat.shard").alias(shard_col),
        F.col("seat.slot").alias(slot_col),
    )


def write_shards(
    sharded_df: DataFrame,
    path: str,
    *,
    shard_col: str = "shard",
    slot_col: str = "slot",
) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot."""
    sort_cols = [column(shard_col), column(slot_col)]
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy(shard_col).parquet(path)
