"""Estimate drift with sketches, Bloom filters and sampling before running a full comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftless.frames import create_local_df, union_all
from driftless.functions.digests import row_digest, value_digest
from driftless.operators.columns import match_columns, project_shared_columns
from driftless.operators.diff import KeyedComparison
from driftless.operators.sets import DESTINATION_SIDE, SOURCE_SIDE
from driftless.outcome import CHANGE_OPS, KEEP

# Each table uses 64 theta sketches of 2**12 hashes: 2 to 4 MB, with a 0.2% standard error.
# Sharding by hash lets 64 tasks merge the partial sketches instead of one.
THETA_SHARDS = 64
THETA_LG_ENTRIES = 12

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_LG_REGISTERS = 14

# A Bloom filter word takes 16 bytes including its index, so this is 4 bytes per row.
# With 6 bits set per row, the false positive rate is about 0.4%.
BLOOM_ROWS_PER_WORD = 4
BLOOM_BITS_PER_ROW = 6
BLOOM_SPARE_WORDS = 128


def sketch_rows(table: DataFrame) -> DataFrame:
    """Build sharded theta sketches of the distinct rows, bounded in size for any table."""
    digests_df = table.select(row_digest(table.schema).alias("digest"))
    by_shard = digests_df.groupBy(F.pmod("digest", F.lit(THETA_SHARDS)).alias("shard"))
    return by_shard.agg(F.theta_sketch_agg("digest", THETA_LG_ENTRIES).alias("sketch"))


def estimate_change_counts(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return one row estimating each side's distinct rows and the rows found only on that side."""
    projected_dfs = project_shared_columns(source, destination)
    source_sketches_df, destination_sketches_df = map(sketch_rows, projected_dfs)
    shards_df = source_sketches_df.toDF("shard", "source").join(
        destination_sketches_df.toDF("shard", "replica"), "shard", "full"
    )

    def estimate_cardinality(sketch: Column) -> Column:
        return F.coalesce(F.sum(F.theta_sketch_estimate(sketch)), F.lit(0))

    def estimate_difference(left_col: str, right_col: str) -> Column:
        return estimate_cardinality(
            F.coalesce(F.theta_difference(left_col, right_col), left_col)
        )

    return shards_df.agg(
        estimate_cardinality(F.col("source")).alias("source_payloads"),
        estimate_cardinality(F.col("replica")).alias("replica_payloads"),
        estimate_difference("source", "replica").alias("only_source"),
        estimate_difference("replica", "source").alias("only_replica"),
    )


def estimate_distinct(table: DataFrame, digests: Sequence[Column]) -> DataFrame:
    """Return exact ``rows`` and ``nulls`` and approximate ``distinct`` counts for each digest.

    ``position`` is the index into ``digests``. All sketches are built in a single scan and merged
    in two stages, so no one task has to merge the output of all the others. Returns no rows for an
    empty table.
    """
    digest_cols = [f"digest_{position}" for position in range(len(digests))]
    digest_stats = [
        F.struct(
            (F.count("*") - F.count(name)).alias("nulls"),
            F.hll_sketch_agg(name, HLL_LG_REGISTERS).alias("sketch"),
        )
        for name in digest_cols
    ]
    # Hash in a separate projection to use codegen; in the sketch aggregate it would be interpreted.
    shard = F.spark_partition_id() % table.sparkSession.sparkContext.defaultParallelism
    by_shard = (
        table.select(shard, *digests).toDF("shard", *digest_cols).groupBy("shard")
    )
    sketches_df = by_shard.agg(
        F.count("*").alias("rows"), F.array(*digest_stats).alias("figures")
    )
    return (
        sketches_df.select("rows", F.posexplode("figures").alias("position", "figure"))
        .groupBy("position")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("figure.nulls").alias("nulls"),
            F.hll_sketch_estimate(F.hll_union_agg("figure.sketch")).alias("distinct"),
        )
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    digests = [value_digest(field) for field in table.schema]
    column_names_df = create_local_df(
        table.sparkSession,
        ({"position": i, "column_name": name} for i, name in enumerate(table.columns)),
        "position int, column_name string",
    )
    profile_df = column_names_df.join(
        estimate_distinct(table, digests), "position", "left"
    ).drop("position")
    return profile_df.fillna(0).toDF(
        "column_name", "row_count", "null_count", "distinct_values"
    )


def approx_column_drift(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Run ``profile_columns`` on the shared columns of each ``side`` to detect a broken extract."""
    projected_dfs = project_shared_columns(source, destination)
    return union_all(
        profile_columns(df).select(F.lit(side).alias("side"), "*")
        for side, df in zip((SOURCE_SIDE, DESTINATION_SIDE), projected_dfs, strict=True)
    )


@dataclass(frozen=True)
class BloomSummary:
    """A blocked Bloom filter over a table's rows, stored as a DataFrame of 64-bit words.

    All bits for a row are in the same word, so a lookup is an equi-join on the word index and the
    filter never has to fit on one machine.
    """

    words: DataFrame
    word_count: int
    fields: Sequence[StructField]

    @classmethod
    def of(cls, table: DataFrame) -> BloomSummary:
        """Build a Bloom filter for ``table``, sized by its row count."""
        word_count = table.count() // BLOOM_ROWS_PER_WORD + BLOOM_SPARE_WORDS
        hashed_df = table.select(_word_and_bits(table.schema.fields, word_count))
        words_df = hashed_df.groupBy("word_no").agg(F.bit_or("bits").alias("word"))
        return cls(words_df, word_count, table.schema.fields)

    def flag_new(self, df: DataFrame) -> DataFrame:
        """Add a ``surely_new`` column that is true only for rows definitely not in the filter."""
        probe_cols = _word_and_bits(self.fields, self.word_count)
        hashed_df = df.select(F.struct("*").alias("row"), *probe_cols)
        might_contain = (
            F.col("word").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
        )
        probed_df = hashed_df.join(self.words, "word_no", "left")
        return probed_df.select("row.*", (~might_contain).alias("surely_new"))


def _word_and_bits(fields: Sequence[StructField], word_count: int) -> list[Column]:
    # Each 6-bit slice of the first digest selects a bit; a second digest selects the word.
    bit_digest = row_digest(fields, seed=1)
    one = F.lit(1).cast("bigint")
    bit_masks = [
        F.call_function(
            "shiftleft", one, F.shiftright(bit_digest, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(BLOOM_BITS_PER_ROW)
    ]
    word_index = F.pmod(row_digest(fields, seed=2), F.lit(word_count))
    return [
        word_index.alias("word_no"),
        reduce(lambda a, b: a.bitwiseOR(b), bit_masks).alias("bits"),
    ]


def audit_key_sample(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Compare a ``1 / one_in`` sample of keys and return sampled and estimated counts per ``op``.

    Keys are sampled by hash before the join, so both sides and repeated runs use the same keys.
    """
    shared_columns = match_columns(source, destination, keys)
    is_sampled = F.pmod(row_digest(shared_columns.key_fields, seed), F.lit(one_in)) == 0
    sample_dfs = shared_columns.of_source(source).filter(
        is_sampled
    ), shared_columns.of_destination(destination).filter(is_sampled)
    op_counts = [
        F.struct(
            F.lit(op).alias("op"), F.count_if(F.col("op") == op).alias("sampled_keys")
        )
        for op in (*CHANGE_OPS, KEEP)
    ]
    counts_df = (
        KeyedComparison(*sample_dfs, keys).pairs().agg(F.array(*op_counts).alias("ops"))
    )
    per_op_df = counts_df.select(F.inline("ops"))
    return per_op_df.withColumn("estimated_keys", F.col("sampled_keys") * one_in)
