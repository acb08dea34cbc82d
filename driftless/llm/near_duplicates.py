"""Cluster near-duplicate documents using LSH banding over HyperMinHash sketches.

1. Texts with identical shingle sets are deduplicated into one *node*, so exact duplicates add
   no comparisons.
2. Each band of a node's sketch is hashed to a *bucket*. A bucket's most central node is its
   *leader*, and each member is compared with its leaders. This pass is linear and connects most
   of even a very large group of near duplicates.
3. Bucket members that are still unconnected are compared in bounded-size tiles, so no candidate
   is dropped. For this pass, buckets dominated by the same group are merged into one *area*.
   Pairs are only materialized inside a task, which emits spanning edges.
4. The connected components of the edges are the clusters.

Every comparison filters on sketches first and fetches texts only to verify the remaining pairs.
Buckets and areas can be heavily skewed, with one holding much of the corpus, so their members
are never partitioned by bucket or area alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name, quote_all
from driftless.llm.components import connected_components
from driftless.llm.hyperminhash import BUCKET_BITS, BUCKETS, REGISTER_DTYPE
from driftless.llm.similarity import SimilarityConfig, Tile
from driftless.llm.tasks import make_arrow_udf, map_rows, utf8_bytes
from driftless.operators.lookup import (
    broadcast_if_small,
    broadcast_or_skew_join,
    skew_aware_join,
)
from driftless.workspace import CountedRows, Workspace

# Target shingle count per side of a tile. Each text counts as at least SHINGLES_PER_TILE_ENTRY.
BLOCK_SHINGLES = 1 << 19
SHINGLES_PER_TILE_ENTRY = 1 << 9

# A group dominates a bucket if it accounts for at least this fraction of the bucket's weight.
DOMINANT_SHARE = 1 / 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest
    id in the document's connected component, and the document with that id is marked ``kept``.
    Every edge is verified against the shingle sets of the full texts.

    Null texts and texts with no words never match. Each row is clustered by its own text even if
    its id is duplicated. Null ids sort last, and ties between different texts with the same id are
    broken by hash. Duplicate rows get the same result. Other columns are ignored.
    """
    components = _classes(docs, similarity or SimilarityConfig(), id_col, text_col)
    return components.select(
        F.col("node.id").alias("doc_id"),
        "n_shingles",
        F.col("root.id").alias("component_id"),
        (F.col("node") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated and with all columns."""
    components = _classes(docs, similarity or SimilarityConfig(), id_col, text_col)
    key_col = make_unique_name("node", docs.columns)
    keep_col = make_unique_name("stays", docs.columns)
    duplicates = (
        components.groupBy(
            F.col("node").alias(key_col),
            (F.col("node") == F.col("root")).alias(keep_col),
        )
        .count()
        .filter(~F.col(keep_col) | (F.col("count") > 1))
    )
    duplicates, metrics = Workspace(docs.sparkSession).store_measured(
        duplicates.drop("count"),
        "duplicates",
        size=F.count("*"),
        repeated=F.count_if(keep_col),
    )
    flagged = docs.withColumn(key_col, _node_key(id_col, text_col)).join(
        broadcast_if_small(CountedRows(duplicates, metrics["size"])), key_col, "left"
    )
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.select(quote_all(docs.columns))


def _node_key(id_col: str, text_col: str) -> Column:
    """Build a row key that sorts by id and distinguishes different texts with the same id."""
    return F.struct(
        column(id_col).isNull().alias("nameless"),
        column(id_col).alias("id"),
        F.xxhash64(utf8_bytes(column(text_col))).alias("text_hash"),
    )


def _classes(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``node, n_shingles, root`` for each row, where ``root`` identifies its component."""
    work = Workspace(docs.sparkSession)
    texts = docs.select(
        _node_key(id_col, text_col).alias("node"),
        utf8_bytes(column(text_col)).alias("text"),
    )
    sketch_udf = make_arrow_udf(
        docs.sparkSession,
        lambda batch: similarity.sketch(batch.to_pylist()),
        "struct<n_shingles: bigint, digest: binary, sketch: binary>",
    )
    sketches = texts.select("node", sketch_udf("text").alias("sketched")).select(
        "node", "sketched.*"
    )
    sketches = work.store(sketches, "sketches")
    has_words = F.col("n_shingles") > 0
    non_empty = sketches.filter(has_words)

    scratch = Workspace(docs.sparkSession)
    shingle_sets = non_empty.groupBy("digest", "n_shingles").agg(
        F.min("node").alias("node"),
        F.first("sketch").alias("sketch"),
        F.count("*").alias("copies"),
    )
    shingle_sets = scratch.store(shingle_sets, "sets")
    roots = connected_components(
        _EdgeFinder(shingle_sets, texts, similarity, scratch).links(), scratch
    )

    duplicate_sets = shingle_sets.join(roots, "node", "left").filter(
        F.col("root").isNotNull() | (F.col("copies") > 1)
    )
    duplicate_sets = duplicate_sets.select(
        "digest", F.coalesce("root", "node").alias("root"), "copies"
    )
    assigned = skew_aware_join(
        non_empty,
        work.store_counted(duplicate_sets, "classes"),
        ["digest"],
        "left",
        "copies",
    )
    scratch.clear()
    assigned = assigned.unionByName(
        sketches.filter(~has_words), allowMissingColumns=True
    )
    return assigned.select(
        "node", "n_shingles", F.coalesce("root", "node").alias("root")
    )


class _EdgeFinder:
    """Finds near-duplicate edges between nodes, each representing a distinct shingle set."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        work: Workspace,
    ) -> None:
        self._similarity, self._work = similarity, work
        banded = shingle_sets.select(
            "node", "n_shingles", F.explode(self._buckets()).alias("bucket")
        )
        shared_buckets = banded.groupBy("bucket").count().filter(F.col("count") > 1)
        shared_buckets = work.store_counted(shared_buckets, "buckets")
        members = broadcast_or_skew_join(
            banded, shared_buckets, ["bucket"], "inner", "count"
        )
        # Sum bucket sizes for centrality: a group's central node is in all of its large buckets.
        candidates = members.groupBy("node", "n_shingles").agg(
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
        candidates = work.store_counted(candidates, "candidates")
        self._members = candidates.rows.select(
            "node",
            "centrality",
            F.greatest("n_shingles", F.lit(SHINGLES_PER_TILE_ENTRY)).alias("weight"),
            F.explode("buckets").alias("bucket"),
        )
        nodes = broadcast_if_small(
            candidates._replace(rows=candidates.rows.select("node"))
        )
        sketches = shingle_sets.join(nodes, "node", "left_semi").select(
            "node", "n_shingles", "sketch"
        )
        self._sketches = work.store(sketches, "candidate-sketches")
        texts = texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])
        self._texts = work.store(texts, "candidate-texts")

    def links(self) -> DataFrame:
        """Return edges (a, b) that give the same components as comparing all candidate pairs."""
        most_central = F.max(F.struct("centrality", "node", "weight")).alias("leader")
        leaders = self._members.groupBy("bucket").agg(
            most_central, F.count("*").alias("size")
        )
        with_leaders = self._with_facts(self._members, "bucket", leaders, "leaders")
        followers = self._work.store(
            with_leaders.filter(F.col("node") != F.col("leader.node")), "followers"
        )
        leader_edges = self._work.store(
            self._compare(_seats_with_leaders(followers)), "links"
        )

        # Assign a follower matching several leaders to the most central, to keep large groups whole.
        groups = leader_edges.groupBy(F.col("b").alias("node")).agg(
            F.max(F.struct("centrality", "a"))["a"].alias("group")
        )
        grouped = followers.join(groups, "node", "left").select(
            "bucket",
            F.col("bucket").bitwiseAND(BUCKETS - 1).alias("band"),
            "node",
            "centrality",
            "weight",
            F.coalesce("group", "node").alias("group"),
        )
        area_members = self._areas(self._work.store(grouped, "groups"))
        follower_edges = self._compare(self._seats_among(area_members))
        return leader_edges.union(follower_edges).select("a", "b")

    def _with_facts(
        self, members: DataFrame, key: str, key_stats: DataFrame, label: str
    ) -> DataFrame:
        """Join members to one stats row per bucket or area, using its ``size`` to handle skew."""
        stored_stats = self._work.store_counted(key_stats, label)
        return skew_aware_join(members, stored_stats, [key], rows_per_key="size").drop(
            "size"
        )

    def _buckets(self) -> Column:
        """Build one bucket id per band: a hash of its registers, with its index in the low bits."""
        band_bytes = self._similarity.band_registers * REGISTER_DTYPE.itemsize

        def hash_band(band: int) -> Column:
            registers = F.substring("sketch", band * band_bytes + 1, band_bytes)
            return F.shiftleft(F.xxhash64(registers), BUCKET_BITS).bitwiseOR(band)

        return F.array(*map(hash_band, range(self._similarity.bands)))

    def _areas(self, followers: DataFrame) -> DataFrame:
        """Return the members of multi-group buckets, deduplicated per area, with their first band.

        Buckets dominated by the same group contain mostly the same nodes, so they are merged to
        avoid repeating comparisons in every band. Any other bucket forms its own area.
        """
        has_dominant_group = F.col("firm") >= DOMINANT_SHARE * (
            F.col("firm") + F.col("loose")
        )
        area = F.when(has_dominant_group, F.xxhash64("largest")).otherwise(
            F.col("bucket")
        )
        areas = _find_multi_group_keys(followers, "bucket").select(
            "bucket", "size", area.alias("area")
        )
        members = (
            self._with_facts(followers, "bucket", areas, "areas")
            .groupBy("area", "node", "centrality", "weight", "group")
            .agg(F.min("band").alias("band"))
        )
        return self._work.store(members, "area-members")

    def _seats_among(self, members: DataFrame) -> DataFrame:
        """Build tile entries covering each area's pairs, except pairs within its largest group.

        Members outside the largest group are hashed into the first ``loose`` blocks, and the
        largest group into the next ``firm`` blocks. A tile pairs one of the ``loose`` blocks with
        itself or with a later block.
        """
        layouts = _find_multi_group_keys(members, "area").withColumns(
            {side: F.ceil(F.col(side) / BLOCK_SHINGLES) for side in ("firm", "loose")}
        )
        n_rest_blocks, n_largest_blocks, block, paired_block = map(
            F.col, ("loose", "firm", "block", "other")
        )
        in_largest_group = F.col("group") == F.col("largest")
        node_hash = F.xxhash64("node")
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest_group, n_rest_blocks).otherwise(
                n_rest_blocks + n_largest_blocks
            )
            - 1,
        )
        block_pairs = self._with_facts(members, "area", layouts, "layouts").select(
            "*",
            F.when(
                in_largest_group, n_rest_blocks + F.pmod(node_hash, n_largest_blocks)
            )
            .otherwise(F.pmod(node_hash, n_rest_blocks))
            .alias("block"),
            F.explode(paired_blocks).alias("other"),
        )
        return block_pairs.select(
            F.struct(
                "area", F.least(block, paired_block), F.greatest(block, paired_block)
            ).alias("tile"),
            F.col("first_band").alias("settled_bands"),
            "node",
            "centrality",
            "group",
            (block <= paired_block).alias("left"),
            (block >= paired_block).alias("right"),
        )

    def _compare(self, seats: DataFrame) -> DataFrame:
        """Filter each tile on sketches, verify on texts, and return (a, centrality of a, b)."""
        with_sketches = seats.join(self._sketches, "node")
        filter_fn = partial(_filter_candidates, self._similarity)
        verify_fn = partial(_verify_candidates, self._similarity)
        candidates = map_rows(
            _partition_by_tile(with_sketches), filter_fn, with_sketches.schema
        )
        edge_template = seats.select(
            F.col("node").alias("a"), "centrality", F.col("node").alias("b")
        )
        return map_rows(
            _partition_by_tile(candidates.join(self._texts, "node")),
            verify_fn,
            edge_template.schema,
        )


def _find_multi_group_keys(members: DataFrame, key: str) -> DataFrame:
    """Return one row of stats for each key that has more than one group.

    ``largest`` is the heaviest group, ``firm`` its weight and ``loose`` the weight of the rest.
    """
    by_group = members.groupBy(key, "group").agg(
        F.sum("weight").alias("weight"),
        F.min("band").alias("band"),
        F.count("*").alias("size"),
    )
    largest = F.max(F.struct("weight", "group"))
    by_key = by_group.groupBy(key).agg(
        largest["group"].alias("largest"),
        largest["weight"].alias("firm"),
        (F.sum("weight") - largest["weight"]).alias("loose"),
        F.min("band").alias("first_band"),
        F.sum("size").alias("size"),
    )
    return by_key.filter(F.col("loose") > 0)


def _seats_with_leaders(followers: DataFrame) -> DataFrame:
    """Build tiles that each pair one leader with a block of its followers.

    Centrality is an upper bound on a leader's follower count, so it sets the number of blocks.
    """
    leader = F.col("leader")
    n_blocks = F.ceil(leader["centrality"] * leader["weight"] / BLOCK_SHINGLES)

    def make_entry(node: Column, is_leader: bool) -> Column:
        return F.struct(node.alias("node"), F.lit(is_leader).alias("left"))

    entries = followers.select(
        F.struct(leader["node"], F.pmod(F.xxhash64("node"), n_blocks)).alias("tile"),
        leader["centrality"].alias("centrality"),
        F.inline(
            F.array(make_entry(leader["node"], True), make_entry(F.col("node"), False))
        ),
    )
    return entries.distinct().withColumns(
        {"right": ~F.col("left"), "group": F.col("node"), "settled_bands": F.lit(0)}
    )


def _partition_by_tile(seats: DataFrame) -> DataFrame:
    """Repartition and sort entries by tile.

    Tiles are compute-heavy for their byte size, so the partition count is set explicitly to keep
    parallelism high.
    """
    n_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return seats.repartition(n_partitions, "tile").sortWithinPartitions("tile")


def _tiles(similarity: SimilarityConfig, seats: Iterator[dict]) -> Iterator[Tile]:
    return (
        Tile(list(entries), similarity)
        for _, entries in groupby(seats, itemgetter("tile"))
    )


def _filter_candidates(
    similarity: SimilarityConfig, seats: Iterator[dict]
) -> Iterator[dict]:
    for tile in _tiles(similarity, seats):
        yield from tile.promising_seats()


def _verify_candidates(
    similarity: SimilarityConfig, seats: Iterator[dict]
) -> Iterator[dict]:
    for tile in _tiles(similarity, seats):
        for left, right in tile.links():
            yield {
                "a": left["node"],
                "centrality": left["centrality"],
                "b": right["node"],
            }
