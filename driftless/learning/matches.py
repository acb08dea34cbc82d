"""Link deleted keys to inserted keys when other attributes changed along with the key.

Implements probabilistic record linkage (Fellegi and Sunter, 1969). Rows with an unchanged key
estimate how often two versions of the same entity agree in each column (the m-probability), and
value frequencies estimate how often different entities do (the u-probability). The likelihood
ratios give the agreement and disagreement weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.frames import union_all
from driftless.functions.digests import value_digest
from driftless.functions.equality import all_of
from driftless.functions.names import column
from driftless.operators.lookup import skew_aware_join
from driftless.workspace import CountedRows, Workspace

MIN_SCORE = 0.5


@dataclass(frozen=True)
class MatchModel:
    """Agreement and disagreement weights (log likelihood ratios) for each comparison column."""

    weights: list[tuple[float, float]]

    @classmethod
    def fit(cls, pairs: DataFrame, num_columns: int) -> MatchModel:
        """Estimate the weights from known matching pairs of ``old`` and ``new`` digest arrays.

        Agreement among non-matching pairs is derived from value counts, avoiding a cross join.
        """
        cells = pairs.select(
            F.posexplode(F.arrays_zip("old", "new")).alias("position", "cell")
        )
        cells = cells.select("position", "cell.*").filter(
            "old IS NOT NULL AND new IS NOT NULL"
        )
        occurrences = cells.select(
            "position",
            (F.col("old") == F.col("new")).alias("agrees"),
            F.posexplode(F.array("old", "new")).alias("side", "digest"),
        )
        is_old = F.col("side") == 0
        value_counts = occurrences.groupBy("position", "digest").agg(
            F.count_if(is_old).alias("olds"),
            F.count_if(~is_old).alias("news"),
            F.count_if(is_old & F.col("agrees")).alias("agreeing"),
        )
        totals = value_counts.groupBy("position").agg(
            F.sum("olds"),
            F.sum("agreeing"),
            F.sum(F.col("olds").cast("double") * F.col("news")),
        )
        weights = [(0.0, 0.0)] * num_columns
        for position, num_pairs, match_agreements, total_agreements in totals.collect():
            m_prob = (match_agreements + 1) / (num_pairs + 2)
            u_prob = (total_agreements - match_agreements + 1) / (
                num_pairs * (num_pairs - 1) + 2
            )
            weights[position] = (
                math.log(m_prob / u_prob),
                math.log1p(-m_prob) - math.log(max(1 - u_prob, 1e-12)),
            )
        return cls(weights)

    def evidence(self, old: Column, new: Column) -> Column:
        """Return the log likelihood ratio that two rows match. Nulls contribute zero weight."""
        terms = [
            F.when(old[i] == new[i], agree)
            .when(old[i] != new[i], disagree)
            .otherwise(0.0)
            for i, (agree, disagree) in enumerate(self.weights)
        ]
        return sum(terms[1:], terms[0])


def match_changed_keys(
    source: DataFrame,
    destination: DataFrame,
    key: str,
    identity_cols: Sequence[str],
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each deleted ``old_<key>`` with its matching inserted ``new_<key>`` and ``score``.

    Candidate pairs are generated by blocking on ``identity_cols``, with ``details`` used to split
    ambiguous blocks, and are scored on both sets of columns. The best match is selected per old
    key and then per new key, so no key is used twice.
    """
    work = Workspace(source.sparkSession)
    comparison_cols = [*identity_cols, *details]

    def select_digests(df: DataFrame, side: str) -> DataFrame:
        digests = [value_digest(df.schema[name]) for name in comparison_cols]
        return df.select(column(key).alias("key"), F.array(*digests).alias(side))

    joined = select_digests(destination, "old").join(
        select_digests(source, "new"), "key", "full"
    )
    joined, metrics = work.store_measured(
        joined, "digests", inserted=F.count_if(F.isnull("old"))
    )
    is_matched = F.isnotnull("old") & F.isnotnull("new")
    model = MatchModel.fit(joined.filter(is_matched), len(comparison_cols))

    deleted = joined.filter(F.isnull("new")).select(
        F.col("key").alias("old_key"), "old"
    )
    inserted = joined.filter(F.isnull("old")).select(
        F.col("key").alias("new_key"), "new"
    )
    # Prior: a deleted row has a 50% chance of being reinserted, uniformly across the new keys.
    prior_log_odds = -math.log(2 * metrics["inserted"] + 1)
    scored_pairs = (
        _candidates(joined.filter(~is_matched), len(identity_cols), len(details), work)
        .join(inserted, "new_key")
        .join(deleted, "old_key")
        .withColumn(
            "log_odds", prior_log_odds + model.evidence(F.col("old"), F.col("new"))
        )
        .filter(F.col("log_odds") >= math.log(MIN_SCORE / (1 - MIN_SCORE)))
    )
    matches = _select_best_matches(
        _select_best_matches(scored_pairs, "old_key", "new_key"), "new_key", "old_key"
    )
    return deleted.join(matches, "old_key", "left").select(
        F.col("old_key").alias(f"old_{key}"),
        F.col("new_key").alias(f"new_{key}"),
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("score"),
    )


def _candidates(
    unmatched: DataFrame, num_identity_cols: int, num_detail_cols: int, work: Workspace
) -> DataFrame:
    """Generate ``old_key``/``new_key`` candidate pairs by blocking on two or more identity columns.

    A block with several rows from the same side is ambiguous and yields no pair. Its rows can
    still pair up on a larger column combination, and the block is split by one detail column at a
    time. The cost is therefore linear in the row count, however common a name is, and only rows
    that no column combination can distinguish are left without a candidate.
    """
    digests = [
        F.coalesce("old", "new")[position] for position in range(num_identity_cols)
    ]
    blocking_keys = [
        F.when(
            all_of(digests[i].isNotNull() for i in subset),
            F.xxhash64(F.lit(str(subset)), *[digests[i] for i in subset]),
        )
        for size in range(min(2, num_identity_cols), num_identity_cols + 1)
        for subset in combinations(range(num_identity_cols), size)
    ]
    keyed_rows = unmatched.select(
        F.when(F.isnull("new"), F.col("key")).alias("old_key"),
        F.when(F.isnull("old"), F.col("key")).alias("new_key"),
        F.slice(F.coalesce("old", "new"), num_identity_cols + 1, num_detail_cols).alias(
            "details"
        ),
        F.explode(F.array_compact(F.array(*blocking_keys))).alias("signature"),
    )
    pairs = []
    while True:
        shared_blocks = (
            keyed_rows.groupBy("signature")
            .agg(
                *[F.max(key).alias(key) for key in ("old_key", "new_key")],
                F.count("*").alias("n"),
            )
            .filter("old_key IS NOT NULL AND new_key IS NOT NULL")
        )
        is_ambiguous = F.col("n") > 2
        blocks, metrics = work.store_measured(
            shared_blocks, "groups", crowded=F.count_if(is_ambiguous)
        )
        pairs.append(blocks.filter(~is_ambiguous).select("old_key", "new_key"))
        if not metrics["crowded"] or len(pairs) > num_detail_cols:
            return union_all(pairs).distinct()
        ambiguous = CountedRows(
            blocks.filter(is_ambiguous).select("signature", "n"), metrics["crowded"]
        )
        keyed_rows = work.store(
            skew_aware_join(keyed_rows, ambiguous, ["signature"], "left_semi", "n"),
            "crowded",
        )
        keyed_rows = _refine_blocking_keys(keyed_rows)


def _refine_blocking_keys(keyed_rows: DataFrame) -> DataFrame:
    """Extend each blocking key with each later detail column, generating every combination once."""
    exploded = keyed_rows.select("*", F.posexplode("details").alias("place", "detail"))
    return exploded.filter("detail IS NOT NULL").select(
        "old_key",
        "new_key",
        F.slice("details", F.col("place") + 2, F.size("details")).alias("details"),
        F.xxhash64("signature", "place", "detail").alias("signature"),
    )


def _select_best_matches(
    matches: DataFrame, group_col: str, match_col: str
) -> DataFrame:
    best = matches.groupBy(group_col).agg(
        F.max(F.struct("log_odds", match_col)).alias("best")
    )
    return best.select(group_col, "best.*")
