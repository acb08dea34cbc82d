"""Detect delete/insert pairs that represent an update to a single row.

Both functions group rows by the values a match must share and count the rows in each group. This
gives exact results without generating every candidate pair within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftless.functions.equality import all_of
from driftless.functions.names import column, quote, quote_all
from driftless.operators.keyless import KeylessComparison
from driftless.operators.lookup import skew_aware_join
from driftless.outcome import DELETE
from driftless.workspace import Workspace


def detect_key_changes(
    source: DataFrame,
    destination: DataFrame,
    key: str,
    identity_cols: Sequence[str],
    carryover_cols: Sequence[str] = (),
) -> DataFrame:
    """Find rows whose key changed by matching deletes to inserts on ``identity_cols``.

    Returns ``old_<key>``, ``new_<key>`` and the deleted row's ``carryover_cols``, which a sync
    would lose. Ambiguous matches, with multiple deleted or multiple inserted rows, are excluded.
    """
    identity = F.struct(*quote_all(identity_cols)).alias("identity")
    old_df = destination.select(
        column(key).alias("key"),
        F.struct(identity, *quote_all(carryover_cols)).alias("old"),
    )
    new_df = source.select(column(key).alias("key"), F.struct(identity).alias("new"))
    unmatched_df = old_df.join(new_df, "key", "full").filter(
        "old IS NULL OR new IS NULL"
    )
    is_deleted = F.col("new").isNull()
    candidates_df = unmatched_df.groupBy(
        F.coalesce("old.identity", "new.identity")
    ).agg(
        F.max(F.when(is_deleted, F.col("key"))).alias(f"old_{key}"),
        F.max(F.when(~is_deleted, F.col("key"))).alias(f"new_{key}"),
        F.any_value("old", True).alias("old"),
        ((F.count("old") == 1) & (F.count("new") == 1)).alias("unambiguous"),
    )
    carryover_paths = [f"old.{name}" for name in quote_all(carryover_cols)]
    return candidates_df.filter("unambiguous").select(
        *quote_all([f"old_{key}", f"new_{key}"]), *carryover_paths
    )


def pair_keyless_edits(
    source: DataFrame, destination: DataFrame, id_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Pair a keyless delete with the insert that differs from it in exactly one column.

    Candidates must have equal, non-null values in ``match_cols``. Only one-to-one matches are
    kept. Returns the old id, the ``changed_column`` and the new values.
    """
    workspace = Workspace(source.sparkSession)
    comparison = KeylessComparison(source, destination, id_col)
    payload = F.col("payload")
    match_cols_not_null = all_of(payload[name].isNotNull() for name in match_cols)
    changes_df = comparison.tally().filter(
        comparison.op().isNotNull() & match_cols_not_null
    )
    changes_df = changes_df.select(
        "id", "payload", (comparison.op() == DELETE).alias("is_old")
    )

    # A delete never equals an insert, so if they match with one column masked, they differ in
    # exactly that column.
    def build_match_key(field: StructField) -> Column:
        masked_payload = payload.withField(
            quote(field.name), F.lit(None).cast(field.dataType)
        )
        return F.struct(
            F.lit(field.name).alias("changed_column"), masked_payload.alias("rest")
        )

    editable_fields = [
        field for field in comparison.columns.fields if field.name not in match_cols
    ]
    match_keys = F.explode(F.array(*map(build_match_key, editable_fields)))
    exploded_df = workspace.store(changes_df, "changes").withColumn(
        "outline", match_keys
    )
    groups_df = exploded_df.groupBy("outline").agg(
        F.count("*").alias("members"),
        F.max("id").alias("old_id"),
        F.min("is_old").alias("all_old"),
    )
    candidate_groups = workspace.store_counted(
        groups_df.filter("old_id IS NOT NULL AND NOT all_old"), "groups"
    )

    # If a row's group sizes sum to two, it belongs to one group and has exactly one candidate.
    single_candidate_df = (
        skew_aware_join(
            exploded_df, candidate_groups, ["outline"], rows_per_key="members"
        )
        .groupBy("payload", "is_old")
        .agg(
            F.sum("members").alias("members"),
            F.max("old_id").alias("old_id"),
            F.max("outline.changed_column").alias("changed_column"),
        )
        .filter("members = 2")
    )
    mutual_matches_df = (
        single_candidate_df.groupBy("old_id", "changed_column")
        .agg(
            F.count("*").alias("agreeing"),
            F.min_by("payload", "is_old").alias("payload"),
        )
        .filter("agreeing = 2")
    )
    return mutual_matches_df.select(
        F.col("old_id").alias(comparison.id_col), "changed_column", "payload.*"
    )
