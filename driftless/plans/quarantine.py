"""Syncs from dirty sources. Invalid rows are quarantined and do not change the destination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.collation import Collation
from driftless.functions.conversion import try_convert
from driftless.functions.names import column, make_unique_name
from driftless.operators.changeset import Changeset
from driftless.operators.columns import spellings
from driftless.operators.diff import TolerantComparison
from driftless.outcome import CHANGE_OPS, HOLD, Outcome
from driftless.plans.keyed import stage_keyed_changes
from driftless.plans.result import plan_sync
from driftless.sources.delimited import LineField, parse_lines, read_lines
from driftless.sources.destination import Destination
from driftless.sources.folders import FolderTable
from driftless.workspace import Workspace


def sync_with_quarantine(
    source: DataFrame,
    destination: Destination,
    quarantine: FolderTable,
    max_deletes: int | None = None,
    collation: Collation = None,
    fault_col: str | None = None,
) -> Outcome:
    """Run a keyed sync that quarantines rows with invalid keys instead of failing.

    A successful sync overwrites ``quarantine`` with the rejected source rows and their reasons;
    otherwise it is left unchanged. If both tables are in the same store they are published
    atomically; if not, the quarantine is published right after the destination. A source with no
    valid rows is treated as empty.
    """
    current_df = destination.read()
    workspace = Workspace(destination.spark)

    @cache
    def get_diff() -> TolerantComparison:
        return TolerantComparison(
            source, current_df, destination.keys, collation, fault_col, workspace
        )

    def compare(workspace: Workspace) -> Changeset:
        return stage_keyed_changes(
            get_diff(), get_diff().changes((*CHANGE_OPS, HOLD)), workspace
        )

    def write(changeset: Changeset) -> None:
        rejected_df = get_diff().rows_set_aside(changeset.held())
        with quarantine.transaction() as txn:
            txn.ensure(rejected_df.schema).replace(rejected_df)
            if changeset.counts.total:
                _bind_to_unit_of_work(destination, txn).apply(changeset)

    valid_df = source.filter(column(fault_col).isNull()) if fault_col else source
    with plan_sync(valid_df, current_df, compare, max_deletes, workspace) as result:
        return result.publish(destination, write, even_if_unchanged=True)


def _bind_to_unit_of_work(destination: Destination, txn: FolderTable) -> Destination:
    if (
        isinstance(destination, FolderTable)
        and destination.releases.root == txn.releases.root
    ):
        return destination.within(txn.releases)
    return destination


def sync_from_text_files(
    path: str,
    fields: Sequence[LineField],
    destination: Destination,
    quarantine: FolderTable,
    separator: str = "|",
    **options,
) -> Outcome:
    """Sync from delimited text files. The key of an invalid line is protected from deletion."""
    lines = parse_lines(read_lines(destination.spark, path), fields, separator)
    return sync_with_quarantine(
        lines, destination, quarantine, fault_col="reason", **options
    )


def sync_converting_types(
    source: DataFrame,
    destination: Destination,
    quarantine: FolderTable,
    max_lengths: Mapping[str, int] | None = None,
    **options,
) -> Outcome:
    """Sync tables whose shared columns have different types.

    Values are compared after conversion to the destination's types, so a rounded value is not
    rewritten on every run. A row that fails conversion is quarantined in its original form, and
    the destination row with that key is left unchanged. ``max_lengths`` adds string length limits
    that the schema does not declare.
    """
    schema = destination.read().schema
    converted_cols, cast_errors = [], []
    for name, src_name in spellings(source, schema.names).items():
        value = try_convert(
            column(src_name), schema[name], (max_lengths or {}).get(name)
        )
        converted_cols.append(value.alias(name))
        cast_errors.append(
            F.when(value.isNull() & column(src_name).isNotNull(), f"misfit:{name}")
        )
    fault_col = make_unique_name("fault", schema.names)
    typed_df = source.select(
        *converted_cols,
        F.struct("*").alias(make_unique_name("original", schema.names)),
        F.coalesce(*cast_errors, F.lit(None)).alias(fault_col),
    )
    return sync_with_quarantine(
        typed_df, destination, quarantine, fault_col=fault_col, **options
    )
