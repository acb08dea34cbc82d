"""Plan a sync and publish the resulting changes."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from driftless.filesystem import hash_input_files
from driftless.frames import create_local_df
from driftless.operators.changeset import Changeset
from driftless.operators.guards import guard_empty_source, guard_max_deletes
from driftless.outcome import (
    ACTION_ERRORS,
    OUTCOME_SCHEMA,
    Outcome,
    Status,
    SyncError,
    root_cause,
)
from driftless.sources.destination import Destination
from driftless.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncResult:
    """The staged changes of a sync, or the reason it was rejected.

    As a context manager, it deletes its staging data on exit; ``table`` and ``changes`` read that
    data and must be consumed before then. If the block raises, the data is kept for debugging.
    """

    outcome: Outcome
    before: DataFrame
    changeset: Changeset
    work: Workspace

    @property
    def table(self) -> DataFrame:
        """The destination after the sync; unchanged if the sync was rejected."""
        return self.changeset.apply_to(self.before)

    @property
    def changes(self) -> DataFrame:
        """One row per change, with the destination's columns plus the operation type."""
        return self.changeset.flat()

    @property
    def report(self) -> DataFrame:
        """The outcome as a single-row DataFrame."""
        return create_local_df(
            self.before.sparkSession, [self.outcome.as_row()], OUTCOME_SCHEMA
        )

    def publish(
        self,
        destination: Destination,
        write: Callable[[Changeset], None] | None = None,
        even_if_unchanged: bool = False,
    ) -> Outcome:
        """Apply the changes to ``destination`` atomically, then log and return the outcome.

        Nothing is written if the sync was rejected or there are no changes. The changes are valid
        only for the table version that was compared, so publishing them twice, or after any other
        write, fails. ``write`` overrides ``destination.apply`` for callers that write more than
        the table itself; ``even_if_unchanged`` runs the write even when there are no changes.
        """
        if not self.outcome.ok:
            return report(destination.name, self.outcome)
        return _publish(
            self.changeset, destination, self.outcome, write, even_if_unchanged
        )

    def __enter__(self) -> SyncResult:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.work.clear()


def publish_changeset(changeset: Changeset, destination: Destination) -> Outcome:
    """Publish a previously computed and staged changeset."""
    return _publish(changeset, destination, Outcome.success(changeset.counts))


def _publish(
    changeset: Changeset,
    destination: Destination,
    success_outcome: Outcome,
    write: Callable[[Changeset], None] | None = None,
    even_if_unchanged: bool = False,
) -> Outcome:
    try:
        if changeset.basis and changeset.basis != hash_input_files(destination.read()):
            raise SyncError(
                Status.WRITE_FAILED, "It has been written since it was compared"
            )
        if changeset.counts.total or even_if_unchanged:
            (write or destination.apply)(changeset)
    except (SyncError, *ACTION_ERRORS) as error:
        message = f"The write failed and changed nothing. {root_cause(error)}"
        return report(destination.name, Outcome(Status.WRITE_FAILED, message))
    return report(destination.name, success_outcome)


def report(table_name: str, outcome: Outcome) -> Outcome:
    """Log and return a sync outcome, prefixing failure messages with ``table_name``."""
    if not outcome.ok:
        outcome = dataclasses.replace(
            outcome, msg=f"{table_name} was not synced. {outcome.msg}"
        )
    level = logging.INFO if outcome.ok else logging.WARNING
    log.log(level, "Sync of %s: %s", table_name, outcome.as_row())
    return outcome


def plan_sync(
    source: DataFrame,
    destination: DataFrame,
    compare: Callable[[Workspace], Changeset],
    max_deletes: int | None = None,
    workspace: Workspace | None = None,
) -> SyncResult:
    """Run ``compare`` with the guards shared by all syncs, reporting failures in the outcome."""
    workspace = workspace or Workspace(source.sparkSession)
    try:
        guard_empty_source(source)
        fingerprint = hash_input_files(destination)
        changeset = dataclasses.replace(compare(workspace), basis=fingerprint)
        guard_max_deletes(changeset.counts, max_deletes)
    except SyncError as error:
        outcome = error.outcome
    except ACTION_ERRORS as error:
        outcome = not_comparable(error)
    else:
        outcome = Outcome.success(changeset.counts, changeset.new_ids)
        return SyncResult(outcome, destination, changeset, workspace)
    return SyncResult(outcome, destination, Changeset.empty(destination), workspace)


def not_comparable(error: Exception) -> Outcome:
    """Return the outcome for a sync whose tables could not be read or compared."""
    return Outcome(
        Status.NOT_COMPARABLE, f"The tables could not be compared: {root_cause(error)}"
    )
