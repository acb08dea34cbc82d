"""Sync outcomes: a status with its return code, a message and insert/update/delete counts."""

from __future__ import annotations

import operator
from dataclasses import astuple, dataclass, field
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
CHANGE_OPS = (INSERT, UPDATE, DELETE)

# Other ops for a key: KEEP if it is equal on both sides, HOLD if it is ambiguous and left unchanged,
# and COLLAPSE if it is equal but has duplicate rows in the destination, which are deduplicated.
KEEP = "keep"
HOLD = "hold"
COLLAPSE = "collapse"

# Message format for a successful sync. Schedulers parse it, so whitespace is significant.
SUCCESS_MESSAGE_TEMPLATE = (
    "  Rows deleted:%d \r  Rows inserted:%d \r  Rows updated:%d \r"
)

OUTCOME_SCHEMA = "rc int, msg string, inserts bigint, updates bigint, deletes bigint"

# Exceptions raised by Spark, a database or a file system when an action fails.
ACTION_ERRORS = (PySparkException, Py4JJavaError, OSError)


class Status(StrEnum):
    """Final status of a sync. All but ``APPLIED`` leave the destination unchanged."""

    APPLIED = "applied"
    NO_KEY = "no_key"
    NOT_COMPARABLE = "not_comparable"
    TOO_MANY_DELETES = "too_many_deletes"
    WRITE_FAILED = "write_failed"
    EMPTY = "empty"
    BROKEN_INPUT = "broken_input"
    STALE = "stale"


# Return code for each status. A stale delivery is never synced, so it has no return code.
RETURN_CODES = {
    Status.APPLIED: 0,
    Status.NO_KEY: -1,
    Status.NOT_COMPARABLE: -2,
    Status.TOO_MANY_DELETES: -2,
    Status.WRITE_FAILED: -3,
    Status.EMPTY: -4,
    Status.BROKEN_INPUT: -5,
    Status.STALE: None,
}


@dataclass(frozen=True)
class ChangeCounts:
    """Row counts by change type. Deduplication changes no values, so ``collapses`` is not reported."""

    inserts: int = 0
    updates: int = 0
    deletes: int = 0
    collapses: int = 0

    @property
    def total(self) -> int:
        return sum(astuple(self))

    @property
    def only_inserts(self) -> bool:
        """Whether the changes are append-only, leaving all existing rows unchanged."""
        return self.total == self.inserts

    def __add__(self, other: ChangeCounts) -> ChangeCounts:
        return ChangeCounts(*map(operator.add, astuple(self), astuple(other)))


@dataclass(frozen=True)
class Outcome:
    """The result of a sync as reported to the caller. Counts are zero unless it was applied.

    ``new_ids`` are the surrogate IDs that a keyless sync assigned to inserted rows.
    """

    status: Status
    msg: str
    counts: ChangeCounts = field(default_factory=ChangeCounts)
    new_ids: range = range(0)

    @classmethod
    def success(cls, counts: ChangeCounts, new_ids: range = range(0)) -> Outcome:
        """Create a successful outcome with the given change counts."""
        message = SUCCESS_MESSAGE_TEMPLATE % (
            counts.deletes,
            counts.inserts,
            counts.updates,
        )
        return cls(Status.APPLIED, message, counts, new_ids)

    @property
    def rc(self) -> int | None:
        """The return code."""
        return RETURN_CODES[self.status]

    @property
    def ok(self) -> bool:
        return self.status is Status.APPLIED

    def as_row(self) -> dict[str, object]:
        """Return the outcome as a dict matching ``OUTCOME_SCHEMA``."""
        counts = {f"{op}s": getattr(self.counts, f"{op}s") for op in CHANGE_OPS}
        return {"rc": self.rc, "msg": self.msg, **counts}

    def raise_on_failure(self) -> Outcome:
        """Raise ``SyncError`` unless the sync was applied or its source was empty."""
        if self.status not in (Status.APPLIED, Status.EMPTY):
            raise SyncError(self.status, self.msg)
        return self


class SyncError(Exception):
    """Raised when a sync is rejected or fails. Sync plans catch it and return its ``outcome``."""

    def __init__(self, status: Status, message: str) -> None:
        super().__init__(message)
        self.outcome = Outcome(status, message)


def root_cause(error: BaseException) -> str:
    """Return the first line of the innermost error message, without JVM stack traces."""
    message = str(error)
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.getMessage() or cause.toString()
    return next(iter(message.strip().splitlines()), type(error).__name__)
