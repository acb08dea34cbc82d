"""Compare large tables and sync a destination with its source, writing only the differences."""

from driftless.functions.collation import database_collation, ignore_case_and_padding
from driftless.operators.changeset import Changeset
from driftless.operators.diff import BrokenKeys, classify_changes
from driftless.operators.keyless import Repeats, keyless_changes
from driftless.outcome import Outcome, Status, SyncError
from driftless.plans.calls import Sync, sync_by_name, sync_many
from driftless.plans.keyed import sync_keyed
from driftless.plans.keyless import sync_keyless
from driftless.plans.result import SyncResult, publish_changeset
from driftless.session import build_session
from driftless.sources.catalog import CatalogTable, PartitionedCatalogTable
from driftless.sources.connection import Database
from driftless.sources.database import DatabaseTable
from driftless.sources.folders import FolderTable
from driftless.sources.names import TableName
from driftless.sources.releases import Releases

__all__ = [
    "BrokenKeys",
    "CatalogTable",
    "Changeset",
    "Database",
    "DatabaseTable",
    "FolderTable",
    "Outcome",
    "PartitionedCatalogTable",
    "Releases",
    "Repeats",
    "Status",
    "Sync",
    "SyncError",
    "SyncResult",
    "TableName",
    "build_session",
    "classify_changes",
    "database_collation",
    "ignore_case_and_padding",
    "keyless_changes",
    "publish_changeset",
    "sync_by_name",
    "sync_keyed",
    "sync_keyless",
    "sync_many",
]
