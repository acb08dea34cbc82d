"""Reference SQL for the final output of the streaming jobs, regardless of batch boundaries."""

from driftless.jobs.tables_sql import (
    BOOKING_COLUMNS,
    BOOKING_CHANGES_CTES,
    DESTINATION_COLUMNS,
    REPLAYED_FEED_CTES,
    ROSTER_COLUMNS,
)

REPLICA_AFTER_FEED = (
    f"WITH {REPLAYED_FEED_CTES} SELECT * EXCLUDE (present) FROM replayed WHERE present"
)

# Surrogate IDs are excluded because they depend on arrival order.
APPENDED_BOOKINGS = f"WITH {BOOKING_CHANGES_CTES} SELECT {BOOKING_COLUMNS} FROM added"

ROSTER_MIRROR = f"""
SELECT {ROSTER_COLUMNS}, max(s.snapshot_date) AS snapshot_date, min(s.snapshot_date) AS first_seen
FROM roster_snapshots s GROUP BY {ROSTER_COLUMNS}
HAVING max(s.snapshot_date) = (SELECT max(snapshot_date) FROM roster_snapshots)
"""

UNRECONCILED_GRANTS = """
SELECT staff_id, group_code, count(*) FILTER (is_source) AS source_copies,
       count(*) FILTER (NOT is_source) AS replica_copies
FROM (SELECT *, true AS is_source FROM access_source UNION ALL SELECT *, false FROM access_replica)
GROUP BY 1, 2 HAVING source_copies <> replica_copies
"""

HOURLY_CHANGE_RATES = """
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) FILTER (op = 'insert') AS inserts,
       count(*) FILTER (op NOT IN ('insert', 'delete')) AS updates,
       count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (published_at > changed_at + INTERVAL 10 MINUTE) AS late_changes
FROM (SELECT DISTINCT * FROM staff_feed) GROUP BY 1
"""

FRESHNESS = f"""
WITH runs AS (
    SELECT *, max(started_at) FILTER (rc = 0) OVER (PARTITION BY {DESTINATION_COLUMNS}) AS last_success_at
    FROM (SELECT DISTINCT * FROM sync_runs)
)
SELECT {DESTINATION_COLUMNS}, last_success_at,
       count(*) FILTER (last_success_at IS NULL OR started_at > last_success_at) AS failures_since,
       failures_since >= 2 AS alert
FROM runs GROUP BY {DESTINATION_COLUMNS}, last_success_at
"""
