"""Column lists and common table expressions shared by the expected-result SQL queries."""

STAFF_PAYLOAD_COLUMNS = [
    "last_name",
    "first_name",
    "email",
    "department",
    "hired_on",
    "is_active",
    "manager_id",
    "salary",
    "fte",
    "modified_at",
    "profile",
]
STAFF_COLUMNS = ", ".join(["staff_id", *STAFF_PAYLOAD_COLUMNS])
BOOKING_COLUMNS = "staff_id, work_date, clock_in, hours_worked, project_code, remark"
BOOKING_ORDER = BOOKING_COLUMNS.replace(",", " NULLS FIRST,") + " NULLS FIRST"
ROSTER_KEY_COLUMNS = "first_name, last_name"
ROSTER_COLUMNS = f"{ROSTER_KEY_COLUMNS}, department, grade, started_on"
FEED_VALUE_COLUMNS = "first_name, last_name, department, email, salary, is_active"
DESTINATION_COLUMNS = "to_db, to_schema, to_table"


def same(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality predicate for two table aliases over comma-separated columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


# The staff tables projected to their shared columns, and the change operation for each key.
STAFF_OPS_CTES = f"""
src AS (SELECT {STAFF_COLUMNS} FROM staff_source),
dst AS (SELECT {STAFF_COLUMNS} FROM staff_replica),
ops AS (
    SELECT staff_id,
           CASE WHEN dst.staff_id IS NULL THEN 'insert'
                WHEN src.staff_id IS NULL THEN 'delete'
                WHEN {same(STAFF_COLUMNS, "src", "dst")} THEN 'keep'
                ELSE 'update' END AS op
    FROM src FULL JOIN dst USING (staff_id)
),
staff_counts AS (
    SELECT count(*) FILTER (op = 'insert') AS inserts,
           count(*) FILTER (op = 'update') AS updates,
           count(*) FILTER (op = 'delete') AS deletes,
           count(*) FILTER (op <> 'delete') AS source_rows,
           count(*) FILTER (op <> 'insert') AS replica_rows
    FROM ops
)"""

# The deduplicated, non-null source grants and the resulting inserts and deletes.
ACCESS_CHANGES_CTES = """
grants AS (
    SELECT DISTINCT staff_id, group_code FROM access_source
    WHERE staff_id IS NOT NULL AND group_code IS NOT NULL
),
granted AS (FROM grants EXCEPT SELECT staff_id, group_code FROM access_replica),
revoked AS (
    SELECT staff_id, group_code FROM access_replica WHERE EXISTS (FROM access_source)
    EXCEPT FROM grants
)"""

# Source and replica row counts per booking, and the changes made by an unguarded keyless sync.
BOOKING_CHANGES_CTES = f"""
copies AS (
    SELECT {BOOKING_COLUMNS}, count(*) - count(id) AS in_source, count(id) AS in_replica, max(id) AS row_id
    FROM (SELECT {BOOKING_COLUMNS}, NULL::BIGINT AS id FROM timecard_source
          UNION ALL SELECT {BOOKING_COLUMNS}, row_id FROM timecard_replica)
    GROUP BY {BOOKING_COLUMNS}
),
removed AS (SELECT row_id, {BOOKING_COLUMNS} FROM copies WHERE in_source = 0 AND in_replica = 1),
added AS (SELECT {BOOKING_COLUMNS} FROM copies WHERE in_replica = 0)"""

LATEST_EXTRACT_CTE = f"""
latest AS (
    SELECT {ROSTER_COLUMNS} FROM roster_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots)
)"""

# The replica after replaying the change feed, with deleted keys kept as tombstones.
REPLAYED_FEED_CTES = f"""
last_changes AS (
    FROM staff_feed QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY change_seq DESC) = 1
),
replayed AS (
    SELECT staff_id, {FEED_VALUE_COLUMNS}, change_seq AS last_seq, op <> 'delete' AS present
    FROM last_changes
    UNION ALL
    SELECT staff_id, {FEED_VALUE_COLUMNS}, NULL, true
    FROM staff_replica ANTI JOIN last_changes USING (staff_id)
)"""

SUCCESS_MESSAGE = """
'  Rows deleted:' || deletes || ' ' || chr(13) || '  Rows inserted:' || inserts || ' ' || chr(13)
|| '  Rows updated:' || updates || ' ' || chr(13)"""
