"""Reference SQL for the expected results of the keyed syncs."""

from driftless.jobs.tables_sql import ACCESS_CHANGES_CTES, STAFF_OPS_CTES, same

# ``fresh`` holds the source rows with the replica-only columns added. ``refused`` holds the
# unchanged replica when the empty-source guard rejects the sync, and is otherwise empty.
_STAFF_SYNC_CTES = f"""{STAFF_OPS_CTES},
fresh AS (
    SELECT src.*, r.badge_code, if(r.staff_id IS NULL, 'new', r.review_state) AS review_state
    FROM src LEFT JOIN staff_replica r ON r.staff_id = src.staff_id
),
refused AS (FROM staff_replica WHERE NOT EXISTS (FROM staff_source))"""

SYNCED_STAFF = f"WITH {_STAFF_SYNC_CTES} FROM fresh UNION ALL FROM refused"

SYNCED_STAFF_UNGUARDED = f"WITH {_STAFF_SYNC_CTES} FROM fresh"

SYNCED_ACCESS = f"""
WITH {ACCESS_CHANGES_CTES}
SELECT *, 'keep' AS op FROM (FROM access_replica EXCEPT FROM revoked)
UNION ALL SELECT *, 'insert' FROM granted
"""

PURGED_ACCESS = f"WITH {ACCESS_CHANGES_CTES} FROM access_replica EXCEPT FROM revoked"

STAFF_WITH_INSERTS = f"""
WITH {_STAFF_SYNC_CTES}
FROM staff_replica UNION ALL FROM fresh ANTI JOIN staff_replica USING (staff_id)
"""

STAFF_WITH_UPDATES = f"""
WITH {_STAFF_SYNC_CTES}
FROM fresh SEMI JOIN staff_replica USING (staff_id)
UNION ALL FROM staff_replica ANTI JOIN fresh USING (staff_id)
"""

INCREMENTALLY_SYNCED_STAFF = f"""
WITH {_STAFF_SYNC_CTES},
mark AS (SELECT max(modified_at) FROM staff_replica),
recent AS (FROM fresh WHERE modified_at > (FROM mark) OR (FROM mark) IS NULL)
FROM recent
UNION ALL FROM staff_replica SEMI JOIN src USING (staff_id) ANTI JOIN recent USING (staff_id)
UNION ALL FROM refused
"""

SOFT_DELETED_STAFF = f"""
WITH {_STAFF_SYNC_CTES}
SELECT *, false AS is_deleted FROM fresh
UNION ALL
SELECT *, EXISTS (FROM staff_source) FROM staff_replica ANTI JOIN fresh USING (staff_id)
"""

STAFF_VERSIONS = f"""
WITH {_STAFF_SYNC_CTES},
applied AS (FROM ops WHERE op <> 'keep' AND EXISTS (FROM staff_source))
SELECT r.*, DATE '2025-03-01' AS valid_from,
       CASE WHEN op IS NOT NULL THEN DATE '2025-03-15' END AS valid_to, op AS ended_by
FROM staff_replica r LEFT JOIN applied USING (staff_id)
UNION ALL
SELECT *, DATE '2025-03-15', NULL, NULL FROM fresh SEMI JOIN applied USING (staff_id)
"""

STAFF_UNDO_CHANGES = f"""
WITH {_STAFF_SYNC_CTES}
SELECT if(op = 'delete', 'insert', 'update') AS undo_op, r.*
FROM staff_replica r JOIN ops USING (staff_id)
WHERE op <> 'keep' AND EXISTS (FROM staff_source)
UNION ALL BY NAME
SELECT 'delete' AS undo_op, staff_id FROM ops WHERE op = 'insert'
"""

ACCESS_BATCH_LOG = f"""
WITH {ACCESS_CHANGES_CTES},
changes AS (
    SELECT -count(*) AS delta, staff_id, group_code
    FROM access_replica JOIN revoked USING (staff_id, group_code) GROUP BY ALL
    UNION ALL SELECT 1, * FROM granted
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY delta > 0, staff_id, group_code) AS place,
           (count(*) OVER () + 4) // 5 AS batch_size
    FROM changes
),
batched AS (SELECT *, ((place - 1) // batch_size + 1)::INT AS batch_no FROM numbered)
SELECT batch_no, count(*) FILTER (delta < 0) AS deletes, count(*) FILTER (delta > 0) AS inserts,
       arg_max(staff_id, place) AS last_staff_id, arg_max(group_code, place) AS last_group_code,
       (SELECT count(*) FROM access_replica)
           + (sum(sum(delta)) OVER (ORDER BY batch_no))::BIGINT AS rows_after
FROM batched GROUP BY batch_no
"""

HIRE_YEAR_OUTCOMES = f"""
WITH {_STAFF_SYNC_CTES},
stored AS (
    SELECT staff_id, hired_on, false AS is_after FROM staff_replica
    UNION ALL SELECT staff_id, hired_on, true FROM (FROM fresh UNION ALL FROM refused)
),
years AS (
    SELECT year(hired_on)::INT AS hire_year, bool_or(op <> 'keep') AS touched,
           count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
    FROM stored JOIN ops USING (staff_id) GROUP BY 1
)
SELECT hire_year,
       CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'dropped'
            WHEN touched AND EXISTS (FROM staff_source) THEN 'rewritten'
            ELSE 'untouched' END AS outcome,
       rows_before, rows_after
FROM years
"""

_CAST_EXPRESSIONS = {
    "last_name": "if(length(rtrim(last_name, ' ')) <= 100, left(last_name, 100), NULL)",
    "department": "if(length(rtrim(department, ' ')) <= 100, left(department, 100), NULL)",
    "salary": "if(abs(round(salary, 2)) < 1e10, round(salary, 2), NULL)::DECIMAL(12, 2)",
    "is_active": "is_active <> 0",
    "fte": "if(isfinite(TRY_CAST(fte AS DOUBLE)), TRY_CAST(fte AS DOUBLE), NULL)",
    "hired_on": "try_strptime(trim(hired_on), '%Y-%m-%d')::DATE",
    "modified_at": "try_strptime(trim(modified_at), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])",
}
_CAST_COLUMNS = ", ".join(f"{sql} AS {name}" for name, sql in _CAST_EXPRESSIONS.items())
_ALL_CASTS_VALID = " AND ".join(
    f"(({sql}) IS NULL) = ({name} IS NULL)" for name, sql in _CAST_EXPRESSIONS.items()
)

STAFF_SYNCED_WITH_CASTS = f"""
WITH fitting AS (SELECT * REPLACE ({_CAST_COLUMNS}) FROM (FROM staff_retyped WHERE {_ALL_CASTS_VALID}))
FROM staff_replica ANTI JOIN fitting USING (staff_id)
WHERE staff_id IN (SELECT staff_id FROM staff_retyped) OR NOT EXISTS (FROM fitting)
UNION ALL BY NAME
SELECT fitting.*, badge_code, if(r.staff_id IS NULL, 'new', review_state) AS review_state
FROM fitting LEFT JOIN staff_replica r USING (staff_id)
"""


def _monthly_hours(side: str) -> str:
    return f"""
    SELECT staff_id, date_trunc('month', work_date)::DATE AS work_month, department,
           count(*) AS bookings, sum(hours_worked)::DECIMAL(18, 2) AS total_hours
    FROM timecard_{side} JOIN staff_{side} USING (staff_id)
    WHERE work_date IS NOT NULL GROUP BY 1, 2, 3"""


REFRESHED_HOURS_REPORT = f"""
WITH s AS ({_monthly_hours("source")}), r AS ({_monthly_hours("replica")})
SELECT s.*, CASE WHEN r.bookings IS NULL THEN 'insert'
                 WHEN {same("department, bookings, total_hours", "s", "r")} THEN 'keep'
                 ELSE 'update' END AS op
FROM s LEFT JOIN r USING (staff_id, work_month)
UNION ALL SELECT *, 'keep' FROM r WHERE NOT EXISTS (FROM s)
"""
