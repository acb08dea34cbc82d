"""Reference SQL queries for the audit jobs that have exact expected results."""

from driftless.jobs.tables_sql import (
    FEED_VALUE_COLUMNS,
    REPLAYED_FEED_CTES,
    STAFF_OPS_CTES,
    same,
)

_IDENTITY_COLUMNS = "first_name, last_name, email, hired_on"

MONTHLY_CONTROL_TOTALS = """
SELECT date_trunc('month', work_date)::DATE AS work_month, project_code,
       count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS replica_rows,
       coalesce(sum(hours_worked) FILTER (is_source), 0)::DECIMAL(18, 2) AS source_hours,
       coalesce(sum(hours_worked) FILTER (NOT is_source), 0)::DECIMAL(18, 2) AS replica_hours,
       count(DISTINCT staff_id) FILTER (is_source) AS source_staff,
       count(DISTINCT staff_id) FILTER (NOT is_source) AS replica_staff,
       source_rows = replica_rows AND source_hours = replica_hours
           AND source_staff = replica_staff AS balanced
FROM (SELECT *, true AS is_source FROM timecard_source
      UNION ALL BY NAME SELECT *, false AS is_source FROM timecard_replica)
GROUP BY 1, 2
"""

DRIFTING_ID_RANGES = f"""
WITH {STAFF_OPS_CTES}
SELECT range_width, staff_id // range_width - (staff_id % range_width < 0)::INT AS range_no,
       count(*) FILTER (op <> 'delete') AS source_rows,
       count(*) FILTER (op <> 'insert') AS replica_rows
FROM (SELECT *, unnest([65536, 4096, 256, 16]) AS range_width FROM ops)
GROUP BY 1, 2 HAVING bool_or(op <> 'keep')
"""

NET_FEED_CHANGES = f"""
WITH {REPLAYED_FEED_CTES},
histories AS (
    SELECT staff_id, arg_min(op, change_seq) AS first_op, count(DISTINCT change_seq) AS changes
    FROM staff_feed GROUP BY ALL
)
SELECT staff_id,
       CASE WHEN op = 'delete' THEN op WHEN first_op = 'insert' THEN first_op
            ELSE 'update' END AS net_op,
       changes, change_seq AS last_seq, {FEED_VALUE_COLUMNS}
FROM last_changes JOIN histories USING (staff_id)
WHERE NOT (first_op = 'insert' AND op = 'delete')
"""

FEED_GAPS = f"""
WITH {REPLAYED_FEED_CTES}
FROM (
    SELECT staff_id,
           CASE WHEN s.staff_id IS NULL THEN if(present, 'extra', NULL)
                WHEN present IS NOT TRUE THEN 'missing'
                WHEN NOT ({same(FEED_VALUE_COLUMNS, "s", "r")}) THEN 'stale' END AS problem,
           last_seq
    FROM staff_source s FULL JOIN replayed r USING (staff_id)
)
WHERE problem IS NOT NULL
"""

REKEYED_STAFF = f"""
WITH deleted AS (
    FROM staff_replica ANTI JOIN staff_source USING (staff_id)
    QUALIFY count(*) OVER (PARTITION BY {_IDENTITY_COLUMNS}) = 1
),
inserted AS (
    FROM staff_source ANTI JOIN staff_replica USING (staff_id)
    QUALIFY count(*) OVER (PARTITION BY {_IDENTITY_COLUMNS}) = 1
)
SELECT d.staff_id AS old_staff_id, i.staff_id AS new_staff_id, badge_code, review_state
FROM deleted d JOIN inserted i ON {same(_IDENTITY_COLUMNS, "d", "i")}
"""

DANGLING_STAFF_IDS = """
WITH pointers AS (
    SELECT 'staff_source' AS child_table, manager_id AS staff_id FROM staff_source
    UNION ALL SELECT 'access_source', staff_id FROM access_source
    UNION ALL SELECT 'timecard_source', staff_id FROM timecard_source
)
SELECT child_table, staff_id AS missing_staff_id, count(*) AS child_rows,
       if(staff_id IN (SELECT staff_id FROM staff_replica), 'deleted_by_sync', 'unknown_parent')
           AS cause
FROM pointers ANTI JOIN staff_source USING (staff_id)
WHERE staff_id IS NOT NULL GROUP BY 1, 2
"""

STAFF_INSERT_WAVES = """
WITH RECURSIVE fresh AS (FROM staff_source ANTI JOIN staff_replica USING (staff_id)),
waves AS (
    SELECT staff_id, 1 AS wave FROM fresh f
    WHERE NOT EXISTS (FROM fresh m WHERE m.staff_id = f.manager_id AND m.staff_id <> f.staff_id)
    UNION ALL
    SELECT f.staff_id, wave + 1 FROM fresh f JOIN waves w ON f.manager_id = w.staff_id
    WHERE f.staff_id <> f.manager_id
)
SELECT staff_id, manager_id, wave, wave IS NULL AS blocked
FROM fresh LEFT JOIN waves USING (staff_id)
"""

CASCADING_DELETES = """
WITH RECURSIVE staying AS (FROM staff_replica SEMI JOIN staff_source USING (staff_id)),
reached AS (
    SELECT staff_id, staff_id AS deleted_staff_id, 0 AS distance
    FROM staff_replica ANTI JOIN staff_source USING (staff_id)
    UNION ALL
    SELECT s.staff_id, deleted_staff_id, distance + 1
    FROM staying s JOIN reached r ON s.manager_id = r.staff_id
)
FROM reached WHERE distance > 0
"""
