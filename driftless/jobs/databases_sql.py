"""Reference SQL for the expected contents of the synced database tables."""

from driftless.jobs.tables_sql import same

_PAYROLL_COLUMNS = "staff_id, first_name, last_name, department, salary, hired_on"
_BOOKING_COLUMNS = "staff_id, work_date, clock_in, hours_worked, project_code"

SYNCED_PAYROLL = f"""
WITH s AS (SELECT {_PAYROLL_COLUMNS} FROM staff_source)
SELECT s.*, r.badge_code,
       CASE WHEN r.staff_id IS NULL THEN 'insert' WHEN {same(_PAYROLL_COLUMNS, "s", "r")} THEN 'keep'
            ELSE 'update' END AS op
FROM s LEFT JOIN staff_replica r ON r.staff_id = s.staff_id
UNION ALL
SELECT {_PAYROLL_COLUMNS}, badge_code, 'keep' FROM staff_replica WHERE NOT EXISTS (FROM s)
"""

SYNCED_TIMECARDS_WITHOUT_REMARKS = f"""
WITH s AS (SELECT DISTINCT {_BOOKING_COLUMNS} FROM timecard_source),
doomed AS (
    SELECT max(row_id) AS row_id FROM timecard_replica r ANTI JOIN s ON {same(_BOOKING_COLUMNS, "r", "s")}
    GROUP BY {_BOOKING_COLUMNS} HAVING count(*) = 1 AND EXISTS (FROM s)
),
survivors AS (FROM timecard_replica ANTI JOIN doomed USING (row_id))
SELECT row_id, row_id AS kept_id, {_BOOKING_COLUMNS}, pay_batch FROM survivors
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM survivors)
           + row_number() OVER (ORDER BY {_BOOKING_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST),
       NULL, {_BOOKING_COLUMNS}, NULL
FROM s ANTI JOIN timecard_replica r ON {same(_BOOKING_COLUMNS, "r", "s")}
"""

PAYROLL_WITH_CHANGES_APPLIED = f"SELECT {_PAYROLL_COLUMNS} FROM staff_source"
