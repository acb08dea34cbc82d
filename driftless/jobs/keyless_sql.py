"""Reference SQL for the expected results of the keyless syncs and dry runs."""

from driftless.jobs.tables_sql import (
    BOOKING_COLUMNS,
    BOOKING_CHANGES_CTES,
    BOOKING_ORDER,
)

_EDITABLE_COLUMNS = ["clock_in", "hours_worked", "project_code", "remark"]
_SORTED_BOOKING_COLUMNS = sorted(BOOKING_COLUMNS.split(", "))

# Union the retained rows (``survivors``) with the inserts (``arrivals``), assigning new ids after
# the maximum retained id.
_ASSIGN_IDS_QUERY = f"""
SELECT row_id, row_id AS kept_id, {BOOKING_COLUMNS}, pay_batch FROM survivors
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM survivors)
           + row_number() OVER (ORDER BY {BOOKING_ORDER}),
       NULL, {BOOKING_COLUMNS}, NULL
FROM arrivals
"""

_UNGUARDED_SYNC_CTES = f"""{BOOKING_CHANGES_CTES},
survivors AS (FROM timecard_replica ANTI JOIN removed USING (row_id)),
arrivals AS (FROM added)"""


def _scoped_sync_sql(scope: str) -> str:
    return f"""
WITH {BOOKING_CHANGES_CTES},
doomed AS (FROM removed WHERE {scope} AND EXISTS (FROM timecard_source WHERE {scope})),
survivors AS (FROM timecard_replica ANTI JOIN doomed USING (row_id)),
arrivals AS (FROM added WHERE {scope})
{_ASSIGN_IDS_QUERY}"""


SYNCED_TIMECARDS = _scoped_sync_sql("true")

# New ids are assigned by sorting on the columns in schema order, where the partition column is last.
_BOOKING_ORDER_DATE_LAST = (
    BOOKING_ORDER.replace("work_date NULLS FIRST, ", "") + ", work_date NULLS FIRST"
)

SYNCED_TIMECARDS_BY_DAY = f"""
WITH synced AS MATERIALIZED ({SYNCED_TIMECARDS.replace(BOOKING_ORDER, _BOOKING_ORDER_DATE_LAST)}),
days AS (
    SELECT work_date FROM synced WHERE kept_id IS NULL
    UNION SELECT work_date FROM timecard_replica r ANTI JOIN synced s ON r.row_id = s.kept_id
)
SELECT *, EXISTS (FROM days d WHERE d.work_date IS NOT DISTINCT FROM synced.work_date)
              AS partition_written
FROM synced
"""

TIMECARDS_WITH_OPEN_PERIOD_SYNCED = _scoped_sync_sql("work_date >= DATE '2025-02-01'")

MIRRORED_TIMECARDS = f"""
WITH {BOOKING_CHANGES_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {BOOKING_COLUMNS} ORDER BY row_id) AS nth,
           max(row_id) OVER (PARTITION BY {BOOKING_COLUMNS}) AS top_id
    FROM timecard_replica
),
survivors AS (
    SELECT r.* FROM ranked r JOIN copies c ON r.top_id = c.row_id WHERE nth <= in_source
    UNION ALL FROM ranked WHERE NOT EXISTS (FROM timecard_source)
),
arrivals AS (SELECT {BOOKING_COLUMNS}, unnest(range(in_source - in_replica)) FROM copies)
{_ASSIGN_IDS_QUERY}"""

ARCHIVED_BOOKINGS = f"""
WITH {_UNGUARDED_SYNC_CTES}
SELECT *, row_id - (SELECT coalesce(max(row_id), 0) FROM survivors)
              BETWEEN 1 AND (SELECT count(*) FROM arrivals) AS id_reused
FROM timecard_replica SEMI JOIN removed USING (row_id)
WHERE EXISTS (FROM timecard_source)
"""

SINGLETON_BOOKINGS = f"""
WITH {BOOKING_CHANGES_CTES}
SELECT if(in_source = 1, 'insert', 'delete') AS op, row_id, {BOOKING_COLUMNS}
FROM copies WHERE in_source + in_replica = 1
"""

NUMBERED_BOOKING_CHANGES = f"""
WITH {BOOKING_CHANGES_CTES}
SELECT row_number() OVER (ORDER BY op, row_id, {BOOKING_ORDER}) AS list_no, *
FROM (SELECT 'delete' AS op, * FROM removed UNION ALL SELECT 'insert', NULL, * FROM added)
"""

RETAINED_BOOKINGS = f"WITH {_UNGUARDED_SYNC_CTES} FROM survivors"

SYNCED_TIMECARDS_UNGUARDED = (
    f"WITH {_UNGUARDED_SYNC_CTES} SELECT * EXCLUDE (kept_id) FROM ({_ASSIGN_IDS_QUERY})"
)

DISTINCT_BOOKINGS = (
    f"SELECT DISTINCT NULL::BIGINT AS row_id, {BOOKING_COLUMNS} FROM timecard_source"
)

MAX_SURROGATE_ID = "SELECT coalesce(max(row_id), 0) AS max_id FROM timecard_replica"

NUMBERED_BOOKINGS = f"""
SELECT ({MAX_SURROGATE_ID}) + row_number() OVER (ORDER BY {BOOKING_ORDER}) AS row_id, {BOOKING_COLUMNS}
FROM ({DISTINCT_BOOKINGS})
"""

ID_HEADROOM = f"""
WITH {_UNGUARDED_SYNC_CTES},
figures AS (
    SELECT ({MAX_SURROGATE_ID}) AS max_before, coalesce(max(row_id), 0) AS max_surviving,
           coalesce(max(row_id), 0) + (SELECT count(*) FROM arrivals) AS max_after,
           count(*) + (SELECT count(*) FROM arrivals) AS rows_after
    FROM survivors
)
SELECT *, max_after - rows_after AS unused_ids, 2147483647 - max_after AS int_headroom
FROM figures
"""

DUPLICATE_BOOKINGS = f"""
WITH {BOOKING_CHANGES_CTES}
SELECT 'from' AS side, {BOOKING_COLUMNS}, in_source AS copies, in_replica AS other_copies
FROM copies WHERE in_source > 1
UNION ALL
SELECT 'to', {BOOKING_COLUMNS}, in_replica, in_source FROM copies WHERE in_replica > 1
"""

_DIFF_COLUMN_NAMES = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _EDITABLE_COLUMNS
)

EDITED_BOOKINGS = f"""
WITH {BOOKING_CHANGES_CTES},
pairs AS (
    SELECT o.row_id, list_distinct([{_DIFF_COLUMN_NAMES}]) AS differing, n.*
    FROM removed o JOIN added n ON o.staff_id = n.staff_id AND o.work_date = n.work_date
)
SELECT row_id, differing[1] AS changed_column, {BOOKING_COLUMNS} FROM pairs WHERE len(differing) = 1
QUALIFY count(*) OVER (PARTITION BY row_id) = 1 AND count(*) OVER (PARTITION BY {BOOKING_COLUMNS}) = 1
"""

_GROUPING_COLUMN_NAMES = ", ".join(
    f"if(grouping({c}) = 0, '{c}', NULL)" for c in _SORTED_BOOKING_COLUMNS
)
_GROUPING_HAS_NULL = " OR ".join(
    f"grouping({c}) = 0 AND {c} IS NULL" for c in _SORTED_BOOKING_COLUMNS
)

CANDIDATE_KEYS = f"""
WITH bookings AS (SELECT DISTINCT {BOOKING_COLUMNS} FROM timecard_source),
cells AS (
    SELECT concat_ws(',', {_GROUPING_COLUMN_NAMES}) AS key_columns,
           if({_GROUPING_HAS_NULL}, count(*), 0) AS null_rows
    FROM bookings GROUP BY CUBE ({BOOKING_COLUMNS})
),
near AS (
    SELECT key_columns, string_split(key_columns, ',') AS members, count(*) AS combinations,
           sum(null_rows)::BIGINT AS null_rows
    FROM cells WHERE key_columns <> '' GROUP BY key_columns
    HAVING 100 * count(*) >= 99 * (SELECT count(*) FROM bookings)
)
SELECT key_columns, len(members)::INT AS column_count, combinations,
       combinations = (SELECT count(*) FROM bookings) AS is_unique, null_rows
FROM near k
WHERE NOT EXISTS (
    FROM near s WHERE s.key_columns <> k.key_columns AND list_has_all(k.members, s.members)
)
"""
