"""Reference SQL for the expected results of the roster jobs."""

from driftless.jobs.tables_sql import (
    LATEST_EXTRACT_CTE,
    ROSTER_KEY_COLUMNS,
    ROSTER_COLUMNS,
    same,
)

_KEY_NOT_NULL = "first_name IS NOT NULL AND last_name IS NOT NULL"
_VALUE_COLUMNS = ["department", "grade", "started_on"]
_VALUE_STRUCT = f"struct_pack({', '.join(_VALUE_COLUMNS)})"

# The replica after syncing the deduplicated rows in ``versions``; keys in ``held`` stay unchanged.
_SYNC_RESULT_QUERY = f"""
FROM versions ANTI JOIN held USING ({ROSTER_KEY_COLUMNS})
UNION ALL FROM roster_replica SEMI JOIN held USING ({ROSTER_KEY_COLUMNS})
"""

SYNCED_ROSTER = f"""
WITH {LATEST_EXTRACT_CTE},
versions AS (SELECT DISTINCT * FROM latest WHERE {_KEY_NOT_NULL}),
held AS (
    SELECT {ROSTER_KEY_COLUMNS} FROM versions GROUP BY ALL HAVING count(*) > 1
    UNION SELECT {ROSTER_KEY_COLUMNS} FROM roster_replica WHERE NOT EXISTS (FROM latest)
)
{_SYNC_RESULT_QUERY}"""

_COLLATED_COLUMNS = """[lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' '))] AS loose_key,
    struct_pack(department := lower(rtrim(department, ' ')), grade, started_on) AS loose_values"""

COLLATED_SYNCED_ROSTER = f"""
WITH {LATEST_EXTRACT_CTE},
s AS (
    FROM (SELECT *, {_COLLATED_COLUMNS} FROM latest WHERE {_KEY_NOT_NULL})
    QUALIFY row_number() OVER (PARTITION BY loose_key, loose_values ORDER BY {ROSTER_COLUMNS}) = 1
),
r AS (SELECT *, {_COLLATED_COLUMNS} FROM roster_replica),
held AS (
    SELECT loose_key FROM s GROUP BY ALL HAVING count(*) > 1
    UNION SELECT loose_key FROM r GROUP BY ALL HAVING count(*) > 1 OR NOT EXISTS (FROM latest)
    UNION SELECT s.loose_key FROM s JOIN r ON {same("loose_key, loose_values", "s", "r")}
)
SELECT {ROSTER_COLUMNS} FROM r SEMI JOIN held USING (loose_key)
UNION ALL
SELECT coalesce(r.first_name, s.first_name), coalesce(r.last_name, s.last_name),
       s.department, s.grade, s.started_on
FROM s ANTI JOIN held USING (loose_key) LEFT JOIN r USING (loose_key)
"""

_PARSED_LINES_CTES = f"""
fields AS (SELECT *, string_split(raw_line, '|') AS f FROM roster_export),
parsed AS (
    SELECT line_no, file_name, f[1] AS first_name, f[2] AS last_name,
           nullif(f[3], '') AS department, try_cast(f[4] AS INT) AS grade,
           try_cast(f[5] AS DATE) AS started_on,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN f[1] = '' OR f[2] = '' THEN 'missing_name'
                WHEN greatest(length(f[1]), length(f[2]), length(f[3])) > 100 THEN 'too_long'
                WHEN NOT regexp_full_match(f[4], '[0-9]{{0,9}}') THEN 'bad_grade'
                WHEN f[5] <> '' AND NOT (
                    regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND f[5] >= '0001' AND try_cast(f[5] AS DATE) IS NOT NULL
                ) THEN 'bad_date' END AS fault
    FROM fields
),
versions AS (SELECT DISTINCT {ROSTER_COLUMNS} FROM parsed WHERE fault IS NULL),
conflicts AS (SELECT {ROSTER_KEY_COLUMNS} FROM versions GROUP BY ALL HAVING count(*) > 1)"""

ROSTER_SYNCED_FROM_EXPORT = f"""
WITH {_PARSED_LINES_CTES},
held AS (
    FROM conflicts
    UNION SELECT {ROSTER_KEY_COLUMNS} FROM parsed WHERE fault IS NOT NULL
    UNION SELECT {ROSTER_KEY_COLUMNS} FROM roster_replica WHERE NOT EXISTS (FROM versions)
)
{_SYNC_RESULT_QUERY}"""

INVALID_EXPORT_LINES = f"""
WITH {_PARSED_LINES_CTES}
SELECT line_no, file_name, fault AS reason FROM parsed WHERE fault IS NOT NULL
UNION ALL
SELECT line_no, file_name, 'conflict' FROM parsed SEMI JOIN conflicts USING ({ROSTER_KEY_COLUMNS})
WHERE fault IS NULL
"""

_NO_CONFLICT = " AND ".join(
    f"({same(c, 'l', 'b')} OR {same(c, 'u', 'b')} OR {same(c, 'l', 'u')})"
    for c in _VALUE_COLUMNS
)
_MERGED_VALUES = ", ".join(
    f"if(outcome = 'upstream' OR outcome = 'merged' AND {same(c, 'l', 'b')}, u.{c}, l.{c}) AS {c}"
    for c in _VALUE_COLUMNS
)

MERGED_ROSTER = f"""
WITH states AS (
    SELECT snapshot_date, {ROSTER_KEY_COLUMNS}, list(DISTINCT {_VALUE_STRUCT}) AS versions
    FROM roster_snapshots WHERE {_KEY_NOT_NULL} GROUP BY ALL
),
base AS (FROM states WHERE snapshot_date = (SELECT min(snapshot_date) FROM roster_snapshots)),
upstream AS (FROM states WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots)),
sides AS (
    SELECT {ROSTER_KEY_COLUMNS}, base.versions[1] AS b, upstream.versions[1] AS u, l,
           len(base.versions) > 1 OR len(upstream.versions) > 1 AS ambiguous
    FROM base FULL JOIN upstream USING ({ROSTER_KEY_COLUMNS})
    FULL JOIN (SELECT {ROSTER_KEY_COLUMNS}, {_VALUE_STRUCT} AS l FROM roster_replica) USING ({ROSTER_KEY_COLUMNS})
),
decided AS (
    SELECT *, CASE WHEN ambiguous THEN 'held'
                   WHEN l IS NOT DISTINCT FROM u THEN 'agreed'
                   WHEN l IS NOT DISTINCT FROM b THEN 'upstream'
                   WHEN u IS NOT DISTINCT FROM b THEN 'local'
                   WHEN b IS NOT NULL AND u IS NOT NULL AND l IS NOT NULL AND {_NO_CONFLICT}
                       THEN 'merged'
                   ELSE 'conflict' END AS outcome
    FROM sides
)
SELECT {ROSTER_KEY_COLUMNS}, {_MERGED_VALUES}, outcome, if(outcome = 'upstream', u, l) IS NOT NULL AS is_present
FROM decided
"""

ROSTER_SYMMETRIC_DIFF = f"""
WITH {LATEST_EXTRACT_CTE}
SELECT *, count(*) OVER (PARTITION BY {ROSTER_KEY_COLUMNS}) AS key_rows
FROM (SELECT 'from' AS side, * FROM (FROM latest EXCEPT FROM roster_replica)
      UNION ALL SELECT 'to', * FROM (FROM roster_replica EXCEPT FROM latest))
"""

INVALID_ROSTER_KEYS = f"""
SELECT snapshot_date, {ROSTER_KEY_COLUMNS}, count(*) AS row_count, count(DISTINCT {_VALUE_STRUCT}) AS versions,
       CASE WHEN NOT ({_KEY_NOT_NULL}) THEN 'null_key' WHEN versions > 1 THEN 'conflict'
            ELSE 'duplicate' END AS problem
FROM roster_snapshots GROUP BY snapshot_date, {ROSTER_KEY_COLUMNS} HAVING count(*) > 1 OR NOT ({_KEY_NOT_NULL})
"""

_SNAPSHOT_DATES_CTE = """
nights AS (
    SELECT snapshot_date, row_number() OVER in_order AS night,
           lag(snapshot_date) OVER in_order AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
)"""

UNVALIDATED_SYNC_OUTCOMES = f"""
WITH {_SNAPSHOT_DATES_CTE},
replicas AS (SELECT snapshot_date, {ROSTER_COLUMNS} FROM nights, roster_replica),
one_sided AS (
    SELECT *, true AS from_extract FROM (FROM roster_snapshots EXCEPT FROM replicas)
    UNION ALL SELECT *, false FROM (FROM replicas EXCEPT FROM roster_snapshots)
),
per_key AS (
    SELECT snapshot_date, {ROSTER_KEY_COLUMNS}, count(*) AS n, bool_or(from_extract) AS from_extract
    FROM one_sided WHERE {_KEY_NOT_NULL} GROUP BY ALL
),
sizes AS (SELECT snapshot_date, {ROSTER_KEY_COLUMNS}, count(*) AS copies FROM roster_snapshots GROUP BY ALL),
per_night AS (
    SELECT snapshot_date, count(*) FILTER (n = 1 AND from_extract AND copies > 1) > 0 AS fails,
           count(*) FILTER (n = 1 AND from_extract) AS i,
           count(*) FILTER (n = 2 AND is_known) AS u,
           count(*) FILTER (n = 1 AND NOT from_extract) AS d
    FROM nights LEFT JOIN per_key USING (snapshot_date)
    LEFT JOIN sizes USING (snapshot_date, {ROSTER_KEY_COLUMNS})
    LEFT JOIN (SELECT {ROSTER_KEY_COLUMNS}, true AS is_known FROM roster_replica) USING ({ROSTER_KEY_COLUMNS})
    GROUP BY ALL
)
SELECT snapshot_date, if(fails, -3, 0) AS rc, if(fails, 0, i) AS inserts,
       if(fails, 0, u) AS updates, if(fails, 0, d) AS deletes
FROM per_night
"""

# The state of each key in every snapshot, along with its state in the two previous snapshots.
_TIMELINE_CTES = f"""{_SNAPSHOT_DATES_CTE},
states AS (
    SELECT snapshot_date, {ROSTER_KEY_COLUMNS}, list_sort(list(DISTINCT {_VALUE_STRUCT})) AS state
    FROM roster_snapshots WHERE {_KEY_NOT_NULL} GROUP BY ALL
),
timelines AS (
    SELECT *, lag(state) OVER by_night AS one_back, lag(state, 2) OVER by_night AS two_back
    FROM (FROM nights, (SELECT DISTINCT {ROSTER_KEY_COLUMNS} FROM states))
    LEFT JOIN states USING (snapshot_date, {ROSTER_KEY_COLUMNS})
    WINDOW by_night AS (PARTITION BY {ROSTER_KEY_COLUMNS} ORDER BY night)
)"""

ROSTER_CHANGE_LOG = f"""
WITH {_TIMELINE_CTES}
SELECT snapshot_date, {ROSTER_KEY_COLUMNS}, previous_date,
       CASE WHEN one_back IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete'
            ELSE 'update' END AS op
FROM timelines WHERE night > 1 AND state IS DISTINCT FROM one_back
"""

FLAPPING_NAMES = f"""
WITH {_TIMELINE_CTES}
SELECT {ROSTER_KEY_COLUMNS},
       (count(*) FILTER (night > 1 AND state IS DISTINCT FROM one_back))::INT AS changes,
       (count(*) FILTER (night > 2 AND state IS DISTINCT FROM one_back
                         AND state IS NOT DISTINCT FROM two_back))::INT AS reversals,
       count(state)::INT AS nights_present
FROM timelines GROUP BY {ROSTER_KEY_COLUMNS} HAVING reversals >= 2
"""

ROSTER_HISTORY = f"""
WITH {_SNAPSHOT_DATES_CTE},
sightings AS (
    SELECT *, night - row_number() OVER (PARTITION BY {ROSTER_COLUMNS} ORDER BY night) AS stay
    FROM (SELECT DISTINCT * FROM roster_snapshots) JOIN nights USING (snapshot_date)
),
stays AS (
    SELECT {ROSTER_COLUMNS}, min(snapshot_date) AS valid_from, max(night) + 1 AS night, count(*) AS held
    FROM sightings GROUP BY {ROSTER_COLUMNS}, stay
)
SELECT {ROSTER_COLUMNS}, valid_from, snapshot_date AS valid_to, held::INT AS nights
FROM stays LEFT JOIN nights USING (night)
"""
