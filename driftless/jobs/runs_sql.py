"""Reference SQL for the expected results of the run log reports."""

from driftless.jobs.tables_sql import DESTINATION_COLUMNS

_RUNS_CTE = """
runs AS (
    SELECT DISTINCT *, rc IS NOT DISTINCT FROM 0 AS ok,
           coalesce(inserts, 0)::BIGINT + coalesce(updates, 0) + coalesce(deletes, 0) AS written
    FROM sync_runs
)"""

DAILY_HEALTH = f"""
WITH {_RUNS_CTE}
SELECT to_db, started_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (rc = -1) AS no_key, count(*) FILTER (rc = -2) AS not_compared_or_capped,
       count(*) FILTER (rc = -3) AS rolled_back, count(*) FILTER (rc = -4) AS empty_source,
       count(*) FILTER (rc IS NULL OR rc NOT BETWEEN -4 AND 0) AS unreported,
       coalesce(sum(written) FILTER (ok), 0)::BIGINT AS rows_written,
       sum(written) FILTER (ok AND source_rows > 0)
           / sum(source_rows) FILTER (ok AND source_rows > 0) AS write_share
FROM runs GROUP BY 1, 2
"""

OUTAGES = f"""
WITH {_RUNS_CTE},
placed AS (
    SELECT *, row_number() OVER in_turn AS turn, lead(started_at) OVER in_turn AS next_start,
           row_number() OVER (PARTITION BY {DESTINATION_COLUMNS}, ok ORDER BY started_at, run_id) AS nth
    FROM runs WINDOW in_turn AS (PARTITION BY {DESTINATION_COLUMNS} ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY turn) AS first_run_id, {DESTINATION_COLUMNS},
       first(rc ORDER BY turn) AS first_rc, min(started_at) AS began_at, count(*) AS failed_runs,
       last(next_start ORDER BY turn) AS recovered_at
FROM placed WHERE NOT ok GROUP BY {DESTINATION_COLUMNS}, turn - nth
"""

OVERLAP_COUNTS = f"""
WITH {_RUNS_CTE}, timed AS (FROM runs WHERE finished_at > started_at)
SELECT a.run_id, a.to_db, count(*) - 1 AS overlapping, a.rc IS NOT DISTINCT FROM -3 AS rolled_back
FROM timed a JOIN timed b
    ON a.to_db = b.to_db AND b.started_at < a.finished_at AND b.finished_at > a.started_at
GROUP BY ALL
"""

# Uses exact percentiles. The job's approximate percentiles match these for up to several hundred
# runs per destination.
DELETE_CAPS = f"""
WITH {_RUNS_CTE},
usable AS (FROM runs WHERE sync_mode = 'keyed' AND ok AND deletes IS NOT NULL),
caps AS (
    SELECT {DESTINATION_COLUMNS}, count(*) AS runs, max(deletes)::BIGINT AS max_deletes,
           list(deletes ORDER BY deletes)[(count(*) * 95 + 99) // 100]::BIGINT AS p95_deletes,
           2 * p95_deletes AS suggested_cap
    FROM usable GROUP BY {DESTINATION_COLUMNS} HAVING count(*) >= 20
)
SELECT caps.*, count(*) FILTER (deletes > suggested_cap) AS would_refuse
FROM caps JOIN usable USING ({DESTINATION_COLUMNS}) GROUP BY ALL
"""
