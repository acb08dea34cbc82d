"""Reference SQL for the expected outcomes of guarded, failing and concurrent syncs."""

from driftless.jobs.tables_sql import (
    ACCESS_CHANGES_CTES,
    BOOKING_CHANGES_CTES,
    STAFF_OPS_CTES,
    SUCCESS_MESSAGE,
)
from driftless.operators.guards import EMPTY_SOURCE_MESSAGE

NIGHTLY_BATCH_OUTCOMES = f"""
WITH {STAFF_OPS_CTES}, {ACCESS_CHANGES_CTES}, {BOOKING_CHANGES_CTES},
planned AS (
    SELECT 'staff_replica' AS table_name, source_rows > 0 AS ok, inserts, updates, deletes
    FROM staff_counts
    UNION ALL
    SELECT 'access_replica', EXISTS (FROM access_source),
           (SELECT count(*) FROM granted), 0, (SELECT count(*) FROM revoked)
    UNION ALL
    SELECT 'timecard_replica', EXISTS (FROM timecard_source),
           (SELECT count(*) FROM added), 0, (SELECT count(*) FROM removed)
)
SELECT table_name, if(ok, 0, -4) AS rc,
       if(ok, {SUCCESS_MESSAGE}, table_name || ' was not synced. {EMPTY_SOURCE_MESSAGE}') AS msg,
       inserts, updates, if(ok, deletes, 0) AS deletes
FROM planned
"""

CAPPED_SYNC_OUTCOMES = f"""
WITH {STAFF_OPS_CTES},
caps AS (
    SELECT *, unnest(['none', 'zero', 'below', 'exact']) AS cap_name,
           unnest([NULL, 0, greatest(deletes - 1, 0), deletes]) AS max_deletes
    FROM staff_counts
),
judged AS (
    SELECT *, CASE WHEN source_rows = 0 THEN -4 WHEN deletes > max_deletes THEN -2 ELSE 0 END AS rc
    FROM caps
)
SELECT cap_name, max_deletes, deletes AS pending_deletes, rc, if(rc = 0, inserts, 0) AS inserts,
       if(rc = 0, updates, 0) AS updates, if(rc = 0, deletes, 0) AS deletes,
       if(rc = 0, source_rows, replica_rows) AS rows_after
FROM judged
"""

ROLLBACK_OUTCOMES = f"""
WITH {STAFF_OPS_CTES},
too_long AS (FROM src JOIN ops USING (staff_id) WHERE op <> 'keep' AND length(department) > 100),
judged AS (
    SELECT *, CASE WHEN source_rows = 0 THEN -4
                   WHEN destination = 'narrow' AND EXISTS (FROM too_long) THEN -3 ELSE 0 END AS rc
    FROM (SELECT *, unnest(['wide', 'narrow']) AS destination FROM staff_counts)
)
SELECT destination, rc, if(rc = 0, source_rows, replica_rows) AS rows_after,
       if(rc = 0, 0, inserts + updates + deletes) AS keys_differing
FROM judged
"""

UNIT_OF_WORK_OUTCOMES = f"""
WITH {STAFF_OPS_CTES}, {ACCESS_CHANGES_CTES},
planned AS (
    SELECT 'staff_replica' AS table_name, source_rows > 0 AS ok, replica_rows, source_rows,
           inserts, deletes
    FROM staff_counts
    UNION ALL
    SELECT 'access_replica', EXISTS (FROM access_source), (SELECT count(*) FROM access_replica),
           (SELECT count(*) FROM grants), (SELECT count(*) FROM granted),
           (SELECT count(*) FROM revoked)
),
judged AS (
    SELECT *, CASE WHEN NOT ok THEN -4
                   WHEN scenario = 'inner_failure' AND table_name = 'staff_replica' THEN -3
                   ELSE 0 END AS rc,
           rc = 0 AND scenario <> 'abort' AS shown
    FROM (SELECT *, unnest(['commit', 'abort', 'inner_failure']) AS scenario FROM planned)
)
SELECT scenario, table_name, rc, if(shown, source_rows, replica_rows) AS rows_after,
       if(shown, inserts, 0) AS keys_added, if(shown, deletes, 0) AS keys_removed
FROM judged
"""

READER_VIEWS = f"""
WITH {STAFF_OPS_CTES}
SELECT moment, if(is_new, source_rows, replica_rows) AS row_count,
       if(is_new, 0, inserts + updates + deletes) AS keys_differing
FROM (SELECT *, unnest(['changes_stored', 'published']) AS moment,
             unnest([false, source_rows > 0]) AS is_new
      FROM staff_counts)
"""

EMPTY_SOURCE_GUARD_RESULTS = f"""
SELECT d.snapshot_date, count(s.snapshot_date) AS source_rows, if(source_rows = 0, -4, 0) AS rc,
       if(source_rows = 0, '{EMPTY_SOURCE_MESSAGE}', NULL) AS msg
FROM roster_deliveries d LEFT JOIN roster_snapshots s ON d.snapshot_date = s.snapshot_date
GROUP BY d.snapshot_date
"""

MAX_DELETES_GUARD_RESULT = f"""
WITH {STAFF_OPS_CTES},
judged AS (
    SELECT *, replica_rows // 50 AS cap,
           CASE WHEN source_rows = 0 THEN -4 WHEN deletes > cap THEN -2 ELSE 0 END AS rc
    FROM staff_counts
)
SELECT cap AS max_deletes, rc,
       CASE rc WHEN 0 THEN {SUCCESS_MESSAGE} WHEN -4 THEN '{EMPTY_SOURCE_MESSAGE}'
               ELSE deletes || ' rows would be deleted, but the cap is ' || cap END AS msg,
       if(rc = 0, inserts, 0) AS inserts, if(rc = 0, updates, 0) AS updates,
       if(rc = 0, deletes, 0) AS deletes
FROM judged
"""
