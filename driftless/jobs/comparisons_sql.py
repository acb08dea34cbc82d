"""Reference SQL for the expected results of the dry-run jobs."""

from driftless.jobs.tables_sql import (
    BOOKING_COLUMNS,
    STAFF_OPS_CTES,
    STAFF_PAYLOAD_COLUMNS,
    SUCCESS_MESSAGE,
)

_TEXT_COLUMNS = [
    "first_name",
    "last_name",
    "department",
    "email",
    "profile",
    "badge_code",
    "review_state",
]
_MATCHED_ROWS_JOIN = "src JOIN dst USING (staff_id) JOIN ops USING (staff_id)"
_DIFF_COLUMN_COUNT = " + ".join(
    f"(src.{c} IS DISTINCT FROM dst.{c})::INT" for c in STAFF_PAYLOAD_COLUMNS
)

STAFF_REPLICA = "SELECT * FROM staff_replica"

SHARED_STAFF_COLUMNS = f"""
WITH {STAFF_OPS_CTES} SELECT 'from' AS side, * FROM src UNION ALL SELECT 'to', * FROM dst
"""


def _column_profile_sql(name: str, role: str) -> str:
    max_length = f"max(length({name}))" if name in _TEXT_COLUMNS else "max(NULL)"
    metrics = [
        (
            "NULL"
            if role == f"{other_side}_only"
            else f"(SELECT {agg_expr} FROM staff_{side})"
        )
        for agg_expr in (f"count(*) - count({name})", max_length)
        for side, other_side in (("source", "replica"), ("replica", "source"))
    ]
    types_match = "NULL" if role.endswith("_only") else "true"
    return f"""
SELECT '{name}' AS column_name, '{role}' AS column_role, {types_match} AS types_match,
       {metrics[0]}::BIGINT AS source_nulls, {metrics[1]}::BIGINT AS replica_nulls,
       {metrics[2]}::INT AS source_longest, {metrics[3]}::INT AS replica_longest"""


STAFF_COLUMN_ROLES = " UNION ALL ".join(
    [
        _column_profile_sql("staff_id", "key"),
        *[_column_profile_sql(name, "payload") for name in STAFF_PAYLOAD_COLUMNS],
        _column_profile_sql("row_version", "source_only"),
        _column_profile_sql("badge_code", "replica_only"),
        _column_profile_sql("review_state", "replica_only"),
    ]
)

STAFF_DIFFERENCE_FLAGS = f"""
WITH {STAFF_OPS_CTES} SELECT staff_id, op = 'update' AS differs FROM ops WHERE op IN ('update', 'keep')
"""

STAFF_CHANGES = f"WITH {STAFF_OPS_CTES} FROM ops WHERE op <> 'keep'"

STAFF_CHANGE_REPORT = f"""
WITH {STAFF_OPS_CTES}
SELECT 0 AS rc, {SUCCESS_MESSAGE} AS msg, inserts, updates, deletes
FROM staff_counts WHERE source_rows > 0
UNION ALL
SELECT -4, 'staff_replica was not synced. '
           || 'The source has no rows; refusing to empty the destination', 0, 0, 0
FROM staff_counts WHERE source_rows = 0
"""

STAFF_CHANGESET = f"""
WITH {STAFF_OPS_CTES}
FROM src JOIN ops USING (staff_id) WHERE op <> 'keep'
UNION ALL FROM dst JOIN ops USING (staff_id) WHERE op = 'delete'
"""

STAFF_UPDATES = f"FROM ({STAFF_CHANGESET}) WHERE op = 'update'"

STAFF_ONLY_IN_SOURCE = f"WITH {STAFF_OPS_CTES} FROM src EXCEPT FROM dst"

BOOKINGS_ONLY_IN_REPLICA = f"""
SELECT {BOOKING_COLUMNS} FROM timecard_replica EXCEPT SELECT {BOOKING_COLUMNS} FROM timecard_source
"""

ALL_GRANTS = "FROM access_source UNION FROM access_replica"


def _to_string_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to a string as Spark does; only NaN and infinity need adjusting."""
    string_expr = f"{expr}::VARCHAR"
    double_expr = f"replace(replace({string_expr}, 'inf', 'Infinity'), 'nan', 'NaN')"
    return f"if(typeof({expr}) = 'DOUBLE', {double_expr}, {string_expr})"


CHANGED_STAFF_CELLS = f"WITH {STAFF_OPS_CTES}" + " UNION ALL ".join(
    f"""
SELECT staff_id, '{c}' AS column_name,
       CASE WHEN dst.{c} IS NULL THEN 'filled' WHEN src.{c} IS NULL THEN 'cleared'
            ELSE 'changed' END AS kind,
       {_to_string_sql("dst." + c)} AS old_value, {_to_string_sql("src." + c)} AS new_value
FROM src JOIN dst USING (staff_id) WHERE src.{c} IS DISTINCT FROM dst.{c}"""
    for c in STAFF_PAYLOAD_COLUMNS
)

CHANGES_PER_STAFF_COLUMN = f"WITH {STAFF_OPS_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, count(*) AS differing, count(*) - count(dst.{c}) AS filled,
       count(*) - count(src.{c}) AS cleared,
       count(*) FILTER ({_DIFF_COLUMN_COUNT} = 1) AS sole_cause,
       count(*) / (SELECT nullif(source_rows - inserts, 0) FROM staff_counts) AS differing_share
FROM src JOIN dst USING (staff_id) WHERE src.{c} IS DISTINCT FROM dst.{c}"""
    for c in STAFF_PAYLOAD_COLUMNS
)

DRIFT_PER_DEPARTMENT = f"""
WITH {STAFF_OPS_CTES},
placed AS (
    SELECT op, if(op = 'delete', dst.department, src.department) AS department
    FROM ops LEFT JOIN src USING (staff_id) LEFT JOIN dst USING (staff_id)
)
SELECT grouping(department) = 1 AS is_total, department,
       count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'delete') AS deletes, count(*) FILTER (op = 'keep') AS unchanged,
       count(*) FILTER (op <> 'keep') / nullif(count(*), 0) AS drift_share
FROM placed GROUP BY ROLLUP (department)
"""

_COLLATED_EQUAL = " AND ".join(
    (
        f"lower(rtrim(src.{c}, ' ')) IS NOT DISTINCT FROM lower(rtrim(dst.{c}, ' '))"
        if c in _TEXT_COLUMNS
        else f"src.{c} IS NOT DISTINCT FROM dst.{c}"
    )
    for c in STAFF_PAYLOAD_COLUMNS
)

COLLATED_COMPARISON_RESULTS = f"""
WITH {STAFF_OPS_CTES}
SELECT staff_id, if({_COLLATED_EQUAL}, 'spelling_only', 'update') AS verdict
FROM {_MATCHED_ROWS_JOIN} WHERE op = 'update'
"""

TOLERANCE_COMPARISON_RESULTS = f"""
WITH {STAFF_OPS_CTES},
counted AS (
    SELECT staff_id, {_DIFF_COLUMN_COUNT} AS differing,
           if(src.salary <> dst.salary AND abs(src.salary - dst.salary) <= 0.01, 1, 0)
           + if(src.fte <> dst.fte AND abs(src.fte - dst.fte) <= 0.000001, 1, 0)
           + if(abs(epoch_us(src.modified_at) - epoch_us(dst.modified_at))
                BETWEEN 1 AND 1000000, 1, 0) AS noise
    FROM {_MATCHED_ROWS_JOIN} WHERE op = 'update'
)
SELECT staff_id, if(differing = noise, 'noise', 'update') AS verdict,
       differing - noise AS real_columns, noise AS noise_columns
FROM counted
"""
