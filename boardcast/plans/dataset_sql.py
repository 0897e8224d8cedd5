"""DuckDB SQL equivalents of the queries in :mod:`boardcast.plans.dataset`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\pZ]+"
STRIPPED_TEXT = f"regexp_replace(joined_text, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"

_DATASET_SELECT = f"""
SELECT task_id, title, description, assignee_id, priority, points, created_at,
    coalesce(started_at, created_at) AS started_at, finished_at, due_date,
    points::DOUBLE AS estimated_days, actual_days, is_late, days_late,
    (finished_at IS NOT NULL)::INTEGER AS is_completed,
    1 - is_late AS is_on_time,
    {STRIPPED_TEXT} AS full_text,
    length({STRIPPED_TEXT})::INTEGER AS text_length,
    (coalesce(description, '') <> '')::INTEGER AS has_description,
    count(finished_at) OVER person AS completed_count,
    coalesce(avg(actual_days) OVER person, 0) AS avg_actual_days,
    coalesce(avg(points) FILTER (finished_at IS NOT NULL) OVER person, 0) AS avg_points,
    coalesce(avg(is_late) OVER person, 0) AS late_rate,
    count(*) FILTER (is_late = 1) OVER person AS late_count,
    coalesce(avg(days_late) OVER person, 0) AS avg_days_late,
    actual_days - points AS estimate_error,
    (epoch_us(coalesce(started_at, created_at)) - epoch_us(created_at)) / 86400e6 AS days_to_start,
    (epoch_us(due_date::TIMESTAMP) - epoch_us(created_at)) / 86400e6 AS days_available
FROM chosen WINDOW person AS (PARTITION BY assignee_id)
"""

TASK_DATASET_EXPORT = f"{LIFECYCLE_CTE}, chosen AS (FROM dated) {_DATASET_SELECT}"

TASK_DATASET_FIRST_N = f"""{LIFECYCLE_CTE},
chosen AS (FROM dated ORDER BY task_id LIMIT 300) {_DATASET_SELECT}
"""

TASK_DATASET_CSV_READ_BACK = f"""
SELECT * REPLACE (
    nullif(title, '') AS title, nullif(description, '') AS description,
    nullif(priority, '') AS priority, nullif(full_text, '') AS full_text,
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', started_at) AS started_at,
    date_trunc('second', finished_at) AS finished_at)
FROM ({TASK_DATASET_EXPORT})
"""

TASK_DATASET_INCREMENTAL_REFRESH = f"""{LIFECYCLE_CTE},
chosen AS (FROM dated), dataset AS ({_DATASET_SELECT}), loaded AS (
    SELECT *, CASE WHEN logged_at < '2025-01-01' THEN 1
                   WHEN logged_at < '2025-10-01' THEN 2 ELSE 3 END AS load_number
    FROM transitions LEFT JOIN finals ON column_id = to_column_id
), settled AS (
    SELECT task_id, greatest(
        min(load_number) FILTER (changed_at = started_at),
        min(load_number) FILTER (changed_at = finished_at AND column_id IS NOT NULL)) AS load_number
    FROM loaded JOIN lifecycle USING (task_id) GROUP BY task_id
)
SELECT task_id, assignee_id, started_at, finished_at, actual_days, is_late, days_late,
    completed_count, late_rate, avg_actual_days, coalesce(load_number, 0) AS settled_load
FROM dataset LEFT JOIN settled USING (task_id)
"""
