"""DuckDB reference queries for the results in :mod:`boardcast.plans.training_data`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE

_DAYS_TO_DUE = (
    "floor((epoch_us(due_date::TIMESTAMP) - epoch_us(own_finished_at)) / 86400e6)"
)

BASIC_TRAINING_SET = f"""{LIFECYCLE_CTE}
SELECT task_id, coalesce(user_id, -1) AS assignee_id, coalesce(priority, '') AS priority,
    coalesce(points, 0) AS points, coalesce({_DAYS_TO_DUE}, 0)::INTEGER AS days_to_due,
    joined_text AS full_text, coalesce(own_finished_at::DATE > due_date, false)::INTEGER AS is_late
FROM lifecycle LEFT JOIN users ON user_id = assigned_to WHERE due_date IS NOT NULL
"""

EXTENDED_TRAINING_SET = f"""{LIFECYCLE_CTE}
SELECT task_id, assignee_id, priority, points, points::DOUBLE AS estimated_days,
    length(joined_text)::INTEGER AS text_length, actual_days, is_late,
    count(*) OVER person AS completed_count, (sum(is_late) OVER person)::BIGINT AS late_count,
    avg(is_late) OVER person AS late_rate, avg(actual_days) OVER person AS avg_actual_days
FROM labelled WINDOW person AS (PARTITION BY assignee_id)
"""

TRAINING_READINESS = f"""
WITH sizes AS (
    SELECT 'basic' AS training_set, count(*) AS row_count,
        count(*) FILTER (is_late = 1) AS late_count
    FROM ({BASIC_TRAINING_SET})
    UNION ALL
    SELECT 'extended', count(*), count(*) FILTER (is_late = 1) FROM ({EXTENDED_TRAINING_SET})
)
SELECT *, row_count - late_count AS on_time_count,
    100 * late_count / nullif(row_count, 0) AS late_pct,
    late_count NOT IN (0, row_count) AS can_stratify,
    if(training_set = 'basic', can_stratify, row_count >= 10) AS ready
FROM sizes
"""

BALANCED_CLASS_WEIGHTS = f"""{LIFECYCLE_CTE}
SELECT task_id, is_late,
    count(*) OVER () / (count(DISTINCT is_late) OVER () * count(*) OVER (PARTITION BY is_late))
        AS weight
FROM labelled
"""

MEDIAN_IMPUTATION = f"""{LIFECYCLE_CTE}, numbers AS (
    SELECT task_id, assigned_to::DOUBLE AS a, points::DOUBLE AS p, {_DAYS_TO_DUE} AS d
    FROM lifecycle WHERE due_date IS NOT NULL
)
SELECT task_id, coalesce(a, (SELECT median(a) FROM numbers)) AS assignee_number,
    coalesce(p, (SELECT median(p) FROM numbers)) AS points,
    coalesce(d, (SELECT median(d) FROM numbers)) AS days_to_due,
    (a IS NULL)::INTEGER + (p IS NULL)::INTEGER + (d IS NULL)::INTEGER AS missing_count
FROM numbers
"""
