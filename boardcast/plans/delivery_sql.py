"""DuckDB SQL equivalents of the queries in :mod:`boardcast.plans.delivery`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE

DELIVERY_REPORT = f"""{LIFECYCLE_CTE}
SELECT count(*) AS task_count, count(finished_at) AS completed_count,
    count(*) FILTER (finished_at IS NULL) AS open_count,
    100 * avg((finished_at IS NOT NULL)::INTEGER) AS completed_pct,
    100 * avg((finished_at IS NULL)::INTEGER) AS open_pct,
    count(*) FILTER (is_late = 0) AS on_time_count, count(*) FILTER (is_late = 1) AS late_count,
    100 * avg(1 - is_late) AS on_time_pct, 100 * avg(is_late) AS late_pct,
    avg(actual_days) AS avg_actual_days, avg(days_late) AS avg_days_late
FROM dated
"""

DELIVERY_BY_ASSIGNEE = f"""{LIFECYCLE_CTE}
SELECT assignee_id, count(*) AS completed_count, sum(is_late)::BIGINT AS late_count,
    round_even(avg(actual_days) * 100, 0) / 100 AS avg_actual_days,
    round_even(sum(is_late) / count(*) * 100 * 10, 0) / 10 AS late_pct
FROM labelled GROUP BY assignee_id ORDER BY assignee_id
"""

DELIVERY_BY_PRIORITY = f"""{LIFECYCLE_CTE}
SELECT priority, count(*) AS completed_count, sum(is_late)::BIGINT AS late_count,
    round_even(avg(actual_days) * 100, 0) / 100 AS avg_actual_days
FROM labelled GROUP BY priority ORDER BY priority
"""

DELIVERY_BY_PROJECT_MONTH = f"""{LIFECYCLE_CTE}
SELECT project_id, date_trunc('month', due_date)::DATE AS due_month, count(*) AS task_count,
    count(finished_at) AS completed_count, count(*) FILTER (is_late = 1) AS late_count,
    100 * avg(is_late) AS late_pct, avg(actual_days) AS avg_actual_days,
    avg(days_late) AS avg_days_late
FROM dated GROUP BY ALL
"""

ESTIMATE_ACCURACY_BY_POINTS = f"""{LIFECYCLE_CTE}
SELECT points, count(*) AS completed_count, avg(actual_days) AS avg_actual_days,
    avg(actual_days - points) AS avg_estimate_error,
    avg(abs(actual_days - points)) AS avg_abs_error,
    count(*) FILTER (actual_days > points) AS overrun_count, avg(is_late) AS late_rate
FROM labelled GROUP BY points
"""

COLUMN_DWELL_TIMES = f"""{LIFECYCLE_CTE}, moves AS (
    SELECT DISTINCT task_id, coalesce(to_column_id, -1) AS column_id, changed_at FROM transitions
), stays AS (
    SELECT *, (epoch_us(lead(changed_at) OVER turns) - epoch_us(changed_at)) / 86400e6 AS days
    FROM moves LEFT JOIN board_columns USING (column_id)
    WINDOW turns AS (PARTITION BY task_id ORDER BY changed_at, column_order NULLS FIRST, column_id)
), per_task AS (
    SELECT column_id, is_late, s.project_id, column_order, task_id,
        count(*) AS stay_count, sum(days) AS days
    FROM stays s JOIN labelled USING (task_id) WHERE changed_at < finished_at GROUP BY ALL
)
SELECT column_id, is_late, project_id, column_order, sum(stay_count)::BIGINT AS stay_count,
    count(*) AS task_count, sum(days) AS total_days, median(days) AS median_task_days
FROM per_task GROUP BY ALL
"""
