"""DuckDB reference queries for :mod:`boardcast.plans.assignees`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE

ASSIGNEE_PROFILE = f"""{LIFECYCLE_CTE}, figures AS (
    SELECT assignee_id, count(*) AS completed_count, avg(actual_days) AS avg_actual_days,
        avg(points) AS avg_points, avg(is_late) AS late_rate, sum(is_late)::BIGINT AS late_count,
        avg(days_late) AS avg_days_late
    FROM labelled GROUP BY assignee_id
)
FROM figures
UNION ALL
SELECT DISTINCT assignee_id, 0, 0, 0, 0, 0, 0 FROM dated ANTI JOIN figures USING (assignee_id)
"""

ASSIGNEE_SERVING_HISTORY = f"""{LIFECYCLE_CTE}
SELECT assignee_id, count(*) AS completed_count, avg(coalesce(is_late, 0)) AS late_rate,
    avg(actual_days) AS avg_actual_days
FROM delivered GROUP BY assignee_id
"""

TRAINING_SERVING_HISTORY_GAP = f"""{LIFECYCLE_CTE}, train AS (
    SELECT assignee_id, count(*) AS n, avg(is_late) AS rate, avg(actual_days) AS mean_days
    FROM labelled GROUP BY assignee_id
), serve AS (
    SELECT assignee_id, count(*) AS n, avg(coalesce(is_late, 0)) AS rate,
        avg(actual_days) AS mean_days
    FROM delivered WHERE assignee_id <> -1 GROUP BY assignee_id
)
SELECT assignee_id, coalesce(train.n, 0) AS train_count, coalesce(train.rate, 0) AS train_late_rate,
    coalesce(train.mean_days, 0) AS train_avg_days, coalesce(serve.n, 0) AS serve_count,
    coalesce(serve.rate, 0) AS serve_late_rate, coalesce(serve.mean_days, 0) AS serve_avg_days,
    train.n IS DISTINCT FROM serve.n AS differs
FROM (SELECT DISTINCT assignee_id FROM lifecycle WHERE finished_at IS NOT NULL)
LEFT JOIN train USING (assignee_id) LEFT JOIN serve USING (assignee_id)
"""

ASSIGNEE_TASK_HISTORY = f"""{LIFECYCLE_CTE}
SELECT task_id, assigned_to,
    row_number() OVER (PARTITION BY assigned_to ORDER BY task_id) AS task_number,
    title, points, priority, started_at, finished_at, due_date, is_late
FROM delivered
"""

ASSIGNEE_DELAY_RANKING = f"""{LIFECYCLE_CTE}, rates AS (
    SELECT assignee_id, count(*) AS completed_count, count(due_date) AS labelled_count,
        count(*) FILTER (is_late = 1) AS late_count,
        late_count / nullif(labelled_count, 0) AS late_rate
    FROM delivered GROUP BY assignee_id
)
SELECT *, row_number() OVER (ORDER BY late_rate DESC NULLS LAST, assignee_id) AS delay_rank
FROM rates
"""

HISTORY_TOTALS = f"""{LIFECYCLE_CTE}
SELECT count(*) AS completed_count, count(due_date) AS labelled_count,
    count(*) FILTER (is_late = 1) AS late_count, 100 * avg(is_late) AS late_pct_of_labelled,
    100 * avg(coalesce(is_late, 0)) AS late_pct_of_all
FROM delivered
"""
