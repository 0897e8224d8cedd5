"""DuckDB SQL equivalents of the queries in :mod:`boardcast.plans.audits`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE

TASK_AUDIT = f"""{LIFECYCLE_CTE}
SELECT task_id, title, description, assigned_to, user_name, priority, points, due_date,
    started_at, finished_at, is_late, days_late
FROM lifecycle LEFT JOIN users ON user_id = assigned_to
"""

LABEL_DISAGREEMENTS = f"""{LIFECYCLE_CTE}
SELECT task_id,
    CASE WHEN finished_at IS NOT NULL AND own_finished_at IS DISTINCT FROM finished_at
            THEN 'other_board'
         WHEN finished_at IS NULL AND due_date < DATE '2026-01-01' THEN 'overdue_open'
    END AS reason,
    due_date, finished_at, own_finished_at, is_late AS export_label,
    coalesce(own_finished_at::DATE > due_date, false)::INTEGER AS basic_label
FROM dated WHERE reason IS NOT NULL
"""

REOPENED_TASK_AUDIT = f"""{LIFECYCLE_CTE}, last_finishes AS (
    SELECT task_id, max(changed_at) AS last_finished_at
    FROM transitions JOIN finals ON column_id = to_column_id GROUP BY task_id
), working AS (
    SELECT DISTINCT task_id, to_column_id, changed_at FROM transitions
    WHERE to_column_id IN (SELECT column_id FROM board_columns EXCEPT SELECT column_id FROM finals)
)
SELECT task_id, finished_at, min(changed_at) AS reopened_at, count(*) AS later_moves,
    last_finished_at, bool_or(changed_at > last_finished_at) AS still_open, is_late,
    (last_finished_at::DATE > due_date)::INTEGER AS is_late_by_last
FROM lifecycle JOIN last_finishes USING (task_id) JOIN working USING (task_id)
WHERE changed_at > finished_at GROUP BY ALL
"""
