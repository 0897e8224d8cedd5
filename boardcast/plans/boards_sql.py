"""DuckDB SQL equivalents of the queries in :mod:`boardcast.plans.boards`, plus shared CTEs."""

# Shared WITH clause defining the CTEs that most other queries build on.
LIFECYCLE_CTE = """
WITH finals AS (
    SELECT * FROM board_columns
    QUALIFY column_order = max(column_order) OVER (PARTITION BY project_id)
), timed AS (
    SELECT t.*,
        (SELECT min(changed_at) FROM transitions m WHERE m.task_id = t.task_id) AS started_at,
        (SELECT min(changed_at) FROM transitions m JOIN finals f ON f.column_id = m.to_column_id
         WHERE m.task_id = t.task_id) AS finished_at,
        (SELECT min(changed_at) FROM transitions m JOIN finals f ON f.column_id = m.to_column_id
         WHERE m.task_id = t.task_id AND f.project_id = t.project_id) AS own_finished_at
    FROM tasks t
), lifecycle AS (
    SELECT *,
        coalesce(assigned_to, -1) AS assignee_id,
        coalesce(title, '') || ' ' || coalesce(description, '') AS joined_text,
        ((epoch_us(finished_at) - epoch_us(started_at)) // 86400000000)::DOUBLE AS actual_days,
        (finished_at::DATE - due_date)::INTEGER AS days_late,
        (finished_at::DATE > due_date)::INTEGER AS is_late
    FROM timed
), dated AS (
    SELECT * REPLACE (coalesce(priority, 'Media') AS priority, coalesce(points, 1) AS points)
    FROM lifecycle WHERE due_date IS NOT NULL
), labelled AS (
    SELECT * FROM dated WHERE finished_at IS NOT NULL
), delivered AS (
    SELECT * FROM lifecycle WHERE finished_at IS NOT NULL AND assigned_to IS NOT NULL
)"""

SOURCE_SNAPSHOT = """
WITH cells AS (
    SELECT 'tasks' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM tasks)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'transitions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM transitions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'board_columns', * FROM (SELECT COLUMNS(*)::VARCHAR FROM board_columns)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
"""

SOURCE_INTEGRITY_REPORT = """
WITH moves AS (
    SELECT t.task_id IS NULL AS move_unknown_task,
        c.column_id IS NULL AS move_unknown_column,
        t.project_id <> c.project_id AS move_other_board,
        m.changed_at < t.created_at AS move_before_creation,
        row_number() OVER (PARTITION BY m.task_id, m.to_column_id, m.changed_at) > 1
            AS move_repeated
    FROM transitions m
    LEFT JOIN tasks t ON t.task_id = m.task_id
    LEFT JOIN board_columns c ON c.column_id = m.to_column_id
), cards AS (
    SELECT assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT user_id FROM users)
            AS task_unknown_assignee,
        project_id NOT IN (SELECT project_id FROM board_columns) AS task_without_board,
        task_id NOT IN (SELECT task_id FROM transitions) AS task_without_moves
    FROM tasks
), boards AS (
    SELECT count(*) > 1 AS board_tied_final
    FROM (SELECT * FROM board_columns
          QUALIFY column_order = max(column_order) OVER (PARTITION BY project_id))
    GROUP BY project_id
), counted AS (
    FROM (UNPIVOT (SELECT count(*) AS checked_count, count(nullif(COLUMNS(*), false)) FROM moves)
          ON COLUMNS(* EXCLUDE checked_count))
    UNION ALL
    FROM (UNPIVOT (SELECT count(*) AS checked_count, count(nullif(COLUMNS(*), false)) FROM cards)
          ON COLUMNS(* EXCLUDE checked_count))
    UNION ALL
    FROM (UNPIVOT (SELECT count(*) AS checked_count, count(nullif(COLUMNS(*), false)) FROM boards)
          ON COLUMNS(* EXCLUDE checked_count))
)
SELECT name AS check_name, checked_count, value AS found_count FROM counted
"""

BOARD_FINAL_COLUMNS = """
SELECT column_id, project_id, column_order,
    count(*) OVER (PARTITION BY project_id, column_order) AS final_count,
    count(*) OVER (PARTITION BY project_id) AS column_count
FROM board_columns
QUALIFY column_order = max(column_order) OVER (PARTITION BY project_id)
"""

TASK_MILESTONES = f"""{LIFECYCLE_CTE}
SELECT task_id, started_at, finished_at, own_finished_at FROM lifecycle
"""
