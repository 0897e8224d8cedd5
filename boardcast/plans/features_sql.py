"""DuckDB SQL equivalents of the non-request queries in :mod:`boardcast.plans.features`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE
from boardcast.plans.dataset_sql import STRIPPED_TEXT
from boardcast.plans.text_sql import TASK_TEXT_TFIDF, TEXT_VOCABULARY
from boardcast.plans.training_data_sql import BASIC_TRAINING_SET, EXTENDED_TRAINING_SET

_ASSIGNEES_CTE = f"""{LIFECYCLE_CTE}, assignees AS (
    SELECT assignee_id, (row_number() OVER (ORDER BY assignee_id) - 1)::INTEGER AS user_index
    FROM labelled GROUP BY assignee_id
)"""

_FIXED_FEATURE_NAMES = """['puntos', 'dias_estimados', 'longitud_texto', 'user_tasks_count',
    'user_delay_rate', 'user_avg_days_real', 'prioridad_Alta', 'prioridad_Baja',
    'prioridad_Media']"""

BASIC_FEATURE_MATRIX = f"""
WITH training AS ({BASIC_TRAINING_SET}), flags AS (
    SELECT count(DISTINCT priority) AS width FROM training
), cells AS (
    SELECT task_id, dense_rank() OVER (ORDER BY priority) - 1 AS place, 1::DOUBLE AS cell
    FROM training
    UNION ALL
    SELECT task_id, (FROM flags) + unnest([0, 1, 2]), unnest([assignee_id, points, days_to_due])
    FROM training
    UNION ALL
    SELECT task_id, (FROM flags) + 3 + term_index, weight
    FROM ({TASK_TEXT_TFIDF}) JOIN ({TEXT_VOCABULARY}) USING (term)
)
SELECT task_id, place::INTEGER AS feature_index, cell AS feature_value FROM cells WHERE cell <> 0
"""

EXTENDED_FEATURE_MATRIX = f"""
WITH training AS (
    SELECT *, 8 + dense_rank() OVER (ORDER BY assignee_id) AS own_flag
    FROM ({EXTENDED_TRAINING_SET})
), cells AS (
    SELECT task_id, unnest(range(9) || [own_flag])::INTEGER AS feature_index,
        unnest([points, estimated_days, text_length, completed_count, late_rate, avg_actual_days,
                (priority = 'Alta')::INTEGER, (priority = 'Baja')::INTEGER,
                (priority = 'Media')::INTEGER, 1]) AS feature_value
    FROM training
)
SELECT * FROM cells WHERE feature_value <> 0
"""

AUDIT_FEATURE_EXPLANATION = f"""{_ASSIGNEES_CTE}, cells AS (
    SELECT task_id, unnest({_FIXED_FEATURE_NAMES}) AS feature_name,
        unnest([coalesce(points, 0), coalesce(points, 0), length({STRIPPED_TEXT}), 0, 0, 0]
            || CASE priority WHEN 'Alta' THEN [1, 0, 0] WHEN 'Baja' THEN [0, 1, 0]
                             ELSE [0, 0, 1] END)::DOUBLE AS feature_value
    FROM lifecycle
    UNION ALL
    SELECT task_id, 'user_' || user_index, 1 FROM lifecycle JOIN assignees USING (assignee_id)
)
SELECT *, feature_value <> 0 AS is_active FROM cells
"""

FEATURE_CATALOG = f"""{_ASSIGNEES_CTE}
SELECT unnest(range(9))::INTEGER AS feature_index, unnest({_FIXED_FEATURE_NAMES}) AS feature_name,
    NULL::BIGINT AS assignee_id
UNION ALL
SELECT 9 + user_index, 'user_' || user_index, assignee_id FROM assignees
"""

IMPORTED_TASK_FEATURES = rf"""{_ASSIGNEES_CTE}, imported AS (
    SELECT import_id, coalesce(assigned_to, assignee_id, -1) AS assignee_id, priority,
        coalesce(title, '') || ' ' || coalesce(description, '') AS joined_text,
        CASE WHEN regexp_full_match(points_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(points_text AS DOUBLE) END AS typed
    FROM task_imports
)
SELECT import_id, assignee_id, if(isfinite(typed), typed, 0) AS points, points AS estimated_days,
    length({STRIPPED_TEXT})::INTEGER AS text_length, if(priority = 'Alta', 1, 0) AS is_alta,
    if(priority = 'Baja', 1, 0) AS is_baja, if(priority = 'Media', 1, 0) AS is_media, user_index
FROM imported LEFT JOIN assignees USING (assignee_id)
"""

IMPORTED_TASK_DURATIONS = r"""
WITH cells AS (
    SELECT import_id, [nullif(trim(cell, ' '), '')
                       FOR cell IN [created_text, start_text, finish_text, due_text]] AS texts
    FROM task_imports
), parsed AS (
    SELECT import_id, texts,
        [if(regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND cell >= '0001', try_cast(cell AS TIMESTAMP), NULL) FOR cell IN texts] AS times,
        list_count(texts) = list_count(times) AS is_valid
    FROM cells
), timed AS (
    SELECT import_id, is_valid, kept[1] AS created_at, coalesce(kept[2], kept[1]) AS started_at,
        kept[3] AS finished_at, kept[4] AS due_at
    FROM (SELECT *, if(is_valid, times, NULL) AS kept FROM parsed)
)
SELECT *, (epoch(finished_at) - epoch(started_at)) / 86400 AS actual_days,
    (epoch(started_at) - epoch(created_at)) / 86400 AS days_to_start,
    (epoch(due_at) - epoch(created_at)) / 86400 AS days_available,
    (finished_at::DATE - due_at::DATE)::INTEGER AS days_late, (days_late > 0)::INTEGER AS is_late
FROM timed
"""
