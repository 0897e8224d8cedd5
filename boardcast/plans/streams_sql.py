"""DuckDB reference queries for the final output tables of :mod:`boardcast.plans.streams`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE
from boardcast.plans.forecasts_sql import HAS_VALID_RISK

TASK_MILESTONES_STREAM = f"""{LIFECYCLE_CTE}
SELECT task_id, min(changed_at) AS started_at,
    min(changed_at) FILTER (column_id IS NOT NULL) AS finished_at,
    ((epoch_us(finished_at) - epoch_us(started_at)) // 86400000000)::DOUBLE AS actual_days
FROM transitions LEFT JOIN finals ON column_id = to_column_id GROUP BY task_id
"""

FORECAST_MONITOR_STREAM = f"""
SELECT model_version, scored_at::DATE AS scored_date, count(*) AS forecast_count,
    count(risk) AS risk_count, avg(risk) AS mean_risk,
    count(*) FILTER (risk < 0.3) AS low_risk_count,
    count(*) FILTER (risk > 0.6 AND risk <= 0.8) AS raise_priority_count,
    count(*) FILTER (risk > 0.8) AS reassign_count
FROM (SELECT *, if({HAS_VALID_RISK}, logged_risk, NULL) AS risk FROM task_forecasts)
GROUP BY ALL
"""
