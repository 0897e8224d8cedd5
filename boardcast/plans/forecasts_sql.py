"""DuckDB SQL equivalents of the queries with exact results in :mod:`boardcast.plans.forecasts`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE

# DuckDB may evaluate a range predicate from Parquet statistics, which ignore NaN.
HAS_VALID_RISK = "logged_risk BETWEEN 0 AND 1 AND NOT isnan(logged_risk)"

# Shared WITH clause that joins forecasts with a valid risk to their task outcomes.
EVALUATED_FORECASTS_CTE = f"""{LIFECYCLE_CTE}, evaluated AS (
    SELECT *, (logged_risk > 0.5)::INTEGER AS predicted
    FROM task_forecasts JOIN labelled USING (task_id) WHERE {HAS_VALID_RISK}
)"""

SUGGESTED_DUE_DATE = """CASE WHEN abs(logged_effort) < 4e6 THEN
    CASE WHEN scored_at::DATE + round_even(logged_effort, 0)::INTEGER
              BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
         THEN scored_at::DATE + round_even(logged_effort, 0)::INTEGER END END"""

EXTENDED_SUGGESTION = """CASE WHEN risk > 0.8 THEN 'reasignar'
    WHEN risk > 0.6 THEN 'subir_prioridad' ELSE 'mantener' END"""

FORECAST_CONFUSION_F1 = f"""{EVALUATED_FORECASTS_CTE}
SELECT model_version, count(*) FILTER (is_late = 0 AND predicted = 0) AS tn,
    count(*) FILTER (is_late = 0 AND predicted = 1) AS fp,
    count(*) FILTER (is_late = 1 AND predicted = 0) AS fn,
    count(*) FILTER (is_late = 1 AND predicted = 1) AS tp,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM evaluated GROUP BY model_version
"""

FORECAST_CLASSIFICATION_REPORT = f"""{EVALUATED_FORECASTS_CTE}, classes AS (
    SELECT model_version, if(class = 1, 'late', 'on_time') AS line,
        coalesce(avg(hit) FILTER (predicted = class), 0) AS class_precision,
        coalesce(avg(hit) FILTER (is_late = class), 0) AS class_recall,
        if(class_recall = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1,
        count(*) FILTER (is_late = class) AS support, avg(hit) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class, (predicted = is_late)::INTEGER AS hit FROM evaluated)
    GROUP BY model_version, class
)
FROM classes
UNION ALL
SELECT model_version, 'macro', avg(class_precision), avg(class_recall), avg(class_f1),
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted', weighted_avg(class_precision, support),
    weighted_avg(class_recall, support), weighted_avg(class_f1, support), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY model_version
"""

FORECAST_RELIABILITY_CURVE = f"""{EVALUATED_FORECASTS_CTE}
SELECT model_version,
    len([edge FOR edge IN [0.2, 0.4, 0.6, 0.8] IF edge < logged_risk])::INTEGER AS risk_bin,
    count(*) AS row_count, avg(logged_risk) AS mean_risk, avg(is_late) AS observed_rate
FROM evaluated GROUP BY ALL
"""

FORECAST_RANKING_QUALITY = f"""{EVALUATED_FORECASTS_CTE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY logged_risk)
        + (count(*) OVER (PARTITION BY model_version, logged_risk) - 1) / 2 AS mid_rank
    FROM evaluated
)
SELECT model_version, count(*) AS row_count,
    (sum(mid_rank * is_late) - sum(is_late) * (sum(is_late) + 1) / 2)
        / nullif(sum(is_late) * sum(1 - is_late), 0) AS roc_auc,
    avg((logged_risk - is_late) ** 2) AS brier_score
FROM ranked GROUP BY model_version
"""

FORECAST_RISK_DISTRIBUTION = f"""
SELECT model_version, count(*) AS row_count, avg(logged_risk) AS mean_risk,
    median(logged_risk) AS median_risk, stddev_pop(logged_risk) AS std_risk
FROM task_forecasts WHERE {HAS_VALID_RISK} GROUP BY model_version
"""

FORECAST_EFFORT_ERROR = f"""{LIFECYCLE_CTE}
SELECT model_version, count(*) AS row_count, avg(abs(logged_effort - actual_days)) AS mae_days
FROM task_forecasts JOIN labelled USING (task_id) WHERE isfinite(logged_effort)
GROUP BY model_version
"""

FORECAST_ADVICE = f"""
SELECT forecast_id,
    CASE WHEN {HAS_VALID_RISK} THEN logged_risk
         WHEN isfinite(logged_margin) THEN 1 / (1 + exp(-logged_margin)) END AS risk,
    CASE WHEN risk > 0.7 THEN 'subir_prioridad' WHEN risk > 0.5 THEN 'revisar' ELSE 'ok' END
        AS basic_suggestion,
    {EXTENDED_SUGGESTION} AS extended_suggestion, coalesce(risk < 0.3, false) AS low_risk,
    {SUGGESTED_DUE_DATE} AS suggested_due_date
FROM task_forecasts
"""

MISSED_DELAY_AUDIT = f"""{EVALUATED_FORECASTS_CTE}, last_forecasts AS (
    FROM evaluated WHERE scored_at < finished_at
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY scored_at DESC, forecast_id DESC) = 1
)
SELECT task_id, forecast_id, model_version, logged_risk, assigned_to, user_name, days_late
FROM last_forecasts LEFT JOIN users ON user_id = assigned_to
WHERE is_late = 1 AND logged_risk < 0.3
"""
