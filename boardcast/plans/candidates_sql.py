"""DuckDB SQL equivalents of the queries in :mod:`boardcast.plans.candidates`."""

from boardcast.plans.boards_sql import LIFECYCLE_CTE
from boardcast.plans.forecasts_sql import EXTENDED_SUGGESTION, SUGGESTED_DUE_DATE

_RANKED_CTE = f"""
WITH usable AS (
    SELECT DISTINCT call_id, slot, assignee_id, logged_risk AS risk, logged_effort AS effort_days,
        {SUGGESTED_DUE_DATE} AS suggested_due_date
    FROM candidate_forecasts WHERE isfinite(logged_risk) AND isfinite(logged_effort)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY risk, effort_days, slot)::INTEGER
            AS candidate_rank,
        count(*) OVER (PARTITION BY call_id) AS candidate_count
    FROM usable WHERE slot > 0
), recommended AS (
    SELECT own.call_id, own.assignee_id, own.risk, coalesce(candidate_count, 0) AS candidate_count,
        best.assignee_id AS best_assignee_id, best.risk AS best_risk,
        if(best.risk + 0.15::DOUBLE < own.risk, best.assignee_id, NULL) AS recommend_reassign_to
    FROM usable own LEFT JOIN ranked best ON best.call_id = own.call_id AND candidate_rank = 1
    WHERE own.slot = 0
)"""

CANDIDATE_RANKING = f"""{_RANKED_CTE}
SELECT call_id, slot, assignee_id, risk, effort_days, candidate_rank, suggested_due_date FROM ranked
"""

REASSIGNMENT_RECOMMENDATION = f"{_RANKED_CTE} SELECT * FROM recommended"

_ENTRY_FIELDS = """asignado_id := assignee_id, risk := risk, effort_days := effort_days,
    suggested_due_date := suggested_due_date::VARCHAR"""

RESPONSE_DOCUMENTS = f"""{_RANKED_CTE}, lists AS (
    SELECT call_id, list(struct_pack({_ENTRY_FIELDS}) ORDER BY candidate_rank) AS candidates
    FROM ranked GROUP BY call_id
)
SELECT call_id, struct_pack({_ENTRY_FIELDS}, suggestion := {EXTENDED_SUGGESTION}) AS for_user,
    candidates, recommend_reassign_to
FROM usable LEFT JOIN lists USING (call_id)
JOIN (SELECT call_id, recommend_reassign_to FROM recommended) USING (call_id)
WHERE slot = 0
"""

HISTORY_AT_SCORING_TIME = f"""{LIFECYCLE_CTE}, timeline AS (
    SELECT DISTINCT assignee_id, finished_at, count(*) OVER so_far AS n,
        avg(coalesce(is_late, 0)) OVER so_far AS rate, avg(actual_days) OVER so_far AS mean_days
    FROM delivered WHERE assignee_id <> -1
    WINDOW so_far AS (PARTITION BY assignee_id ORDER BY finished_at)
)
SELECT DISTINCT call_id, slot, c.assignee_id, scored_at, coalesce(n, 0) AS completed_count,
    coalesce(rate, 0) AS late_rate, coalesce(mean_days, 0) AS avg_actual_days
FROM candidate_forecasts c
ASOF LEFT JOIN timeline t ON t.assignee_id = c.assignee_id AND c.scored_at > t.finished_at
"""

UNSEEN_ASSIGNEE_DEMAND = f"""{LIFECYCLE_CTE}
SELECT assignee_id, assignee_id IN (SELECT user_id FROM users) AS in_users,
    (SELECT count(*) FROM tasks WHERE assigned_to = assignee_id) AS task_count,
    count(DISTINCT call_id) FILTER (slot = 0) AS current_calls,
    count(DISTINCT call_id) FILTER (slot > 0) AS candidate_calls, max(scored_at) AS last_scored_at
FROM candidate_forecasts ANTI JOIN labelled USING (assignee_id)
WHERE assignee_id <> -1 GROUP BY assignee_id
"""
