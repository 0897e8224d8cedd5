"""Ranking of candidate assignees and reassignment recommendations.

A call to the extended service has one *slot* per person: slot 0 for the current assignee, then
the candidates in request order. Scored slots contain the call's key column plus ``slot``,
``assignee_id``, ``risk``, ``effort_days`` and ``suggested_due_date``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardcast.functions import advice
from boardcast.functions.dates import suggested_due_date
from boardcast.functions.numbers import is_finite
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import filter_finished, with_defaults
from boardcast.operators.ordering import with_row_number

# Candidates are ranked by lowest risk, with ties broken by lowest effort and then earliest slot.
RANKING_ORDER = ("risk", "effort_days", "slot")
SLOT_COLUMNS = ("slot", "assignee_id", "risk", "effort_days", "suggested_due_date")

# The response schema that the service's clients expect.
_ENTRY_FIELDS = (
    "asignado_id: bigint, risk: double, effort_days: double, suggested_due_date: string"
)
RESPONSE_SCHEMA = (
    f"for_user struct<{_ENTRY_FIELDS}, suggestion: string>, "
    f"candidates array<struct<{_ENTRY_FIELDS}>>, "
    "recommend_reassign_to bigint"
)


def expand_slots(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per slot.

    Candidates are not deduplicated against each other or against the current assignee.
    """
    assignee_ids = F.concat(F.array("assignee_id"), F.coalesce("candidates", F.array()))
    passthrough_columns = [
        column
        for column in requests.columns
        if column not in ("assignee_id", "candidates")
    ]
    return requests.select(
        *passthrough_columns, F.posexplode(assignee_ids).alias("slot", "assignee_id")
    )


def get_logged_slots(candidate_forecasts: DataFrame) -> DataFrame:
    """Return the deduplicated slots in the service log that have a finite risk and effort."""
    risk = F.col("logged_risk")
    effort = F.col("logged_effort")
    return (
        candidate_forecasts.filter(is_finite(risk) & is_finite(effort))
        .dropDuplicates(["call_id", "slot"])
        .select(
            "call_id",
            "slot",
            "assignee_id",
            risk.alias("risk"),
            effort.alias("effort_days"),
            suggested_due_date(F.col("scored_at"), effort).alias("suggested_due_date"),
        )
    )


def rank_candidates(scored: DataFrame, key: str) -> DataFrame:
    """Return the candidate slots with a 1-based ``candidate_rank`` within each call."""
    ranked = with_row_number(
        scored.filter(F.col("slot") > 0), "candidate_rank", RANKING_ORDER, [key]
    )
    return ranked.withColumn("candidate_rank", F.col("candidate_rank").cast("int"))


def recommend_reassignments(scored: DataFrame, key: str) -> DataFrame:
    """Return the risk, best candidate and recommended reassignment for each call with a slot 0."""
    is_candidate = F.col("slot") > 0
    calls = scored.groupBy(key).agg(
        F.max(F.when(~is_candidate, F.col("assignee_id"))).alias("assignee_id"),
        F.max(F.when(~is_candidate, F.col("risk"))).alias("risk"),
        F.count_if(is_candidate).alias("candidate_count"),
        F.min(F.when(is_candidate, F.struct(*RANKING_ORDER, "assignee_id"))).alias(
            "best"
        ),
    )
    risk, best = F.col("risk"), F.col("best")
    return calls.filter(risk.isNotNull()).select(
        key,
        "assignee_id",
        "risk",
        "candidate_count",
        best["assignee_id"].alias("best_assignee_id"),
        best["risk"].alias("best_risk"),
        advice.suggest_reassignment(risk, best["risk"], best["assignee_id"]).alias(
            "recommend_reassign_to"
        ),
    )


def with_advice_and_rank(scored: DataFrame, key: str) -> DataFrame:
    """Add the advice columns to slot 0 and a rank to each candidate slot.

    ``scored`` must contain all slots of each request. They originate from a single row, so they
    fit in one window partition.
    """
    is_current = F.col("slot") == 0
    ranking_window = Window.partitionBy(key).orderBy(~is_current, *RANKING_ORDER)
    best_risk, best_assignee_id = (
        F.lead(column).over(ranking_window) for column in ("risk", "assignee_id")
    )
    reassign_to = advice.suggest_reassignment(
        F.col("risk"), best_risk, best_assignee_id
    )
    return scored.select(
        key,
        *SLOT_COLUMNS,
        F.when(is_current, advice.suggest_extended_action(F.col("risk"))).alias(
            "suggestion"
        ),
        F.when(~is_current, F.row_number().over(ranking_window) - 1).alias(
            "candidate_rank"
        ),
        F.when(is_current, reassign_to).alias("recommend_reassign_to"),
    )


def build_responses(scored: DataFrame, key: str) -> DataFrame:
    """Build the nested response for each call that has a slot 0.

    Each response collects the candidates of a single request, so its size is bounded by the
    candidate list in that request's input row.
    """
    entry = F.struct(
        F.col("assignee_id").alias("asignado_id"),
        "risk",
        "effort_days",
        F.col("suggested_due_date").cast("string").alias("suggested_due_date"),
    )
    is_candidate = (F.col("slot") > 0).alias("is_candidate")
    sortable_entry = F.struct(is_candidate, *RANKING_ORDER, entry.alias("entry"))
    calls = scored.groupBy(key).agg(
        F.sort_array(F.collect_list(sortable_entry)).alias("slots")
    )

    entries = F.col("slots.entry")
    current = F.get(entries, 0)
    best = F.get(entries, 1)
    reassign_to = advice.suggest_reassignment(
        current["risk"], best["risk"], best["asignado_id"]
    )
    return calls.filter(~F.col("slots")[0]["is_candidate"]).select(
        key,
        current.withField(
            "suggestion", advice.suggest_extended_action(current["risk"])
        ).alias("for_user"),
        F.when(best.isNotNull(), F.slice(entries, 2, F.size(entries))).alias(
            "candidates"
        ),
        reassign_to.alias("recommend_reassign_to"),
    )


def response_json(key: str) -> Column:
    """Serialize a response to JSON.

    The two optional top-level fields are omitted when null, but nulls inside an entry are kept.
    """

    def serialize(*optional_fields: str) -> Column:
        return F.to_json(
            F.struct(key, "for_user", *optional_fields), {"ignoreNullFields": "false"}
        )

    return (
        F.when(F.col("candidates").isNull(), serialize())
        .when(F.col("recommend_reassign_to").isNull(), serialize("candidates"))
        .otherwise(serialize("candidates", "recommend_reassign_to"))
    )


def flatten_responses(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten responses to ``passthrough_columns``, the assignee's scores and the best candidate."""
    best = F.get("candidates", 0)
    return responses.select(
        *passthrough_columns,
        F.col("for_user.asignado_id").alias("assignee_id"),
        F.coalesce(F.array_size("candidates"), F.lit(0)).alias("candidate_count"),
        "for_user.risk",
        "for_user.effort_days",
        F.col("for_user.suggested_due_date").cast("date").alias("suggested_due_date"),
        "for_user.suggestion",
        best["asignado_id"].alias("best_assignee_id"),
        best["risk"].alias("best_risk"),
        "recommend_reassign_to",
    )


def get_most_experienced_users(
    lifecycle: DataFrame, users: DataFrame, top_n: int
) -> DataFrame:
    """Return each project's ``top_n`` users by number of finished tasks, in descending order."""
    finished_counts = (
        filter_finished(lifecycle)
        .groupBy("project_id", F.col("assigned_to").alias("user_id"))
        .agg(F.count("*").alias("finished_count"))
    )
    known_user_counts = lookup_join(finished_counts, users, "user_id", how="left_semi")
    # Spark also applies a row-number limit before the shuffle, so a huge project does not cause skew.
    experience_window = Window.partitionBy("project_id").orderBy(
        F.desc("finished_count"), "user_id"
    )
    ranked_user_ids = F.sort_array(F.collect_list(F.struct("place", "user_id")))[
        "user_id"
    ]
    return (
        known_user_counts.withColumn("place", F.row_number().over(experience_window))
        .filter(F.col("place") <= top_n)
        .groupBy("project_id")
        .agg(ranked_user_ids.alias("candidates"))
    )


def build_backlog_requests(
    lifecycle: DataFrame, users: DataFrame, top_n: int = 5
) -> DataFrame:
    """Build a request for each open task, with its project's most experienced users as candidates."""
    backlog = with_defaults(lifecycle.filter(F.col("finished_at").isNull()))
    project_candidates = get_most_experienced_users(lifecycle, users, top_n)
    return lookup_join(backlog, project_candidates, "project_id").select(
        "task_id",
        "assignee_id",
        "priority",
        "points",
        "estimated_days",
        F.coalesce("candidates", F.array()).alias("candidates"),
    )
