"""Queries on the candidate assignees scored in logged calls to the extended service."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.jobs.score import publish_logged_responses
from boardcast.operators import candidates, forecasts
from boardcast.operators.lifecycle import read_lifecycle
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import new_scratch_path


def _read_candidate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return FolderSource(spark, folder).read("candidate_forecasts")


def candidate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each call's candidates by ascending risk, with a suggested due date for each."""
    slots = candidates.get_logged_slots(_read_candidate_forecasts(spark, folder))
    return candidates.rank_candidates(slots, "call_id").select(
        "call_id",
        "slot",
        "assignee_id",
        "risk",
        "effort_days",
        "candidate_rank",
        "suggested_due_date",
    )


def reassignment_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call's top candidate, recommending reassignment if the risk is clearly lower."""
    return candidates.recommend_reassignments(
        candidates.get_logged_slots(_read_candidate_forecasts(spark, folder)), "call_id"
    )


def response_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write each call's nested response as a JSON document and return the written rows."""
    return publish_logged_responses(
        _read_candidate_forecasts(spark, folder), new_scratch_path(spark, "responses")
    )


def history_at_scoring_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each assignee's point-in-time history as of the scoring timestamp."""
    lifecycle = read_lifecycle(FolderSource(spark, folder))
    return forecasts.get_history_at_scoring_time(
        _read_candidate_forecasts(spark, folder), lifecycle
    )


def unseen_assignee_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count the calls for each assignee who is absent from the training data."""
    source = FolderSource(spark, folder)
    return forecasts.compute_unseen_assignee_demand(
        _read_candidate_forecasts(spark, folder),
        read_lifecycle(source),
        source.read("users"),
    )
