"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.operators.candidates import flatten_responses
from boardcast.operators.history import HISTORY_COLUMNS
from boardcast.plans.trained import (
    get_trained_basic_model_path,
    get_trained_bundle_path,
)
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import new_scratch_path
from boardcast.streaming.forecasts import monitor_forecasts
from boardcast.streaming.intake import take_in_requests
from boardcast.streaming.moves import track_assignee_history, track_milestones
from boardcast.streaming.scoring import serve_basic, serve_extended, serve_extended_live


def task_milestones_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each task's start and finish times from the transition stream."""
    return track_milestones(
        FolderSource(spark, folder), new_scratch_path(spark, "milestones")
    )


def assignee_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the assignee history used for serving from the transition stream."""
    return track_assignee_history(
        FolderSource(spark, folder), new_scratch_path(spark, "history")
    )


def forecast_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the forecast stream into daily mean risk, warnings and actions per model."""
    return monitor_forecasts(
        FolderSource(spark, folder), new_scratch_path(spark, "monitor")
    )


def request_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Route both request streams to their tables, and return the daily intake counts."""
    return take_in_requests(
        FolderSource(spark, folder), new_scratch_path(spark, "intake")
    )


def basic_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the basic request stream and return the responses."""
    source = FolderSource(spark, folder)
    return serve_basic(
        source, get_trained_basic_model_path(source), new_scratch_path(spark, "answers")
    )


def extended_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the extended request stream and return one flattened row per response."""
    source = FolderSource(spark, folder)
    responses_df = serve_extended(
        source, get_trained_bundle_path(source), new_scratch_path(spark, "responses")
    )
    return flatten_responses(responses_df, "request_id")


def extended_scoring_live_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score the extended request stream while the transition stream updates assignee history.

    Each response includes the history features it was scored with.
    """
    source = FolderSource(spark, folder)
    responses_df = serve_extended_live(
        source, get_trained_bundle_path(source), new_scratch_path(spark, "live")
    )
    return flatten_responses(
        responses_df, "request_id", "received_at", *HISTORY_COLUMNS
    )
