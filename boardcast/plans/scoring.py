"""Batch scoring queries for requests, stored tasks, the backlog and imported rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardcast.jobs.backtest import backtest_retraining
from boardcast.jobs.diagnose import diagnose_bundle, plan_backlog, replay_predictions
from boardcast.jobs.score import score_basic_requests, score_extended_requests
from boardcast.jobs.train import publish_bundle
from boardcast.models.bundle import ModelBundle
from boardcast.models.scoring import diagnose_assignees, score_imports
from boardcast.operators.candidates import with_advice_and_rank
from boardcast.operators.lifecycle import LIFECYCLE_TABLES
from boardcast.operators.training_sets import prepare_extended_tasks
from boardcast.plans.trained import (
    get_trained_basic_model_path,
    get_trained_bundle_path,
)
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import new_scratch_path

FIRST_TRAINED_AT = datetime(2024, 4, 1)
RETRAINED_AT = datetime(2025, 10, 1)


def basic_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay risk and suggested action for every valid basic request."""
    source = FolderSource(spark, folder)
    responses_df = score_basic_requests(
        get_trained_basic_model_path(source),
        source.read("basic_requests"),
        new_scratch_path(spark, "answers"),
    )
    return responses_df.drop("received_at")


def extended_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict risk, effort and due date for each request's assignee and ranked candidates."""
    source = FolderSource(spark, folder)
    scored_df = score_extended_requests(
        get_trained_bundle_path(source),
        source.read("extended_requests"),
        source,
        new_scratch_path(spark, "responses"),
    )
    return with_advice_and_rank(scored_df, "request_id")


def prediction_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored task with the saved models and flag suspiciously low risks."""
    source = FolderSource(spark, folder)
    return replay_predictions(
        get_trained_bundle_path(source), source, new_scratch_path(spark, "diagnosis")
    )


def assignee_model_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the risk model has learned each assignee's delay pattern."""
    source = FolderSource(spark, folder)
    bundle = ModelBundle.load(spark, get_trained_bundle_path(source))
    training_df = prepare_extended_tasks(*source.read_all(LIFECYCLE_TABLES))
    return diagnose_assignees(training_df, source.read("users"), bundle)


def backlog_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend reassignments of high-risk open tasks to each project's most experienced users."""
    source = FolderSource(spark, folder)
    return plan_backlog(
        get_trained_bundle_path(source), source, new_scratch_path(spark, "backlog")
    )


def imported_task_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict delay risk and effort for each imported spreadsheet row before it joins a board."""
    source = FolderSource(spark, folder)
    bundle = ModelBundle.load(spark, get_trained_bundle_path(source))
    return score_imports(source.read("task_imports"), bundle)


def saved_bundle_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Report how a bundle trained on older data encodes and scores current tasks and imports."""
    source = FolderSource(spark, folder)
    bundle_path = new_scratch_path(spark, "bundle")
    publish_bundle(source, bundle_path, until=FIRST_TRAINED_AT)
    output_path = new_scratch_path(spark, "diagnosis")
    return diagnose_bundle(
        bundle_path, source, output_path, loose_rows=source.read("task_imports")
    )


def retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare an old and a retrained bundle on later tasks that neither was trained on."""
    source = FolderSource(spark, folder)
    output_path = new_scratch_path(spark, "backtest")
    return backtest_retraining(source, FIRST_TRAINED_AT, RETRAINED_AT, output_path)
