"""Queries on assignee delivery history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from boardcast.operators import audits, history
from boardcast.operators.lifecycle import (
    read_lifecycle,
    with_defaults,
    filter_has_due_date,
)
from boardcast.sources.folder import FolderSource


def assignee_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six per-assignee metrics that the export joins to each task."""
    lifecycle = read_lifecycle(FolderSource(spark, folder))
    return history.build_assignee_profile(with_defaults(filter_has_due_date(lifecycle)))


def assignee_serving_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three per-assignee features that the extended service looks up."""
    return history.build_serving_history(read_lifecycle(FolderSource(spark, folder)))


def training_serving_history_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training-serving skew in each assignee's history."""
    return history.compute_training_serving_skew(
        read_lifecycle(FolderSource(spark, folder))
    )


def assignee_task_history(
    spark: SparkSession, folder: str, assignee_ids: Collection[int] | None = None
) -> DataFrame:
    """Return the finished tasks of the given assignees (default: all), numbered in id order."""
    return audits.get_assignee_task_history(
        read_lifecycle(FolderSource(spark, folder)), assignee_ids
    )


def assignee_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all assignees by late rate, highest first."""
    return audits.delay_ranking(read_lifecycle(FolderSource(spark, folder)))


def history_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall late rate for finished tasks with a due date and all finished tasks."""
    return audits.compute_history_totals(read_lifecycle(FolderSource(spark, folder)))
