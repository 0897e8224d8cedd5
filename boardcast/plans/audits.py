"""Audit queries for individual tasks and their labels."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardcast.operators import audits
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    compute_milestones_by_both_rules,
    read_lifecycle,
)
from boardcast.sources.folder import FolderSource

AUDIT_DATE = date(2026, 1, 1)


def task_audit(
    spark: SparkSession, folder: str, task_ids: Collection[int] | None = None
) -> DataFrame:
    """Return the given tasks (default: all) with their assignee name, milestones and lateness."""
    source = FolderSource(spark, folder)
    return audits.build_task_audit(
        read_lifecycle(source), source.read("users"), task_ids
    )


def label_disagreements(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Tasks finished on another board, or overdue on ``as_of`` yet labelled on time."""
    tables = FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    return audits.find_label_disagreements(
        compute_milestones_by_both_rules(*tables), as_of
    )


def reopened_task_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return reopened tasks and whether using their latest finish would change their label."""
    return audits.find_reopened_tasks(
        *FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    )
