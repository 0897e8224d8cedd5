"""Queries on the source board tables and the task milestones derived from transitions."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.jobs.snapshot import take_snapshot
from boardcast.operators.integrity import build_integrity_report
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    count_board_columns,
    get_final_columns,
    compute_milestones_by_both_rules,
)
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import new_scratch_path


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and snapshot the four board tables, and return a profile of each column."""
    return take_snapshot(
        FolderSource(spark, folder), new_scratch_path(spark, "snapshot")
    )


def source_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions, tasks and boards that fail referential integrity or quality checks."""
    return build_integrity_report(*FolderSource(spark, folder).read_all(BOARD_TABLES))


def board_final_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final ("done") columns of each project's board, with its column counts."""
    columns = FolderSource(spark, folder).read("board_columns")
    return lookup_join(
        get_final_columns(columns),
        count_board_columns(columns),
        "project_id",
        how="inner",
    )


def task_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's start time and its finish times on any board and on its own board."""
    tables = FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    return compute_milestones_by_both_rules(*tables).drop("due_date")
