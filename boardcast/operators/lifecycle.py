"""Derive each task's start time, finish time and lateness from the card transition log.

A task starts at its first transition of any kind and finishes when it first reaches a final
column. Both are minimums, so duplicate, late and out-of-order events do not affect the result,
reopening does not undo a finish, and a task with millions of transitions is partially aggregated
before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardcast.functions import dates
from boardcast.operators.joins import lookup_join
from boardcast.sources.base import Source

LIFECYCLE_TABLES = ("tasks", "transitions", "board_columns")

# Default values for a task's missing assignee, priority and points.
UNASSIGNED = -1
DEFAULT_PRIORITY = "Media"
DEFAULT_POINTS = 1


def get_final_columns(board_columns: DataFrame) -> DataFrame:
    """Return each project's "done" columns: those with the highest order, including ties."""
    # Spark also applies the rank limit before the shuffle, so very large boards are pruned early.
    rank_desc = F.rank().over(
        Window.partitionBy("project_id").orderBy(F.desc("column_order"))
    )
    return (
        board_columns.withColumn("place", rank_desc)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def count_board_columns(board_columns: DataFrame) -> DataFrame:
    """Count the final columns and total columns of each project."""
    return (
        board_columns.groupBy("project_id", "column_order")
        .count()
        .groupBy("project_id")
        .agg(
            F.max_by("count", "column_order").alias("final_count"),
            F.sum("count").alias("column_count"),
        )
    )


def _with_finished_board(transitions: DataFrame, finals: DataFrame) -> DataFrame:
    """Add ``finished_board``: the project whose final column a transition enters, or null."""
    board_lookup = finals.select(
        F.col("column_id").alias("to_column_id"),
        F.col("project_id").alias("finished_board"),
    )
    return lookup_join(transitions, board_lookup, "to_column_id")


def logged_before(cutoff: datetime) -> Column:
    """Return a predicate matching transitions logged before ``cutoff``."""
    return F.col("logged_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def compute_milestones(transitions: DataFrame, board_columns: DataFrame) -> DataFrame:
    """Compute ``started_at`` and ``finished_at`` for every task in the log.

    A final column on any board counts as a finish.
    """
    return milestones_given(transitions, get_final_columns(board_columns))


def milestones_given(transitions: DataFrame, finals: DataFrame) -> DataFrame:
    """Compute the result of :func:`compute_milestones` from precomputed final columns."""
    finish_time = F.when(F.col("finished_board").isNotNull(), F.col("changed_at"))
    return (
        _with_finished_board(transitions, finals)
        .groupBy("task_id")
        .agg(
            F.min("changed_at").alias("started_at"),
            F.min(finish_time).alias("finished_at"),
        )
    )


def with_own_finish(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Add ``own_finished_at``: when the task first entered a final column of its own project."""
    finish_times = (
        _with_finished_board(transitions, get_final_columns(board_columns))
        .filter(F.col("finished_board").isNotNull())
        .groupBy("task_id", F.col("finished_board").alias("project_id"))
        .agg(F.min("changed_at").alias("own_finished_at"))
    )
    return tasks.join(finish_times, ["task_id", "project_id"], "left")


def compute_milestones_by_both_rules(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Return each task's due date, start, any-board finish and own-board finish in one log scan."""
    first_transitions = (
        _with_finished_board(transitions, get_final_columns(board_columns))
        .groupBy("task_id", "finished_board")
        .agg(F.min("changed_at").alias("changed_at"))
    )
    board = F.col("finished_board")
    changed_at = F.col("changed_at")
    return (
        tasks.join(first_transitions, "task_id", "left")
        .groupBy("task_id", "due_date")
        .agg(
            F.min(changed_at).alias("started_at"),
            F.min(F.when(board.isNotNull(), changed_at)).alias("finished_at"),
            F.min(F.when(board == F.col("project_id"), changed_at)).alias(
                "own_finished_at"
            ),
        )
    )


def with_outcome(tasks: DataFrame) -> DataFrame:
    """Derive ``actual_days``, ``days_late`` and ``is_late`` from the milestones and due date."""
    finished_at = F.col("finished_at")
    due_date = F.col("due_date")
    return tasks.withColumns(
        {
            "actual_days": dates.whole_days_between(F.col("started_at"), finished_at),
            "days_late": dates.days_late(finished_at, due_date),
            "is_late": dates.is_late(finished_at, due_date),
        }
    )


def build_task_lifecycle(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Add milestone and outcome columns to every task, leaving them null where unknown."""
    return with_outcome(
        tasks.join(compute_milestones(transitions, board_columns), "task_id", "left")
    )


def read_lifecycle(source: Source) -> DataFrame:
    """Read the source's tables and apply :func:`build_task_lifecycle`."""
    return build_task_lifecycle(*source.read_all(LIFECYCLE_TABLES))


def filter_has_due_date(tasks: DataFrame) -> DataFrame:
    """Return the tasks that have a due date."""
    return tasks.filter(F.col("due_date").isNotNull())


def filter_finished(lifecycle: DataFrame) -> DataFrame:
    """Return the tasks that have reached a final column."""
    return lifecycle.filter(F.col("finished_at").isNotNull())


def with_assignee_id(tasks: DataFrame) -> DataFrame:
    """Add ``assignee_id``, mapping all unassigned tasks to the ``UNASSIGNED`` sentinel."""
    return tasks.withColumn("assignee_id", F.coalesce("assigned_to", F.lit(UNASSIGNED)))


def with_defaults(tasks: DataFrame) -> DataFrame:
    """Fill null assignee, priority and points, and estimate one day of work per point."""
    points = F.coalesce("points", F.lit(DEFAULT_POINTS))
    return with_assignee_id(tasks).withColumns(
        {
            "priority": F.coalesce("priority", F.lit(DEFAULT_PRIORITY)),
            "points": points,
            "estimated_days": points.cast("double"),
        }
    )


def get_labelled_tasks(lifecycle: DataFrame) -> DataFrame:
    """Return finished tasks with a due date and defaults applied, for reports and models."""
    return with_defaults(filter_finished(filter_has_due_date(lifecycle)))
