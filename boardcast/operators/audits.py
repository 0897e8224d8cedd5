"""Audits of stored tasks and their assignees. Values are reported as stored, without defaults."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions import dates
from boardcast.functions.numbers import percentage
from boardcast.operators.joins import lookup_join, salted_join
from boardcast.operators.lifecycle import (
    get_final_columns,
    filter_finished,
    filter_has_due_date,
)
from boardcast.operators.ordering import with_row_number
from boardcast.sources.scratch import checkpoint_rows


def filter_by_ids(df: DataFrame, column: str, ids: Collection[int] | None) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``, or all rows if ``ids`` is None."""
    return df if ids is None else df.filter(F.col(column).isin(list(ids)))


def with_user(df: DataFrame, users: DataFrame, column: str) -> DataFrame:
    """Add ``user_name`` and ``in_users`` for the user whose id is in ``column``."""
    user_lookup = users.select(F.col("user_id").alias(column), "user_name", "user_id")
    joined = lookup_join(df, user_lookup, column)
    return joined.withColumn("in_users", F.col("user_id").isNotNull()).drop("user_id")


def build_task_audit(
    lifecycle: DataFrame, users: DataFrame, task_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each task's fields, assignee name, milestones and lateness."""
    selected_tasks = filter_by_ids(lifecycle, "task_id", task_ids)
    return with_user(selected_tasks, users, "assigned_to").select(
        "task_id",
        "title",
        "description",
        "assigned_to",
        "user_name",
        "priority",
        "points",
        "due_date",
        "started_at",
        "finished_at",
        "is_late",
        "days_late",
    )


def _filter_finished_assigned(lifecycle: DataFrame) -> DataFrame:
    return filter_finished(lifecycle).filter(F.col("assigned_to").isNotNull())


def get_assignee_task_history(
    lifecycle: DataFrame, assignee_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each assignee's finished tasks and outcomes, numbered by ascending task id."""
    detail_columns = (
        "title",
        "points",
        "priority",
        "started_at",
        "finished_at",
        "due_date",
        "is_late",
    )
    selected_tasks = filter_by_ids(
        _filter_finished_assigned(lifecycle), "assigned_to", assignee_ids
    )
    numbered = with_row_number(
        selected_tasks.select("task_id", "assigned_to", *detail_columns),
        "task_number",
        order_by=["task_id"],
        group_by=["assigned_to"],
    )
    return numbered.select("task_id", "assigned_to", "task_number", *detail_columns)


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("completed_count"),
        F.count("is_late").alias("labelled_count"),
        F.count_if(F.col("is_late") == 1).alias("late_count"),
    ]


def delay_ranking(lifecycle: DataFrame) -> DataFrame:
    """Rank assignees by the late rate of their finished tasks with a due date, highest first."""
    late_rates = (
        _filter_finished_assigned(lifecycle)
        .groupBy(F.col("assigned_to").alias("assignee_id"))
        .agg(*_outcome_counts())
        .withColumn("late_rate", F.try_divide("late_count", "labelled_count"))
    )
    return with_row_number(
        late_rates, "delay_rank", [F.desc_nulls_last("late_rate"), "assignee_id"]
    )


def compute_history_totals(lifecycle: DataFrame) -> DataFrame:
    """Compute the late percentage of finished, assigned tasks, overall and for those with a due date."""
    percentages = {
        "late_pct_of_labelled": percentage("late_count", "labelled_count"),
        "late_pct_of_all": percentage("late_count", "completed_count"),
    }
    return (
        _filter_finished_assigned(lifecycle)
        .agg(*_outcome_counts())
        .withColumns(percentages)
    )


def find_label_disagreements(milestones: DataFrame, as_of: date) -> DataFrame:
    """Find tasks with a suspect basic training label, given milestones under both finish rules.

    A label is suspect if the task was first finished on another project's board, or if the task
    is open and overdue on ``as_of`` but labelled on time.
    """
    finished_at = F.col("finished_at")
    own_finished_at = F.col("own_finished_at")
    due_date = F.col("due_date")
    reason = F.when(~finished_at.eqNullSafe(own_finished_at), "other_board").when(
        finished_at.isNull() & (due_date < as_of), "overdue_open"
    )
    return (
        filter_has_due_date(milestones)
        .filter(reason.isNotNull())
        .select(
            "task_id",
            reason.alias("reason"),
            due_date,
            finished_at,
            own_finished_at,
            dates.is_late(finished_at, due_date).alias("export_label"),
            dates.is_late_or_zero(own_finished_at, due_date).alias("basic_label"),
        )
    )


def find_reopened_tasks(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Find tasks that moved back to a non-final board column after finishing.

    Lateness is reported for both the first and the last finish time.
    """
    to_column_id = F.col("column_id").alias("to_column_id")
    final_columns = get_final_columns(board_columns).select(to_column_id)
    non_final_columns = board_columns.select(to_column_id).join(
        final_columns, "to_column_id", "left_anti"
    )
    finish_transitions = lookup_join(
        transitions, final_columns, "to_column_id", how="left_semi"
    )
    finish_times = finish_transitions.groupBy("task_id").agg(
        F.min("changed_at").alias("finished_at"),
        F.max("changed_at").alias("last_finished_at"),
    )
    joined = salted_join(transitions, finish_times, "task_id", how="inner")
    post_finish_transitions = joined.filter(
        F.col("changed_at") > F.col("finished_at")
    ).drop("logged_at")
    reopened = (
        lookup_join(
            checkpoint_rows(post_finish_transitions),
            non_final_columns,
            "to_column_id",
            how="left_semi",
        )
        .groupBy("task_id", "finished_at", "last_finished_at")
        .agg(
            F.min("changed_at").alias("reopened_at"),
            F.count_distinct("to_column_id", "changed_at").alias("later_moves"),
            F.max("changed_at").alias("last_worked_at"),
        )
    )
    due_date = F.col("due_date")
    return reopened.join(tasks, "task_id").select(
        "task_id",
        "finished_at",
        "reopened_at",
        "later_moves",
        "last_finished_at",
        (F.col("last_worked_at") > F.col("last_finished_at")).alias("still_open"),
        dates.is_late(F.col("finished_at"), due_date).alias("is_late"),
        dates.is_late(F.col("last_finished_at"), due_date).alias("is_late_by_last"),
    )
