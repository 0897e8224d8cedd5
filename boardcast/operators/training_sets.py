"""Training sets for the basic and extended models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions import dates
from boardcast.functions.numbers import zero_if_null, percentage
from boardcast.functions.text import full_text
from boardcast.operators.audits import with_user
from boardcast.operators.history import attach_history
from boardcast.operators.lifecycle import (
    UNASSIGNED,
    get_labelled_tasks,
    build_task_lifecycle,
    filter_has_due_date,
    with_own_finish,
)
from boardcast.sources.scratch import checkpoint_rows

MIN_EXTENDED_ROWS = 10


def _basic_text_columns() -> dict[str, Column]:
    return {"priority": F.coalesce("priority", F.lit("")), "full_text": full_text()}


def build_task_documents(tasks: DataFrame) -> DataFrame:
    """Build the basic training set's ``priority`` and ``full_text`` from the tasks table alone."""
    return (
        filter_has_due_date(tasks)
        .withColumns(_basic_text_columns())
        .select("task_id", *_basic_text_columns())
    )


def build_basic_training_set(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the basic model's five features and label for every task with a due date.

    Only a finish on the task's own board counts here, and open tasks are labelled on time. Note
    that ``days_to_due`` is measured from the finish time, so it largely leaks the label.
    """
    finished_at = F.col("own_finished_at")
    due_date = F.col("due_date")
    tasks_with_user = with_user(filter_has_due_date(tasks), users, "assigned_to")
    return (
        with_own_finish(tasks_with_user, transitions, board_columns)
        .withColumns(_basic_text_columns())
        .select(
            "task_id",
            F.when(F.col("in_users"), F.col("assigned_to"))
            .otherwise(UNASSIGNED)
            .alias("assignee_id"),
            "priority",
            zero_if_null("points").alias("points"),
            zero_if_null(dates.days_to_due(finished_at, due_date)).alias("days_to_due"),
            "full_text",
            dates.is_late_or_zero(finished_at, due_date).alias("is_late"),
        )
    )


def get_raw_basic_numeric_inputs(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Return the basic model's three numeric features before defaults are applied."""
    return with_own_finish(
        filter_has_due_date(tasks), transitions, board_columns
    ).select(
        "task_id",
        F.col("assigned_to").alias("assignee_number"),
        "points",
        dates.days_to_due(F.col("own_finished_at"), F.col("due_date")).alias(
            "days_to_due"
        ),
    )


def prepare_extended_tasks(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Return the extended models' training rows, before assignee history is joined."""
    tasks_with_length = tasks.withColumn("text_length", F.length(full_text()))
    return get_labelled_tasks(
        build_task_lifecycle(tasks_with_length, transitions, board_columns)
    ).select(
        "task_id",
        "assignee_id",
        "priority",
        "points",
        "estimated_days",
        "text_length",
        "actual_days",
        "is_late",
    )


def build_training_history(tasks: DataFrame) -> DataFrame:
    """Aggregate each assignee's history from rows produced by :func:`prepare_extended_tasks`."""
    return tasks.groupBy("assignee_id").agg(
        F.count("*").alias("completed_count"),
        F.sum("is_late").alias("late_count"),
        F.avg("is_late").alias("late_rate"),
        F.avg("actual_days").alias("avg_actual_days"),
    )


def build_extended_training_set(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Join assignee history to the output of :func:`prepare_extended_tasks`.

    Note that the history includes each row's own outcome.
    """
    extended_df = checkpoint_rows(
        prepare_extended_tasks(tasks, transitions, board_columns)
    )
    return attach_history(extended_df, build_training_history(extended_df))


def check_training_readiness(milestones: DataFrame) -> DataFrame:
    """Report each training set's size, class balance and whether its job would accept it.

    ``milestones`` must include both the any-board and own-board finish times.
    """
    due_date = F.col("due_date")
    labels = {
        "basic": dates.is_late_or_zero(F.col("own_finished_at"), due_date),
        "extended": dates.is_late(F.col("finished_at"), due_date),
    }
    count_structs = (
        F.struct(
            F.lit(name).alias("training_set"),
            F.count(label).alias("row_count"),
            F.count_if(label == 1).alias("late_count"),
            F.count_if(label == 0).alias("on_time_count"),
        )
        for name, label in labels.items()
    )
    has_both_classes = (F.col("late_count") > 0) & (F.col("on_time_count") > 0)
    has_min_rows = F.col("row_count") >= MIN_EXTENDED_ROWS
    readiness_cols = {
        "late_pct": percentage("late_count", "row_count"),
        "can_stratify": has_both_classes,
        "ready": F.when(F.col("training_set") == "basic", has_both_classes).otherwise(
            has_min_rows
        ),
    }
    counts_df = filter_has_due_date(milestones).agg(
        F.array(*count_structs).alias("sets")
    )
    return counts_df.select(F.inline("sets")).withColumns(readiness_cols)
