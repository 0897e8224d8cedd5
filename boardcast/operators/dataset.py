"""The 28-column task dataset: every task with a due date, its outcome and its assignee's profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.functions import dates, text
from boardcast.operators.history import build_assignee_profile, attach_history
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import (
    build_task_lifecycle,
    with_defaults,
    filter_has_due_date,
    with_outcome,
)
from boardcast.operators.ordering import with_row_number
from boardcast.sources.schemas import DATASET_COLUMNS
from boardcast.sources.scratch import checkpoint_rows

# Spark runs orderBy().limit() in a single task, which is fine for a trial run but does not scale.
LARGEST_SORTED_LIMIT = 100_000


def limit_tasks_by_id(tasks: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` tasks with the lowest ids."""
    if limit <= LARGEST_SORTED_LIMIT:
        return checkpoint_rows(tasks.orderBy("task_id").limit(limit))
    numbered = with_row_number(tasks.select("task_id"), "place", ["task_id"])
    return tasks.join(numbered.filter(F.col("place") <= limit), "task_id", "left_semi")


def prepare_dataset_tasks(
    tasks: DataFrame,
    transitions: DataFrame,
    board_columns: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Return the tasks that have a due date, with defaults, milestones and outcome.

    If ``limit`` is set, only the first tasks by id are kept and only their transitions aggregated.
    """
    tasks = filter_has_due_date(tasks)
    if limit is not None:
        tasks = limit_tasks_by_id(tasks, limit)
        transitions = lookup_join(
            transitions, tasks.select("task_id"), "task_id", how="left_semi"
        )
    return with_defaults(build_task_lifecycle(tasks, transitions, board_columns))


def with_assignee_profile(tasks: DataFrame) -> DataFrame:
    """Add each assignee's six profile statistics, computed over ``tasks``, which is scanned twice."""
    return attach_history(tasks, build_assignee_profile(tasks))


def build_task_dataset(profiled_tasks: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the dataset columns from :func:`prepare_dataset_tasks` rows with assignee profiles.

    This doubles the row width but preserves row order, so sort before calling it.
    """
    created_at = F.col("created_at")
    started_at = F.coalesce("started_at", created_at)
    derived_columns = {
        "started_at": started_at,
        "is_completed": F.col("finished_at").isNotNull().cast("int"),
        "is_on_time": 1 - F.col("is_late"),
        "full_text": text.strip(text.full_text()),
        "has_description": text.has_content(F.col("description")),
        "estimate_error": F.col("actual_days") - F.col("estimated_days"),
        "days_to_start": dates.fractional_days_between(created_at, started_at),
        "days_available": dates.fractional_days_between(created_at, F.col("due_date")),
    }
    return (
        profiled_tasks.withColumns(derived_columns)
        .withColumn("text_length", F.length("full_text"))
        .select(*DATASET_COLUMNS, *extra_columns)
    )


def init_incremental_dataset(tasks: DataFrame) -> DataFrame:
    """Build the initial state for :func:`merge_incremental_load`, with no transitions loaded."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return with_defaults(filter_has_due_date(tasks)).withColumns(
        {
            "first_move_at": null_timestamp,
            "finished_at": null_timestamp,
            "settled_load": F.lit(0),
        }
    )


def merge_incremental_load(
    dataset: DataFrame, new_milestones: DataFrame, load_number: int
) -> DataFrame:
    """Merge one load's milestones into the dataset's tasks, ready for :func:`with_assignee_profile`.

    Two state columns are kept alongside the dataset columns. ``first_move_at`` is the actual start
    time, since ``started_at`` falls back to the creation time for a task with no transitions.
    ``settled_load`` is the last load that changed the task's start or finish time.
    """
    updates = new_milestones.select(
        "task_id",
        F.col("started_at").alias("new_start"),
        F.col("finished_at").alias("new_finish"),
    )
    started_at = F.least("first_move_at", "new_start")
    finished_at = F.least("finished_at", "new_finish")
    is_unchanged = started_at.eqNullSafe(
        F.col("first_move_at")
    ) & finished_at.eqNullSafe(F.col("finished_at"))
    merged = lookup_join(dataset, updates, "task_id").select(
        "task_id",
        "title",
        "description",
        "assignee_id",
        "priority",
        "points",
        "estimated_days",
        "created_at",
        "due_date",
        started_at.alias("first_move_at"),
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        F.when(is_unchanged, F.col("settled_load"))
        .otherwise(load_number)
        .alias("settled_load"),
    )
    return with_outcome(merged)
