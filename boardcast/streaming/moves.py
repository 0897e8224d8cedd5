"""Tables maintained incrementally from the stream of task transitions.

There is no watermark: a transition may arrive months late and must still update its task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.functions.dates import whole_days_between
from boardcast.operators import history
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    get_final_columns,
    milestones_given,
    with_outcome,
)
from boardcast.sources.base import Source
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.streaming.runner import StreamSettings, run_stream
from boardcast.streaming.store import Table, BatchUpdate, read_table

_MILESTONE_COLUMNS = (
    "started_at timestamp_ntz, finished_at timestamp_ntz, actual_days double"
)
MILESTONES = Table.by_id("milestones", "task_id", _MILESTONE_COLUMNS)
# Each task's last aggregated state, so that a correction can retract its exact contribution.
COUNTED_TASKS = Table.by_id(
    "counted_tasks",
    "task_id",
    f"{_MILESTONE_COLUMNS}, assigned_to bigint, due_date date, is_late int",
)
ASSIGNEE_TOTALS = Table.by_id(
    "tallies",
    "assignee_id",
    "completed_count bigint, late_count bigint, total_days bigint",
)


def read_transition_stream(source: FolderSource) -> DataFrame:
    """Stream the transition log columns that determine task start and finish times."""
    return source.stream("transitions").select("task_id", "to_column_id", "changed_at")


def _get_changed_milestones(
    batch_milestones: DataFrame, stored_milestones: DataFrame
) -> DataFrame:
    """Return merged milestones for tasks whose start or finish is new or earlier than stored.

    The stored row is kept in the ``before`` struct. Most transitions change neither timestamp, so
    a task that cycles between board columns indefinitely causes no further writes.
    """
    timestamp_cols = ("started_at", "finished_at")
    earliest = {name: F.least(name, f"before.{name}") for name in timestamp_cols}
    return (
        batch_milestones.join(
            stored_milestones.select("task_id", F.struct("*").alias("before")),
            "task_id",
            "left",
        )
        .withColumns(earliest)
        .filter(
            F.struct(*timestamp_cols)
            != F.struct(*(f"before.{name}" for name in timestamp_cols))
        )
    )


def track_milestones(
    source: FolderSource, path: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Upsert each task's start, finish and duration into a table at ``path`` and return it."""
    source.check("transitions", "board_columns")
    final_columns = materialize_to_parquet(
        get_final_columns(source.read("board_columns"))
    )

    def process_batch(transitions: DataFrame, update: BatchUpdate) -> None:
        batch_milestones = materialize_to_parquet(
            milestones_given(transitions, final_columns)
        )
        changed_milestones = _get_changed_milestones(
            batch_milestones, update.read(MILESTONES, near=batch_milestones)
        )
        duration = whole_days_between(F.col("started_at"), F.col("finished_at"))
        update.upsert(
            MILESTONES,
            changed_milestones.drop("before").withColumn("actual_days", duration),
        )

    run_stream(read_transition_stream(source), path, process_batch, settings)
    return read_table(source.spark, path, MILESTONES)


def _add_task_attributes(changed_milestones: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add assignee and due date from the stored row, or from ``tasks`` by id range if it is new."""
    is_new = F.col("before").isNull()
    existing_tasks = changed_milestones.filter(~is_new).select(
        "*", "before.assigned_to", "before.due_date"
    )
    min_id, max_id = (
        changed_milestones.filter(is_new)
        .agg(F.min("task_id"), F.max("task_id"))
        .first()
    )
    if min_id is None:
        return existing_tasks
    tasks_in_range = tasks.filter(F.col("task_id").between(min_id, max_id))
    return existing_tasks.unionByName(
        lookup_join(changed_milestones.filter(is_new), tasks_in_range, "task_id")
    )


def make_transition_batch_handler(
    source: Source,
) -> Callable[[DataFrame, BatchUpdate], None]:
    """Return a batch handler that upserts changed tasks and updates their assignees' totals.

    The first batch stores every task's assignee and due date. Later batches query ``tasks`` only
    for ids that are not stored yet.
    """
    final_columns = materialize_to_parquet(
        get_final_columns(source.read("board_columns"))
    )

    def process_transitions(transitions: DataFrame, update: BatchUpdate) -> None:
        tasks = source.read("tasks").select("task_id", "assigned_to", "due_date")
        batch_milestones = materialize_to_parquet(
            milestones_given(transitions, final_columns)
        )
        stored_tasks = update.read(COUNTED_TASKS, near=batch_milestones)
        if update.is_first:
            before = stored_tasks
            after = batch_milestones.join(tasks, "task_id", "full")
        else:
            changed_milestones = materialize_to_parquet(
                _get_changed_milestones(batch_milestones, stored_tasks)
            )
            before = changed_milestones.select("before.*")
            after = _add_task_attributes(changed_milestones, tasks)
        after = materialize_to_parquet(
            with_outcome(after).select(*stored_tasks.columns)
        )
        update.upsert(COUNTED_TASKS, after)
        retractions = history.negate_counters(history.build_task_counters(before))
        update.add(
            ASSIGNEE_TOTALS,
            history.sum_counters(history.build_task_counters(after).union(retractions)),
        )

    return process_transitions


def read_tracked_history(
    spark: SparkSession, path: str, near: DataFrame | None = None
) -> DataFrame:
    """Read the serving history at ``path``, optionally pruned to the buckets matching ``near``."""
    totals = read_table(spark, path, ASSIGNEE_TOTALS, near).filter(
        F.col("completed_count") > 0
    )
    return history.derive_history_from_counters(totals)


def track_assignee_history(
    source: FolderSource, path: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Update the serving history at ``path`` without rescanning the log, and return it."""
    source.check(*LIFECYCLE_TABLES)
    run_stream(
        read_transition_stream(source),
        path,
        make_transition_batch_handler(source),
        settings,
    )
    return read_tracked_history(source.spark, path)
