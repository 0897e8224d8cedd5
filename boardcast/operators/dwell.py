"""Dwell times of finished tasks in each board column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.functions.dates import fractional_days_between
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import get_labelled_tasks, build_task_lifecycle
from boardcast.operators.medians import compute_exact_medians
from boardcast.operators.ordering import with_row_number
from boardcast.sources.scratch import materialize_to_parquet


def compute_column_stays(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    """Compute the ``days`` from each distinct transition of a labelled task to the next or its finish.

    Timestamp ties are broken by column order, and a null column ID becomes -1. The next transition
    is found by a self-join on row number rather than a window, since the log can be heavily skewed
    towards one task.
    """
    outcomes = get_labelled_tasks(
        build_task_lifecycle(tasks, transitions, board_columns)
    )
    column_id = F.coalesce("to_column_id", F.lit(-1)).alias("column_id")
    events = transitions.select("task_id", column_id, "changed_at")
    events_before_finish = (
        lookup_join(
            events,
            outcomes.select("task_id", "finished_at", "is_late"),
            "task_id",
            "inner",
        )
        .filter(F.col("changed_at") < F.col("finished_at"))
        .distinct()
    )
    enriched_events = lookup_join(events_before_finish, board_columns, "column_id")
    sort_cols = ["changed_at", "column_order", "column_id"]
    numbered_events = materialize_to_parquet(
        with_row_number(enriched_events, "step", sort_cols, ["task_id"])
    )
    next_events = numbered_events.select(
        "task_id",
        (F.col("step") - 1).alias("step"),
        F.col("changed_at").alias("left_at"),
    )
    dwell_days = fractional_days_between(
        F.col("changed_at"), F.coalesce("left_at", "finished_at")
    )
    return numbered_events.join(next_events, ["task_id", "step"], "left").withColumn(
        "days", dwell_days
    )


def aggregate_dwell_times(task_stays: DataFrame) -> DataFrame:
    """Return stay and task counts, total days and median days per task, by board column and label."""
    group_cols = ["column_id", "is_late", "project_id", "column_order"]
    task_totals = materialize_to_parquet(
        task_stays.groupBy(*group_cols, "task_id")
        .agg(F.count("*").alias("stays"), F.sum("days").alias("days"))
        .withColumn("cell", F.concat_ws(":", "column_id", "is_late"))
    )
    medians = compute_exact_medians(task_totals, "days", "cell")
    totals = task_totals.groupBy("cell", *group_cols).agg(
        F.sum("stays").alias("stay_count"),
        F.count("*").alias("task_count"),
        F.sum("days").alias("total_days"),
    )
    return (
        totals.join(medians, "cell")
        .drop("cell")
        .withColumnRenamed("median", "median_task_days")
    )
