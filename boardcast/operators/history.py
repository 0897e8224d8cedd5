"""Per-assignee task completion history.

Two histories are in use. The *profile* describes the dataset and the training rows: it covers
tasks with a due date and pools unassigned tasks. The *serving history* is what the extended
service looks up: it covers all finished tasks of real assignees, and a task without a due date
counts as on time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions.numbers import zero_if_null
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import UNASSIGNED, filter_finished, with_assignee_id
from boardcast.operators.ordering import with_running_totals

HISTORY_COLUMNS = ("completed_count", "late_rate", "avg_actual_days")
# Integer counters used to derive the history. Unlike rates and means, they are additive.
COUNTER_COLUMNS = ("completed_count", "late_count", "total_days")


def build_assignee_profile(tasks: DataFrame) -> DataFrame:
    """Aggregate finished-task statistics per ``assignee_id``, with zeros if none are finished."""
    is_finished = F.col("finished_at").isNotNull()
    return tasks.groupBy("assignee_id").agg(
        F.count_if(is_finished).alias("completed_count"),
        zero_if_null(F.avg("actual_days")).alias("avg_actual_days"),
        zero_if_null(F.avg(F.when(is_finished, F.col("points")))).alias("avg_points"),
        zero_if_null(F.avg("is_late")).alias("late_rate"),
        zero_if_null(F.sum("is_late")).alias("late_count"),
        zero_if_null(F.avg("days_late")).alias("avg_days_late"),
    )


def attach_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Left join ``history`` on ``assignee_id``, filling missing features with 0."""
    feature_cols = [column for column in history.columns if column != "assignee_id"]
    joined_df = lookup_join(df, history, "assignee_id")
    return joined_df.withColumns(
        {column: zero_if_null(column) for column in feature_cols}
    )


def build_task_counters(lifecycle: DataFrame) -> DataFrame:
    """Return the serving history increments and finish time of each finished, assigned task."""
    return (
        filter_finished(lifecycle)
        .filter(F.col("assigned_to").isNotNull())
        .select(
            "task_id",
            F.col("assigned_to").alias("assignee_id"),
            "finished_at",
            F.lit(1).cast("long").alias("completed_count"),
            zero_if_null("is_late").cast("long").alias("late_count"),
            F.col("actual_days").cast("long").alias("total_days"),
        )
    )


def negate_counters(counters: DataFrame) -> DataFrame:
    """Negate the counters so that they retract the originals when summed."""
    return counters.withColumns({column: -F.col(column) for column in COUNTER_COLUMNS})


def sum_counters(counters: DataFrame) -> DataFrame:
    """Sum the counters per assignee."""
    return counters.groupBy("assignee_id").agg(
        *(F.sum(c).alias(c) for c in COUNTER_COLUMNS)
    )


def derive_history_from_counters(counters: DataFrame) -> DataFrame:
    """Replace the counters with the three history features, which are 0 with no completed tasks."""
    return counters.withColumns(
        {
            "late_rate": zero_if_null(F.try_divide("late_count", "completed_count")),
            "avg_actual_days": zero_if_null(
                F.try_divide("total_days", "completed_count")
            ),
        }
    ).drop("late_count", "total_days")


def build_serving_history(lifecycle: DataFrame) -> DataFrame:
    """Build the extended service's history features for every assignee with a finished task."""
    return derive_history_from_counters(sum_counters(build_task_counters(lifecycle)))


def filter_assigned(df: DataFrame) -> DataFrame:
    """Keep rows whose ``assignee_id`` is neither null nor the ``UNASSIGNED`` sentinel."""
    return df.filter(F.col("assignee_id") != UNASSIGNED)


def with_point_in_time_history(
    df: DataFrame, counters: DataFrame, time: str, row_id: Column
) -> DataFrame:
    """Add to each row its assignee's serving history as of just before the row's ``time``.

    Input rows and finish events are unioned into one timeline per assignee and the counters are
    summed cumulatively, which avoids joining each row to all of its assignee's tasks. ``row_id``
    is a numeric tiebreaker that lets rows with the same timestamp be spread across partitions.
    """
    query_rows = df.withColumns(
        {"_time": F.col(time), "_is_finish": F.lit(False), "_id": row_id}
    )
    finish_events = filter_assigned(counters).select(
        "assignee_id",
        F.col("finished_at").alias("_time"),
        F.lit(True).alias("_is_finish"),
        F.col("task_id").alias("_id"),
        *COUNTER_COLUMNS,
    )
    timeline = with_running_totals(
        query_rows.unionByName(finish_events, allowMissingColumns=True),
        {column: F.col(column) for column in COUNTER_COLUMNS},
        order_by=["_time", "_is_finish", "_id"],
        group_by=["assignee_id"],
    )
    enriched_df = derive_history_from_counters(timeline.filter(~F.col("_is_finish")))
    return enriched_df.select(*df.columns, *HISTORY_COLUMNS)


def compute_training_serving_skew(lifecycle: DataFrame) -> DataFrame:
    """Compare each assignee's history features between training and serving."""

    def build_history_aggs(prefix: str, condition: Column) -> list[Column]:
        return [
            F.count_if(condition).alias(f"{prefix}_count"),
            zero_if_null(F.avg(F.when(condition, zero_if_null("is_late")))).alias(
                f"{prefix}_late_rate"
            ),
            zero_if_null(F.avg(F.when(condition, F.col("actual_days")))).alias(
                f"{prefix}_avg_days"
            ),
        ]

    return (
        with_assignee_id(filter_finished(lifecycle))
        .groupBy("assignee_id")
        .agg(
            *build_history_aggs("train", F.col("due_date").isNotNull()),
            *build_history_aggs("serve", F.col("assignee_id") != UNASSIGNED),
        )
        .withColumn("differs", F.col("train_count") != F.col("serve_count"))
    )
