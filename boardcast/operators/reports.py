"""Delivery reports on task completion, lateness and duration.

Reports are rolled up from the additive measures of :func:`aggregate_delivery_totals`, so several
reports can share one pass over the tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions.numbers import zero_if_null, percentage, round_half_even
from boardcast.sources.scratch import checkpoint_rows

TOTAL_COLUMNS = (
    "task_count",
    "completed_count",
    "late_count",
    "total_days",
    "total_days_late",
)
STATUS_COLUMNS = (
    "task_count",
    "completed_count",
    "open_count",
    "completed_pct",
    "open_pct",
)
DELAY_COLUMNS = (
    "on_time_count",
    "late_count",
    "on_time_pct",
    "late_pct",
    "avg_actual_days",
    "avg_days_late",
)


def aggregate_delivery_totals(tasks: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate task counts, total duration and total days late by the given keys."""
    return tasks.groupBy(*keys).agg(
        F.count("*").alias("task_count"),
        F.count("finished_at").alias("completed_count"),
        F.count_if(F.col("is_late") == 1).alias("late_count"),
        F.sum("actual_days").alias("total_days"),
        F.sum("days_late").alias("total_days_late"),
    )


def _roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in TOTAL_COLUMNS)
    )


def _avg_per_finished_task(total_col: str) -> Column:
    return F.try_divide(total_col, "completed_count")


def summary(totals: DataFrame) -> DataFrame:
    """Return one row of completion metrics for all tasks and delay metrics for finished tasks."""
    open_count = F.col("task_count") - F.col("completed_count")
    on_time_count = F.col("completed_count") - F.col("late_count")
    metrics = {
        "open_count": open_count,
        "completed_pct": percentage("completed_count", "task_count"),
        "open_pct": percentage(open_count, "task_count"),
        "on_time_count": on_time_count,
        "on_time_pct": percentage(on_time_count, "completed_count"),
        "late_pct": percentage("late_count", "completed_count"),
        "avg_actual_days": _avg_per_finished_task("total_days"),
        "avg_days_late": _avg_per_finished_task("total_days_late"),
    }
    return (
        _roll_up_totals(totals)
        .withColumns(metrics)
        .select(*STATUS_COLUMNS, *DELAY_COLUMNS)
    )


def _build_breakdown(totals: DataFrame, key: str) -> DataFrame:
    avg_days = round_half_even(_avg_per_finished_task("total_days"), 2)
    return (
        _roll_up_totals(totals, key)
        .filter(F.col("completed_count") > 0)
        .select(key, "completed_count", "late_count", avg_days.alias("avg_actual_days"))
    )


def by_assignee(totals: DataFrame) -> DataFrame:
    """Return finished tasks, delays and mean duration per assignee, rounded for display."""
    late_pct = round_half_even(percentage("late_count", "completed_count"), 1)
    return (
        _build_breakdown(totals, "assignee_id")
        .withColumn("late_pct", late_pct)
        .orderBy("assignee_id")
    )


def by_priority(totals: DataFrame) -> DataFrame:
    """Return finished tasks, delays and mean duration per priority, rounded for display."""
    return _build_breakdown(totals, "priority").orderBy("priority")


@dataclass(frozen=True)
class DeliveryReport:
    """Summary metrics with assignee and priority breakdowns, all computed from the same tasks."""

    summary: DataFrame
    by_assignee: DataFrame
    by_priority: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the report's four output tables, keyed by name."""
        return {
            "status": self.summary.select(*STATUS_COLUMNS),
            "delays": self.summary.select(*DELAY_COLUMNS),
            "by_assignee": self.by_assignee,
            "by_priority": self.by_priority,
        }


def build_delivery_report(tasks: DataFrame) -> DeliveryReport:
    """Build the full report in one pass over the dataset's tasks."""
    totals = checkpoint_rows(
        aggregate_delivery_totals(tasks, "assignee_id", "priority")
    )
    return DeliveryReport(summary(totals), by_assignee(totals), by_priority(totals))


def aggregate_by_project_month(tasks: DataFrame) -> DataFrame:
    """Compute unrounded delivery metrics per project and due month."""
    due_month = F.trunc("due_date", "month").alias("due_month")
    return aggregate_delivery_totals(tasks, "project_id", due_month).select(
        "project_id",
        "due_month",
        "task_count",
        "completed_count",
        "late_count",
        percentage("late_count", "completed_count").alias("late_pct"),
        _avg_per_finished_task("total_days").alias("avg_actual_days"),
        _avg_per_finished_task("total_days_late").alias("avg_days_late"),
    )


def compute_estimate_accuracy(labelled_tasks: DataFrame) -> DataFrame:
    """Compare actual durations with the one-day-per-point estimate, grouped by points."""
    error = F.col("actual_days") - F.col("estimated_days")
    return labelled_tasks.groupBy("points").agg(
        F.count("*").alias("completed_count"),
        F.avg("actual_days").alias("avg_actual_days"),
        F.avg(error).alias("avg_estimate_error"),
        F.avg(F.abs(error)).alias("avg_abs_error"),
        F.count_if(error > 0).alias("overrun_count"),
        F.avg("is_late").alias("late_rate"),
    )
