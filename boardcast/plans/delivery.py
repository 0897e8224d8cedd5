"""Reports on task completion and delays."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.jobs.export import publish_delivery_report
from boardcast.operators import dwell, reports
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    get_labelled_tasks,
    read_lifecycle,
    filter_has_due_date,
)
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import new_scratch_path


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four report tables and return the single-row summary."""
    return publish_delivery_report(
        FolderSource(spark, folder), new_scratch_path(spark, "report")
    ).summary


def delivery_by_assignee(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed and late task counts, late percentage and mean duration per assignee."""
    tasks = get_labelled_tasks(read_lifecycle(FolderSource(spark, folder)))
    return reports.by_assignee(reports.aggregate_delivery_totals(tasks, "assignee_id"))


def delivery_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed and late task counts and mean duration per priority."""
    tasks = get_labelled_tasks(read_lifecycle(FolderSource(spark, folder)))
    return reports.by_priority(reports.aggregate_delivery_totals(tasks, "priority"))


def delivery_by_project_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivery metrics by project and due month."""
    return reports.aggregate_by_project_month(
        filter_has_due_date(read_lifecycle(FolderSource(spark, folder)))
    )


def estimate_accuracy_by_points(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of the one-day-per-point estimate for each story point value."""
    return reports.compute_estimate_accuracy(
        get_labelled_tasks(read_lifecycle(FolderSource(spark, folder)))
    )


def column_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate finished tasks' dwell time per board column, split by late and on-time tasks."""
    return dwell.aggregate_dwell_times(
        dwell.compute_column_stays(
            *FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
        )
    )
