"""Export the task dataset as CSV and publish its delivery report."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boardcast.concurrency import run_concurrently
from boardcast.errors import InsufficientDataError
from boardcast.operators.dataset import (
    prepare_dataset_tasks,
    build_task_dataset,
    with_assignee_profile,
)
from boardcast.operators.lifecycle import LIFECYCLE_TABLES, filter_has_due_date
from boardcast.operators.reports import DeliveryReport, build_delivery_report
from boardcast.sources.base import Source
from boardcast.sources.dataset_csv import (
    CSV_OPTIONS,
    read_dataset_csv,
    write_dataset_csv,
)
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.sources.versions import resolve_current_folder, publishing


@dataclass(frozen=True)
class ExportResult:
    """The exported dataset, its delivery report and the folder containing both."""

    dataset: DataFrame
    report: DeliveryReport
    folder: str


def _write_report(tasks: DataFrame, folder: str) -> DeliveryReport:
    report = build_delivery_report(tasks)
    write_actions = [
        partial(df.write.options(**CSV_OPTIONS).csv, f"{folder}/{name}")
        for name, df in report.tables().items()
    ]
    run_concurrently(tasks.sparkSession, write_actions)
    return report


def publish_delivery_report(source: Source, output_path: str) -> DeliveryReport:
    """Overwrite ``output_path`` with CSV reports on status, delays, assignees and priorities."""
    source.check(*LIFECYCLE_TABLES)
    with publishing(source.spark, output_path) as staging:
        return _write_report(
            prepare_dataset_tasks(*source.read_all(LIFECYCLE_TABLES)), staging.folder
        )


def export_dataset(
    source: Source, output_path: str, limit: int | None = None, language: str = "en"
) -> ExportResult:
    """Overwrite ``output_path`` with the ``dataset`` CSV files and their ``report``.

    ``limit`` exports only the first N tasks by id, for trial runs. ``language`` selects the
    language of the CSV header.
    """
    spark = source.spark
    source.check(*LIFECYCLE_TABLES)
    if filter_has_due_date(source.read("tasks")).isEmpty():
        raise InsufficientDataError("nothing to export: no task has a due date")

    tasks = materialize_to_parquet(
        prepare_dataset_tasks(*source.read_all(LIFECYCLE_TABLES), limit=limit)
    )
    enriched_df = with_assignee_profile(tasks)
    sorted_df = build_task_dataset(enriched_df.orderBy("task_id"))
    with publishing(spark, output_path) as staging:
        write_actions = [
            partial(
                write_dataset_csv, sorted_df, f"{staging.folder}/dataset", language
            ),
            partial(_write_report, tasks, f"{staging.folder}/report"),
        ]
        _, report = run_concurrently(spark, write_actions)
    return ExportResult(build_task_dataset(enriched_df), report, staging.folder)


def read_export(
    spark: SparkSession, output_path: str, language: str = "en"
) -> DataFrame:
    """Read the latest CSV dataset exported to ``output_path``."""
    return read_dataset_csv(
        spark, f"{resolve_current_folder(spark, output_path)}/dataset", language
    )
