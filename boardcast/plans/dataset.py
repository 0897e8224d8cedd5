"""Task dataset queries: full export, trial export, CSV round trip and incremental refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardcast.jobs.export import export_dataset
from boardcast.jobs.refresh import refresh_dataset
from boardcast.operators.dataset import (
    prepare_dataset_tasks,
    build_task_dataset,
    with_assignee_profile,
)
from boardcast.operators.lifecycle import LIFECYCLE_TABLES
from boardcast.sources.dataset_csv import read_dataset_csv, write_dataset_csv
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import new_scratch_path, materialize_to_parquet

TRIAL_TASK_LIMIT = 300
LOAD_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 10, 1))


def task_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the export job and return the exported 28-column dataset."""
    return export_dataset(
        FolderSource(spark, folder), new_scratch_path(spark, "export")
    ).dataset


def task_dataset_first_n(
    spark: SparkSession, folder: str, n: int = TRIAL_TASK_LIMIT
) -> DataFrame:
    """Export the first ``n`` tasks, computing assignee statistics from those tasks only."""
    return export_dataset(
        FolderSource(spark, folder), new_scratch_path(spark, "trial"), n
    ).dataset


def task_dataset_csv_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dataset to CSV and read it back as downstream consumers would."""
    csv_path = new_scratch_path(spark, "dataset")
    tasks = prepare_dataset_tasks(
        *FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    )
    write_dataset_csv(
        build_task_dataset(with_assignee_profile(materialize_to_parquet(tasks))),
        csv_path,
    )
    return read_dataset_csv(spark, csv_path)


def task_dataset_incremental_refresh(
    spark: SparkSession, folder: str, load_ends: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Build the dataset incrementally: one load per cutoff in ``load_ends``, then the remainder."""
    source = FolderSource(spark, folder)
    path = new_scratch_path(spark, "refreshed")
    for cutoff in load_ends:
        refresh_dataset(source, path, cutoff)
    return refresh_dataset(source, path).select(
        "task_id",
        "assignee_id",
        "started_at",
        "finished_at",
        "actual_days",
        "is_late",
        "days_late",
        "completed_count",
        "late_rate",
        "avg_actual_days",
        "settled_load",
    )
