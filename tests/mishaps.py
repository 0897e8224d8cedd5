"""Fault injection helper for testing streaming job recovery."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import TABLES
from boardcast.sources.versions import DraftVersion
from tests.tables import add_file, read_rows


def run_with_injected_failures(
    spark: SparkSession,
    tables_dir: str,
    streamed_table: str,
    job: Callable[[FolderSource, str], DataFrame],
    work_dir: Path,
) -> DataFrame:
    """Stream a table to a job in three batches and return the job's result after two restarts.

    The first run fails just after publishing its batch, before Spark commits it to the checkpoint.
    The second fails after writing its batch but before publishing it. The job's tables are stored
    in ``work_dir / "stored"``.
    """
    for table in TABLES.keys() - {streamed_table}:
        add_file(work_dir, table, read_rows(tables_dir, table))
    rows = read_rows(tables_dir, streamed_table)
    source = FolderSource(spark, work_dir, batch_bytes=1)
    output_path = str(work_dir / "stored")
    original_publish = DraftVersion.publish

    def inject_failure(draft):
        if draft.folder == f"{output_path}/{draft.name}":
            raise OSError("stopped on purpose")

    def fail_after_publish(draft):
        version = original_publish(draft)
        inject_failure(draft)
        return version

    def fail_before_publish(draft):
        inject_failure(draft)
        return original_publish(draft)

    for batch_index, failing_publish in enumerate(
        [fail_after_publish, fail_before_publish]
    ):
        add_file(work_dir, streamed_table, rows[batch_index::3])
        with patch.object(DraftVersion, "publish", failing_publish):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job(source, output_path)
    add_file(work_dir, streamed_table, rows[2::3])
    return job(source, output_path)
