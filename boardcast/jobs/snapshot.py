"""Copy the board tables into a typed Parquet snapshot that other jobs can use as a source."""

from functools import partial

from pyspark.sql import DataFrame

from boardcast.concurrency import run_concurrently
from boardcast.operators.integrity import describe_tables
from boardcast.sources.base import Source
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.versions import publishing


def take_snapshot(source: Source, output_path: str) -> DataFrame:
    """Overwrite the snapshot at ``output_path`` and return a summary of the copied tables."""
    spark = source.spark
    source.check(*BOARD_TABLES)
    with publishing(spark, output_path) as staging:
        snapshot = FolderSource(spark, staging.folder)

        def copy_table(table: str) -> None:
            source.read(table).write.parquet(snapshot.path(table))

        run_concurrently(spark, [partial(copy_table, table) for table in BOARD_TABLES])
    return describe_tables({table: snapshot.read(table) for table in BOARD_TABLES})
