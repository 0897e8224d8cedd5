"""Source for Parquet tables stored in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.sources import files
from boardcast.sources.base import Source
from boardcast.sources.schemas import TABLES, get_column_types, to_ddl

DEFAULT_BATCH_BYTES = 64 * 2**30


class FolderSource(Source):
    """A source that reads each table from ``<table>.parquet``, a Parquet file or directory.

    ``batch_bytes`` is the approximate maximum number of bytes a stream reads per micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.batch_bytes = batch_bytes

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        self.check(table)
        return self.spark.read.schema(to_ddl(TABLES[table])).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream that picks up new files as they are added."""
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return (
            self.spark.readStream.schema(to_ddl(TABLES[table]))
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(f"{self.folder}/{{{table}.parquet}}")
        )

    def stored_types(self, table: str) -> dict[str, str] | None:
        path = self.path(table)
        if not files.exists(self.spark, path):
            return None
        if files.is_empty_folder(self.spark, path):
            return TABLES[table]
        return get_column_types(self.spark.read.parquet(path).schema)
