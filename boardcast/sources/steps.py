"""Materialized intermediate tables for multi-step jobs.

Each table is written to shared storage, so losing an executor affects only the current step.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boardcast.session import switched_on
from boardcast.sources.files import ManagedFolder
from boardcast.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete an action's shuffle files when it ends, rather than at a later GC.

    This applies to writes, and to collecting a DataFrame created within the block.
    """
    return switched_on(spark, SHUFFLE_CLEANUP)


class MaterializedStep:
    """A DataFrame materialized as Parquet in its own scratch directory.

    ``rows`` reads the data back and ``count`` is the row count. ``totals`` holds the named
    aggregates, which are observed during the write.
    """

    def __init__(
        self,
        rows: DataFrame,
        options: Mapping[str, str] | None = None,
        **totals: Column,
    ):
        spark = rows.sparkSession
        observation = Observation()
        self._folder = ManagedFolder(spark, new_scratch_path(spark, "step"))
        path = f"{self._folder.path}/rows"
        metrics = [
            expr.alias(name) for name, expr in {**totals, "count": F.count("*")}.items()
        ]
        with shuffle_cleanup_enabled(spark):
            rows.observe(observation, *metrics).write.options(
                **(options or {})
            ).parquet(path)
        self.rows = spark.read.schema(rows.schema).parquet(path)
        self.totals = observation.get
        self.count = self.totals["count"]

    def drop(self) -> None:
        """Delete the materialized data. Call only once no pending computation depends on it."""
        self._folder.remove()


def sample_by_lowest_hash(
    rows: DataFrame, hash_col: Column, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest ``hash_col``, a 64-bit hash.

    A plain ``orderBy().limit()`` would send ``sample_size`` rows from every partition to a single
    task. Pre-filtering on the hash limits each partition to its likely share of the sample, with a
    small chance of returning fewer rows than requested.
    """
    fraction = min((2 * sample_size + 100) / max(rows.count(), 1), 1)
    sort_key = F.shiftrightunsigned(hash_col, 2)
    return (
        rows.filter(sort_key < int(fraction * 2**62))
        .orderBy(sort_key)
        .limit(sample_size)
    )
