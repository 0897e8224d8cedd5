"""Base class for table sources, with schema validation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boardcast.concurrency import run_concurrently
from boardcast.errors import SourceError
from boardcast.sources.schemas import TABLES

# Maps each declared type to the stored types that Spark can read as that type without loss.
# Timezone-aware timestamps are read as UTC.
WIDENED_FROM = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


class Source(ABC):
    """Abstract source of input tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._sound: set[str] = set()

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def stored_types(self, table: str) -> dict[str, str] | None:
        """Return the stored type of each column, or None if the table is missing."""

    def read_all(self, tables: Sequence[str]) -> list[DataFrame]:
        """Validate the tables with :meth:`check`, then read them in the given order."""
        self.check(*tables)
        return [self.read(table) for table in tables]

    def read_checked(self, table: str) -> DataFrame:
        """Validate the table with :meth:`check`, then read it."""
        self.check(table)
        return self.read(table)

    def accepts(self, stored_type: str, declared_type: str) -> bool:
        """Return whether ``stored_type`` can be read as ``declared_type`` without loss."""
        return stored_type == declared_type or stored_type in WIDENED_FROM.get(
            declared_type, ()
        )

    def check(self, *tables: str) -> None:
        """Validate schemas, raising an error that lists all missing tables and invalid columns.

        A column is invalid if it is missing or has an incompatible type. Reading with a declared
        schema would silently fill a missing column with nulls, so jobs call this first. It reads
        only metadata and skips tables that have already been validated.
        """
        if not (tables := [table for table in tables if table not in self._sound]):
            return
        errors_by_table = run_concurrently(
            self.spark, [partial(self._problems, table) for table in tables]
        )
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SourceError("; ".join(errors))
        self._sound.update(tables)

    def _problems(self, table: str) -> list[str]:
        column_types = self.stored_types(table)
        if column_types is None:
            return [f"table {table} is missing"]
        errors = []
        for column, declared_type in TABLES[table].items():
            if column not in column_types:
                errors.append(f"column {table}.{column} is missing")
            elif not self.accepts(column_types[column], declared_type):
                errors.append(
                    f"column {table}.{column} is {column_types[column]}, not {declared_type}"
                )
        return errors
