"""JDBC source for the four board tables in the tracker's relational database."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.errors import SourceError
from boardcast.sources.base import Source
from boardcast.sources.schemas import TABLES, get_column_types

# The error class Spark reports for a missing table, as opposed to an authentication failure.
UNKNOWN_TABLE_ERROR = "JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR"
# Spark types that database integer columns map to. An unsigned BIGINT maps to decimal(20,0).
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint", "decimal(20,0)"}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table's name and the mapping from declared columns to database columns.

    ``split_by`` is the ID or timestamp column used to range-partition parallel reads.
    """

    name: str
    columns: Mapping[str, str]
    split_by: str = "id"


# Table and column names in the tracker's database. Its transitions table has no separate ingestion
# time, and is partitioned by timestamp because it can be heavily skewed towards a single task.
TRACKER_LAYOUT = {
    "tasks": DatabaseTable(
        "tarea",
        {
            "task_id": "id",
            "project_id": "proyecto_id",
            "title": "titulo",
            "description": "descripcion",
            "assigned_to": "asignado_a",
            "priority": "prioridad",
            "points": "puntos",
            "due_date": "fecha_limite",
            "created_at": "creado_en",
        },
    ),
    "transitions": DatabaseTable(
        "historial_estado_tarea",
        {
            "task_id": "tarea_id",
            "to_column_id": "a_columna_id",
            "changed_at": "cambiado_en",
            "logged_at": "cambiado_en",
        },
        split_by="cambiado_en",
    ),
    "board_columns": DatabaseTable(
        "columna_kanban",
        {"column_id": "id", "project_id": "proyecto_id", "column_order": "orden"},
    ),
    "users": DatabaseTable("usuario", {"user_id": "id", "user_name": "name"}),
}


def _build_range_predicates(
    column: str, lower_bound, upper_bound, num_partitions: int
) -> list[str]:
    """Build partition predicates that together match every row exactly once.

    This includes nulls and rows inserted after the bounds were queried.
    """
    if lower_bound is None:
        return ["1 = 1"]
    splits = sorted(
        {
            lower_bound + (upper_bound - lower_bound) * i // num_partitions
            for i in range(1, num_partitions)
        }
    ) or [lower_bound]
    splits = [
        f"'{split}'" if isinstance(split, datetime) else split for split in splits
    ]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(splits)
    ]
    return [
        f"{column} < {splits[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {splits[-1]}",
    ]


class JdbcSource(Source):
    """A source that reads each table over JDBC in ``partitions`` parallel range partitions.

    ``options`` are passed to Spark's JDBC reader; use them to supply credentials.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        layout: Mapping[str, DatabaseTable] = TRACKER_LAYOUT,
        partitions: int = 32,
    ):
        super().__init__(spark)
        self.layout = layout
        self.partitions = partitions
        self._url = url
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(options or {}),
        }

    def read(self, table: str) -> DataFrame:
        if table not in self.layout:
            raise SourceError(f"table {table} is missing")
        db_table = self.layout[table]
        partition_column = db_table.split_by
        bounds_query = f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {db_table.name}"
        lower_bound, upper_bound = self._load(f"({bounds_query}) extent").first()
        df = self._load(
            db_table.name,
            _build_range_predicates(
                partition_column, lower_bound, upper_bound, self.partitions
            ),
        )
        return df.select(
            [
                F.col(db_table.columns[c]).cast(dtype).alias(c)
                for c, dtype in TABLES[table].items()
            ]
        )

    def stored_types(self, table: str) -> dict[str, str] | None:
        if table not in self.layout:
            return None
        try:
            schema = self._load(self.layout[table].name).schema
        except Py4JJavaError as error:
            if UNKNOWN_TABLE_ERROR in str(error):
                return None
            raise
        db_types = {
            name.lower(): dtype for name, dtype in get_column_types(schema).items()
        }
        return {
            column: db_types[db_column.lower()]
            for column, db_column in self.layout[table].columns.items()
            if db_column.lower() in db_types
        }

    def accepts(self, stored_type: str, declared_type: str) -> bool:
        return (
            stored_type == declared_type
            or {stored_type, declared_type} <= INTEGER_TYPES
            or (
                stored_type.startswith("timestamp")
                and declared_type in ("timestamp_ntz", "date")
            )
        )

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )
