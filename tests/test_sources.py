"""Tests for reading tables from folder and JDBC sources, and for publishing outputs."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boardcast.cli import open_source
from boardcast.errors import BoardcastError, SourceError
from boardcast.jobs.snapshot import take_snapshot
from boardcast.operators.lifecycle import read_lifecycle
from boardcast.sources.folder import FolderSource
from boardcast.sources.jdbc import TRACKER_LAYOUT, DatabaseTable, JdbcSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import new_scratch_path, get_checkpoint_dir
from boardcast.sources.versions import get_current_version, publishing
from tests.comparison import assert_same_rows, collect_by_key, collect_records
from tests.tables import read_rows

# Schema and synthetic rows for a task tracker database.
DATABASE_SETUP_SQL = [
    """CREATE TABLE tarea (id BIGINT, proyecto_id INT, titulo VARCHAR(80), descripcion CLOB,
       asignado_a BIGINT, prioridad VARCHAR(9), puntos SMALLINT, fecha_limite DATE,
       creado_en TIMESTAMP, etiqueta VARCHAR(9))""",
    "CREATE TABLE historial_estado_tarea (tarea_id INT, a_columna_id INT, cambiado_en TIMESTAMP)",
    "CREATE TABLE columna_kanban (id INT, proyecto_id INT, orden INT)",
    "CREATE TABLE usuario (id INT, name VARCHAR(80))",
    """INSERT INTO tarea VALUES
       (1, 1, 'Añadir', 'texto', 5, 'Alta', 3, '2025-03-29', '2025-03-01 08:00:00', 'x'),
       (90, 1, NULL, NULL, NULL, NULL, NULL, NULL, '2025-03-02 08:00:00', NULL)""",
    """INSERT INTO historial_estado_tarea VALUES
       (1, 10, '2025-03-27 18:00:00'), (1, 11, '2025-03-31 09:00:00')""",
    "INSERT INTO columna_kanban VALUES (10, 1, 1), (11, 1, 2)",
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Create an in-memory database with Spark's bundled Derby and return its JDBC URL.

    Derby runs embedded, so no server or port is needed.
    """
    java = spark._jvm.java
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    java.lang.System.setProperty("derby.stream.error.file", str(log_file))
    url = "jdbc:derby:memory:tracker"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in DATABASE_SETUP_SQL:
        connection.createStatement().execute(statement)
    connection.close()
    return url


def test_jdbc_snapshot_is_readable_by_downstream_jobs(spark, database, tmp_path):
    source = JdbcSource(spark, database, partitions=3)
    for table in ("tasks", "transitions"):
        assert source.read(table).select(F.spark_partition_id()).collect() == [
            (0,),
            (2,),
        ]
    take_snapshot(source, str(tmp_path))

    tasks = collect_by_key(read_lifecycle(open_source(spark, str(tmp_path))), "task_id")
    assert tasks[1] == {
        "task_id": 1,
        "project_id": 1,
        "title": "Añadir",
        "description": "texto",
        "assigned_to": 5,
        "priority": "Alta",
        "points": 3,
        "due_date": date(2025, 3, 29),
        "created_at": datetime(2025, 3, 1, 8),
        "started_at": datetime(2025, 3, 27, 18),
        "finished_at": datetime(2025, 3, 31, 9),
        "actual_days": 3,
        "days_late": 2,
        "is_late": 1,
    }
    assert tasks[90]["started_at"] is None


def test_jdbc_source_reports_schema_errors(spark, database):
    layout = {
        **TRACKER_LAYOUT,
        "users": DatabaseTable("cuentas", {"user_id": "id", "user_name": "name"}),
        "board_columns": DatabaseTable(
            "tarea",
            {"column_id": "id", "project_id": "titulo", "column_order": "orden"},
        ),
    }
    with pytest.raises(SourceError) as exc_info:
        JdbcSource(spark, database, layout=layout).check(*BOARD_TABLES)
    assert "column board_columns.project_id is string, not bigint" in str(
        exc_info.value
    )
    assert "column board_columns.column_order is missing" in str(exc_info.value)
    assert "table users" in str(exc_info.value)


def test_folder_snapshot_reports_schema_errors_and_publishes_nothing(spark, tmp_path):
    pq.write_table(pa.table({"user_id": ["1"]}), tmp_path / "users.parquet")
    with pytest.raises(SourceError) as exc_info:
        take_snapshot(FolderSource(spark, tmp_path), str(tmp_path / "snapshot"))
    assert "table tasks is missing" in str(exc_info.value)
    assert "column users.user_id is string, not bigint" in str(exc_info.value)
    assert "column users.user_name is missing" in str(exc_info.value)
    assert not (tmp_path / "snapshot").exists()


def test_snapshot_matches_source_and_replaces_previous_version(
    spark, empty, awkward, tmp_path
):
    column_stats = collect_records(
        take_snapshot(FolderSource(spark, empty), str(tmp_path))
    )
    assert len(column_stats) == 18
    assert all(
        r["row_count"] == r["null_count"] == r["distinct_count"] == 0
        for r in column_stats
    )

    take_snapshot(FolderSource(spark, awkward), str(tmp_path))
    for table in BOARD_TABLES:
        assert_same_rows(
            open_source(spark, str(tmp_path)).read(table), read_rows(awkward, table)
        )


def test_failed_job_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path)
    with publishing(spark, path) as draft:
        draft.details["run"] = "first"
    with pytest.raises(RuntimeError), publishing(spark, path) as draft:
        draft.details["run"] = "broken"
        raise RuntimeError
    assert get_current_version(spark, path).details == {"run": "first"}

    with publishing(spark, path) as draft:
        draft.details["run"] = "second"
    assert get_current_version(spark, path).details == {"run": "second"}


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "table")).is_relative_to(
        get_checkpoint_dir(spark)
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BoardcastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
