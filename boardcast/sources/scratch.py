"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boardcast.errors import BoardcastError
from boardcast.sources.files import ManagedFolder

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_lock = threading.RLock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share this machine's disk, may leave it unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if not sc.getCheckpointDir():
            if not configured_dir and not sc.master.startswith("local"):
                raise BoardcastError(
                    "set spark.checkpoint.dir to a folder that executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="boardcast-"))
    return configured_dir or sc.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = ManagedFolder(
                spark, f"{checkpoint_dir}/boardcast-{uuid4().hex}"
            )
            _application_folders[key].remove_on_exit()
    return _application_folders[key].path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under :func:`get_scratch_root`."""
    return f"{_scoped_scratch_folder.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the scratch tables that this thread creates to the block, deleting them on exit."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "passing"))
    token = _scoped_scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to compute it once and truncate its lineage.

    Best for narrow DataFrames that are read in full.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame as Parquet, to a scratch path by default, and read it back.

    Best for wide DataFrames, since downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
