"""Versioned Parquet tables for streaming output, updated exactly once per micro-batch.

Plain Parquet cannot be updated in place, so each table is partitioned into buckets by key. A batch
writes the buckets it changes to a new version directory, and publishing that version records the
current location of every bucket. All of a stream's tables are therefore committed atomically, and
a batch reads and rewrites only the buckets that its keys fall in.
"""

from collections import deque
from collections.abc import Callable, Iterable
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.errors import BoardcastError
from boardcast.sources import files
from boardcast.sources.scratch import checkpoint_rows, passing_scratch
from boardcast.sources.versions import DraftVersion, get_current_version

# Each bucket covers a fixed range of this many ids, regardless of table size. Ids are assigned
# sequentially, so a batch usually touches only a few buckets.
DEFAULT_IDS_PER_BUCKET = 2**14
# A bucket spread across this many version directories is compacted on the next append.
MOST_PIECES = 16
# Superseded files are retained for this many batches so that in-flight reads can finish.
KEPT_VERSIONS = 20

# Maps table name -> bucket -> version directories that contain the bucket's rows.
Layout = dict[str, dict[str, list[str]]]


@dataclass(frozen=True)
class Table:
    """A stored table, partitioned by the SQL expression ``bucket`` or, if unset, by id range."""

    name: str
    schema: str
    key: tuple[str, ...]
    bucket: str | None = None

    @classmethod
    def by_id(cls, name: str, id_column: str, other_columns: str) -> "Table":
        """Define a table keyed by a single numeric id column."""
        return cls(name, f"{id_column} bigint, {other_columns}", (id_column,))


def _read(
    spark: SparkSession, path: str, layout: Layout, table: Table, buckets: Iterable[str]
) -> DataFrame:
    bucket_paths = [
        f"{path}/{version}/{table.name}/bucket={bucket}"
        for bucket in buckets
        for version in layout[table.name][bucket]
    ]
    rows = spark.read.schema(table.schema).parquet(*bucket_paths)
    return rows if bucket_paths else rows.limit(0)


def _load_current_state(
    spark: SparkSession, path: str, bucket_ids: int = DEFAULT_IDS_PER_BUCKET
) -> dict:
    version = get_current_version(spark, path)
    if version and "bucket_ids" not in version.details:
        raise BoardcastError(
            f"{path} holds something other than a stream's tables in id ranges"
        )
    return (
        version.details
        if version
        else {"batch_id": -1, "bucket_ids": bucket_ids, "layout": {}}
    )


def has_table(spark: SparkSession, path: str, table: Table) -> bool:
    """Return whether a stream has committed a batch for this table at ``path``."""
    return table.name in _load_current_state(spark, path)["layout"]


def read_table(
    spark: SparkSession, path: str, table: Table, near: DataFrame | None = None
) -> DataFrame:
    """Read a table at ``path`` as of the last committed batch; see :meth:`BatchUpdate.read`."""
    return BatchUpdate(spark, path, "", _load_current_state(spark, path)).read(
        table, near
    )


class BatchUpdate:
    """One micro-batch's changes. Each table may be written once, and reads see those writes."""

    def __init__(self, spark: SparkSession, path: str, name: str, state: dict):
        self._spark = spark
        self._path = path
        self._name = name
        self._bucket_ids = state["bucket_ids"]
        self.layout: Layout = deepcopy(state["layout"])
        self.is_first = state["batch_id"] < 0

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the keys of ``near`` fall in."""
        buckets = self._pieces(table) if near is None else self._touched(table, near)
        return self._read(table, buckets)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows whose keys are new, compacting any fragmented buckets."""
        buckets_to_compact = [
            bucket
            for bucket, versions in self._pieces(table).items()
            if len(versions) >= MOST_PIECES
        ]
        self._write(
            table,
            self._read(table, buckets_to_compact).unionByName(rows),
            replacing=buckets_to_compact,
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert the rows, replacing any stored rows with the same key."""
        rows, affected_buckets = self._prepare(table, rows)
        unchanged_rows = self._read(table, affected_buckets).join(
            rows, list(table.key), "left_anti"
        )
        self._write(table, unchanged_rows.unionByName(rows), replacing=affected_buckets)

    def add(self, table: Table, rows: DataFrame) -> None:
        """Merge the rows into the table by key, summing the non-key columns."""
        rows, affected_buckets = self._prepare(table, rows)
        sum_exprs = [
            F.sum(column).alias(column)
            for column in rows.columns
            if column not in table.key
        ]
        totals = (
            self._read(table, affected_buckets)
            .unionByName(rows)
            .groupBy(*table.key)
            .agg(*sum_exprs)
        )
        self._write(table, totals, replacing=affected_buckets)

    def _prepare(self, table: Table, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows, checkpointed if they will be read twice, and the affected buckets."""
        rows = checkpoint_rows(rows) if self._pieces(table) else rows
        return rows, self._touched(table, rows)

    def _pieces(self, table: Table) -> dict[str, list[str]]:
        return self.layout.setdefault(table.name, {})

    def _bucket(self, table: Table) -> Column:
        return F.expr(table.bucket or f"{table.key[0]} div {self._bucket_ids}").alias(
            "bucket"
        )

    def _read(self, table: Table, buckets: Iterable[str]) -> DataFrame:
        return _read(self._spark, self._path, self.layout, table, buckets)

    def _touched(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the existing buckets that the rows' keys fall in."""
        if not self._pieces(table):
            return []
        input_buckets = {
            str(row.bucket)
            for row in rows.select(self._bucket(table)).distinct().collect()
        }
        return sorted(input_buckets & self._pieces(table).keys())

    def _write(self, table: Table, rows: DataFrame, replacing: Iterable[str]) -> None:
        output_path = f"{self._path}/{self._name}/{table.name}"
        # Rebalance to size write tasks by data volume: small buckets share one, large ones split.
        bucketed_rows = rows.select("*", self._bucket(table)).hint(
            "rebalance", "bucket"
        )
        bucketed_rows.write.partitionBy("bucket").parquet(output_path)
        versions_by_bucket = self._pieces(table)
        for bucket in replacing:
            del versions_by_bucket[bucket]
        for name in files.list_child_names(self._spark, output_path):
            if name.startswith("bucket="):
                versions_by_bucket.setdefault(name.removeprefix("bucket="), []).append(
                    self._name
                )


class StoreWriter:
    """An idempotent ``foreachBatch`` sink that applies micro-batches to the tables at ``path``.

    ``bucket_ids`` takes effect when the tables are first created and cannot be changed afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        apply: Callable[[DataFrame, BatchUpdate], None],
        bucket_ids: int = DEFAULT_IDS_PER_BUCKET,
    ):
        self._spark = spark
        self._path = path
        self._apply = apply
        self._version = get_current_version(spark, path)
        self._state = _load_current_state(spark, path, bucket_ids)
        self._written: dict[str, DraftVersion] = {}
        self._recently_needed: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id < self._state["batch_id"]:
            raise BoardcastError(
                f"the stream's checkpoint is behind its tables in {self._path}"
            )
        if batch_id == self._state["batch_id"]:
            # The query stopped after this batch was published but before Spark committed it.
            # Stateful operators still have to process the replayed rows.
            rows.write.format("noop").mode("append").save()
            return
        draft = DraftVersion(self._spark, self._path, self._version)
        update = BatchUpdate(self._spark, self._path, draft.name, self._state)
        with passing_scratch(self._spark):
            self._apply(rows, update)
        draft.details.update(self._state, batch_id=batch_id, layout=update.layout)
        self._version = draft.publish()
        self._state = draft.details
        self._remove_superseded(draft, update.layout)

    def _remove_superseded(self, latest_version: DraftVersion, layout: Layout) -> None:
        """Delete the versions written by this run that no recent version references."""
        bucket_versions = (
            versions
            for table_layout in layout.values()
            for versions in table_layout.values()
        )
        self._written[latest_version.name] = latest_version
        self._recently_needed.append({latest_version.name}.union(*bucket_versions))
        for name in self._written.keys() - set().union(*self._recently_needed):
            self._written.pop(name).remove()
