"""Tests that streaming results match batch results regardless of batching, replays and restarts."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boardcast.errors import BoardcastError
from boardcast.plans import assignees_sql, streams, streams_sql
from boardcast.sources.folder import FolderSource
from boardcast.sources.versions import resolve_current_folder
from boardcast.streaming import store
from boardcast.streaming.forecasts import monitor_forecasts
from boardcast.streaming.intake import EXTENDED_SERVICE, QUARANTINE, take_in
from boardcast.streaming.moves import track_assignee_history, track_milestones
from boardcast.streaming.runner import StreamSettings
from boardcast.streaming.store import StoreWriter, Table, read_table
from tests.brute_force import PARSERS, read_valid_requests
from tests.comparison import (
    assert_same_rows,
    run_duckdb_query,
    collect_by_key,
    collect_records,
)
from tests.mishaps import run_with_injected_failures
from tests.tables import (
    BOARD_COLUMNS,
    add_file,
    january_datetime,
    move,
    read_rows,
    task,
    write_tables,
)


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (track_milestones, "transitions", streams_sql.TASK_MILESTONES_STREAM),
        (track_assignee_history, "transitions", assignees_sql.ASSIGNEE_SERVING_HISTORY),
        (monitor_forecasts, "task_forecasts", streams_sql.FORECAST_MONITOR_STREAM),
    ],
    ids=["milestones", "history", "monitor"],
)
def test_processing_is_exactly_once_across_restarts(
    spark, awkward, tmp_path, job, table, statement
):
    actual = run_with_injected_failures(spark, awkward, table, job, tmp_path)
    assert_same_rows(actual, run_duckdb_query(awkward, statement))


def compute_expected_intake_counts(folder, service):
    deliveries = read_rows(folder, f"{service}_requests")
    deduplicated = {row["request_id"]: row for row in deliveries}.values()
    delivered_counts, request_counts, valid_counts = (
        Counter(row["received_at"].date() for row in rows)
        for rows in (
            deliveries,
            deduplicated,
            read_valid_requests(folder, service).values(),
        )
    )
    return [
        {
            "service": service,
            "received_date": day,
            "delivered_count": delivered_counts[day],
            "request_count": request_counts[day],
            "valid_count": valid_counts[day],
            "invalid_count": request_counts[day] - valid_counts[day],
        }
        for day in delivered_counts
    ]


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_intake_counts_both_services(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        row
        for service in PARSERS
        for row in compute_expected_intake_counts(folder, service)
    ]
    assert_same_rows(streams.request_intake_stream(spark, folder), expected)


def test_intake_routes_each_request_once_across_restarts(spark, awkward, tmp_path):
    def job(source, path):
        return take_in(source, EXTENDED_SERVICE, path)

    counts_df = run_with_injected_failures(
        spark, awkward, EXTENDED_SERVICE.deliveries, job, tmp_path
    )
    assert_same_rows(counts_df, compute_expected_intake_counts(awkward, "extended"))

    valid_requests = read_valid_requests(awkward, "extended")
    parsed = collect_by_key(
        read_table(spark, str(tmp_path / "stored"), EXTENDED_SERVICE.parsed),
        "request_id",
    )
    assert parsed == {
        key: {"request_id": key, **fields} for key, fields in valid_requests.items()
    }
    quarantine = collect_by_key(
        read_table(spark, str(tmp_path / "stored"), QUARANTINE), "request_id"
    )
    request_bodies = {
        row["request_id"]: row["body"]
        for row in read_rows(awkward, EXTENDED_SERVICE.deliveries)
    }
    assert quarantine.keys() == request_bodies.keys() - valid_requests.keys()
    assert all(
        row["body"] == request_bodies[key] and row["error"]
        for key, row in quarantine.items()
    )


def test_late_arriving_transition_replaces_task_contribution_to_history(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        tasks=[task(1, assigned_to=5)],
        transitions=[move(1, 12, january_datetime(9))],
        board_columns=BOARD_COLUMNS,
    )
    source = FolderSource(spark, folder)
    path = str(tmp_path / "stored")
    assert track_assignee_history(source, path).collect() == [(5, 1, 1.0, 0.0)]
    add_file(
        folder,
        "transitions",
        [move(1, None, january_datetime(1)), move(1, 12, january_datetime(3))],
    )
    assert track_assignee_history(source, path).collect() == [(5, 1, 0.0, 2.0)]


class FailOnTaskReadSource(FolderSource):
    """A source that fails any Spark job that reads a row from the tasks table."""

    def read(self, table):
        df = super().read(table)
        return (
            df.filter(F.assert_true(F.rand() < 0).isNull()) if table == "tasks" else df
        )


@pytest.mark.parametrize("size", [200, 2000])
@pytest.mark.parametrize("job", [track_milestones, track_assignee_history])
def test_single_transition_update_cost_is_independent_of_table_size(
    spark, tmp_path, job, size
):
    folder = write_tables(
        tmp_path,
        tasks=[task(task_id, assigned_to=task_id) for task_id in range(size)],
        transitions=[move(task_id, 12, january_datetime(9)) for task_id in range(size)],
        board_columns=BOARD_COLUMNS,
    )
    path = str(tmp_path / "stored")
    settings = StreamSettings(bucket_ids=100)
    before = set(job(FolderSource(spark, folder), path, settings).collect())
    add_file(folder, "transitions", [move(150, 12, january_datetime(2))])
    after = set(job(FailOnTaskReadSource(spark, folder), path, settings).collect())
    assert [row[0] for row in after - before] == [150] and len(after) == size
    tables = [
        table
        for table in Path(resolve_current_folder(spark, path)).iterdir()
        if table.is_dir()
    ]
    assert {len(pq.read_table(table)) for table in tables} == {100}


def test_task_created_after_first_batch_is_counted(spark, tmp_path):
    folder = write_tables(
        tmp_path, tasks=[task(1, assigned_to=5)], board_columns=BOARD_COLUMNS
    )
    source = FolderSource(spark, folder)
    path = str(tmp_path / "stored")
    assert track_assignee_history(source, path).isEmpty()
    add_file(folder, "tasks", [task(2, assigned_to=6)])
    add_file(
        folder,
        "transitions",
        [move(task_id, 12, january_datetime(9)) for task_id in (1, 2, 3)],
    )
    assert sorted(track_assignee_history(source, path).collect()) == [
        (5, 1, 1, 0),
        (6, 1, 1, 0),
    ]


COUNTS = Table.by_id("counts", "id", "count bigint")


def make_unit_counts_df(spark, *ids):
    return spark.range(1).select(
        F.explode(F.lit(list(ids)).cast("array<long>")).alias("id"),
        F.lit(1).cast("long").alias("count"),
    )


def test_batch_rewrites_only_affected_buckets(spark, tmp_path):
    writer = StoreWriter(
        spark, str(tmp_path), lambda df, update: update.add(COUNTS, df), 100
    )
    writer(make_unit_counts_df(spark, 1, 2, 100, 25_600), 0)
    files_before = set(read_table(spark, str(tmp_path), COUNTS).inputFiles())
    writer(make_unit_counts_df(spark, 2, 3), 1)

    counts_df = read_table(spark, str(tmp_path), COUNTS)
    assert dict(counts_df.collect()) == {1: 1, 2: 2, 3: 1, 100: 1, 25_600: 1}
    assert (len(files_before), len(files_before & set(counts_df.inputFiles()))) == (
        3,
        2,
    )


def test_appends_are_compacted_and_writer_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MOST_PIECES", 2)
    monkeypatch.setattr(store, "KEPT_VERSIONS", 1)

    def create_writer():
        return StoreWriter(
            spark, str(tmp_path), lambda df, update: update.append(COUNTS, df)
        )

    create_writer()(make_unit_counts_df(spark, 0), 0)
    writer = create_writer()
    for batch_id in range(1, 5):
        writer(make_unit_counts_df(spark, batch_id), batch_id)

    assert collect_by_key(read_table(spark, str(tmp_path), COUNTS), "id").keys() == set(
        range(5)
    )
    assert sorted(folder.name[:9] for folder in tmp_path.iterdir()) == [
        "v00000001",
        "v00000005",
    ]


def test_stale_checkpoint_is_rejected(spark, tmp_path):
    writer = StoreWriter(spark, str(tmp_path), lambda df, update: None)
    writer(make_unit_counts_df(spark, 1), 7)
    with pytest.raises(BoardcastError, match="behind"):
        writer(make_unit_counts_df(spark, 1), 0)
    assert collect_records(read_table(spark, str(tmp_path), COUNTS)) == []
