"""Tests for the output files of the export, report, refresh and import jobs."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from boardcast.errors import InsufficientDataError
from boardcast.jobs.export import publish_delivery_report, export_dataset, read_export
from boardcast.jobs.imports import compute_import_durations
from boardcast.jobs.refresh import read_refreshed_dataset, refresh_dataset
from boardcast.jobs.score import publish_logged_responses
from boardcast.operators import dataset
from boardcast.operators.imports import build_import_inputs
from boardcast.plans.dataset_sql import TASK_DATASET_EXPORT
from boardcast.sources.dataset_csv import HEADERS, read_dataset_csv
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import DATASET_COLUMNS
from boardcast.sources.versions import (
    DraftVersion,
    resolve_current_folder,
    get_current_version,
)
from tests.comparison import (
    assert_same_rows,
    run_duckdb_query,
    collect_by_key,
    collect_records,
)
from tests.tables import (
    BOARD_COLUMNS,
    add_file,
    january_datetime,
    move,
    read_rows,
    task,
    write_tables,
)


def read_csv_rows(folder):
    rows = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_export_writes_standard_csv_sorted_by_task_id(
    spark, awkward, as_on_a_cluster, tmp_path
):
    export = export_dataset(FolderSource(spark, awkward), str(tmp_path))
    rows = read_csv_rows(f"{export.folder}/dataset")
    expected = sorted(
        run_duckdb_query(awkward, TASK_DATASET_EXPORT), key=lambda row: row["task_id"]
    )
    for row, expected_row in zip(rows, expected, strict=True):
        finished_at = expected_row["finished_at"]
        assert list(row) == list(DATASET_COLUMNS)
        assert row["task_id"] == str(expected_row["task_id"])
        assert row["title"] == (expected_row["title"] or "")
        assert row["due_date"] == f"{expected_row['due_date']} 00:00:00"
        assert row["finished_at"] == (
            f"{finished_at:%Y-%m-%d %H:%M:%S}" if finished_at else ""
        )

    [status] = read_csv_rows(f"{export.folder}/report/status")
    assignee_ids = [
        int(row["assignee_id"])
        for row in read_csv_rows(f"{export.folder}/report/by_assignee")
    ]
    assert int(status["task_count"]) == len(rows)
    assert len(assignee_ids) > 5 and assignee_ids == sorted(assignee_ids)


def test_rerun_replaces_previous_export(spark, small, tmp_path):
    source = FolderSource(spark, small)
    export_dataset(source, str(tmp_path), limit=9)
    export = export_dataset(source, str(tmp_path), limit=4, language="es")
    assert len(collect_records(read_export(spark, str(tmp_path), "es"))) == 4
    assert tuple(read_csv_rows(f"{export.folder}/dataset")[0]) == HEADERS["es"]


def test_nothing_is_exported_without_due_dates(spark, tmp_path):
    source = FolderSource(spark, write_tables(tmp_path, tasks=[task(1, due_date=None)]))
    with pytest.raises(InsufficientDataError, match="due date"):
        export_dataset(source, str(tmp_path / "export"))
    assert not (tmp_path / "export").exists()


def test_large_limit_selects_same_tasks_as_sorted_limit(spark, small, monkeypatch):
    tasks_df = FolderSource(spark, small).read("tasks")
    expected = collect_records(dataset.limit_tasks_by_id(tasks_df, 40))
    monkeypatch.setattr(dataset, "LARGEST_SORTED_LIMIT", 10)
    assert_same_rows(dataset.limit_tasks_by_id(tasks_df, 40), expected)


@pytest.mark.parametrize("record", ["uno" + "," * 27, "1,too,short"])
def test_csv_read_fails_on_malformed_record(spark, tmp_path, record):
    # The record is corrupted on purpose.
    (tmp_path / "part-0.csv").write_text(",".join(DATASET_COLUMNS) + f"\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_dataset_csv(spark, str(tmp_path)).collect()


def test_csv_read_parses_integers_formatted_as_floats(spark, tmp_path):
    record = {**dict.fromkeys(DATASET_COLUMNS, ""), "task_id": "1", "days_late": "-2.0"}
    (tmp_path / "part-0.csv").write_text(
        f"{','.join(record)}\n{','.join(record.values())}\n"
    )
    assert read_dataset_csv(spark, str(tmp_path)).first().days_late == -2


def test_report_breakdowns_are_empty_without_finished_tasks(spark, tmp_path):
    output = str(tmp_path / "report")
    publish_delivery_report(
        FolderSource(spark, write_tables(tmp_path, tasks=[task(1)])), output
    )
    folder = resolve_current_folder(spark, output)
    assert read_csv_rows(f"{folder}/status")[0]["open_pct"] == "100.0"
    assert read_csv_rows(f"{folder}/delays")[0]["late_pct"] == ""
    assert (
        read_csv_rows(f"{folder}/by_assignee")
        == read_csv_rows(f"{folder}/by_priority")
        == []
    )


def test_each_incremental_load_matches_full_export(spark, awkward, tmp_path):
    moves = read_rows(awkward, "transitions")
    output = str(tmp_path / "stored")
    static_tables = {
        "tasks": read_rows(awkward, "tasks"),
        "board_columns": BOARD_COLUMNS,
    }
    since = datetime.min
    cutoffs = [datetime(2025, 1, 1), datetime(2025, 3, 30), datetime(2026, 1, 1)]
    for load_index, until in enumerate(cutoffs):
        cumulative_moves = [row for row in moves if row["logged_at"] < until]
        new_moves = [row for row in cumulative_moves if row["logged_at"] >= since]
        full_folder = write_tables(
            tmp_path / f"whole-{load_index}",
            transitions=cumulative_moves,
            **static_tables,
        )
        incremental_folder = write_tables(
            tmp_path / f"new-{load_index}", transitions=new_moves, **static_tables
        )
        refreshed_df = refresh_dataset(
            FolderSource(spark, incremental_folder), output, until
        )
        assert_same_rows(
            refreshed_df.select(*DATASET_COLUMNS),
            run_duckdb_query(full_folder, TASK_DATASET_EXPORT),
        )
        since = until


def test_refresh_recovers_from_failed_publish_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    tasks = [task(1), task(2)]
    moves = [move(1, 12, january_datetime(9)), move(2, 10, january_datetime(9))]
    folder = write_tables(
        tmp_path, tasks=tasks, transitions=moves, board_columns=BOARD_COLUMNS
    )
    source = FolderSource(spark, folder)
    output = str(tmp_path / "stored")
    first_load = collect_records(refresh_dataset(source, output))
    add_file(
        folder,
        "transitions",
        [move(1, 12, january_datetime(2), logged_at=january_datetime(9))],
    )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(DraftVersion, "publish")
        refresh_dataset(source, output, january_datetime(20))
    assert_same_rows(read_refreshed_dataset(spark, output), first_load)

    second_load = collect_by_key(
        refresh_dataset(source, output, january_datetime(20)), "task_id"
    )
    assert (second_load[1]["is_late"], second_load[1]["settled_load"]) == (0, 2)
    assert (
        first_load[0]["late_rate"],
        second_load[2]["late_rate"],
        second_load[2]["settled_load"],
    ) == (1, 0, 1)
    assert (
        collect_by_key(refresh_dataset(source, output, january_datetime(20)), "task_id")
        == second_load
    )
    assert get_current_version(spark, output).number == 2


def test_refresh_includes_backdated_move(spark, tmp_path, caplog):
    moves = [move(1, 10, january_datetime(2)), move(2, 12, january_datetime(20))]
    folder = write_tables(
        tmp_path,
        tasks=[task(1), task(2)],
        transitions=moves,
        board_columns=BOARD_COLUMNS,
    )
    source = FolderSource(spark, folder)
    output = str(tmp_path / "stored")
    refresh_dataset(source, output)
    add_file(folder, "transitions", [move(2, 10, january_datetime(21))])
    refresh_dataset(source, output)
    assert "whole log" not in caplog.text
    add_file(folder, "transitions", [move(1, 12, january_datetime(9))])
    refreshed_df = refresh_dataset(source, output).select(*DATASET_COLUMNS)
    assert_same_rows(refreshed_df, run_duckdb_query(folder, TASK_DATASET_EXPORT))
    assert "whole log" in caplog.text


def test_imports_handle_missing_columns_and_empty_input(spark):
    assignees_df = spark.createDataFrame([(-1, 0)], "assignee_id long, user_index int")
    minimal_df = spark.createDataFrame(
        [(1, "2.5")], "import_id long, points_text string"
    )
    [row] = collect_records(build_import_inputs(minimal_df, assignees_df))
    assert list(row.values()) == [1, -1, 2.5, 2.5, 0, 0, 0, 0, 0]
    empty_df = build_import_inputs(minimal_df.limit(0), assignees_df)
    assert empty_df.columns == list(row) and empty_df.isEmpty()


def test_unparseable_import_dates_are_quarantined_with_column_names(spark, tmp_path):
    rows = [
        {"import_id": 1, "created_text": "2025-03-04"},
        {"import_id": 2, "start_text": "pendiente", "due_text": "2025-02-30"},
    ]
    output = str(tmp_path / "dated")
    source = FolderSource(spark, write_tables(tmp_path, task_imports=rows))
    compute_import_durations(source.read("task_imports"), output)
    [quarantined] = collect_records(
        spark.read.parquet(f"{resolve_current_folder(spark, output)}/quarantine")
    )
    assert quarantined["start_text"] == "pendiente"
    assert quarantined["error"] == "unreadable date in start_text, due_text"


def test_json_responses_omit_only_the_two_optional_keys(spark, tmp_path):
    slots = [
        (1, 0, None, 0.9),
        (2, 0, 5, 0.4),
        (2, 1, 6, 0.3),
        (3, 0, 5, 0.45),
        (3, 1, 6, 0.3),
    ]
    columns = (
        "call_id",
        "slot",
        "assignee_id",
        "logged_risk",
        "logged_effort",
        "scored_at",
    )
    forecasts = [
        dict(zip(columns, (*slot, 2.5, january_datetime(1)))) for slot in slots
    ]
    source = FolderSource(spark, write_tables(tmp_path, candidate_forecasts=forecasts))
    publish_logged_responses(source.read("candidate_forecasts"), str(tmp_path / "out"))

    lines = (
        line
        for part_file in tmp_path.glob("out/*/responses/part-*")
        for line in part_file.open()
    )
    responses = {
        response.pop("call_id"): response for response in map(json.loads, lines)
    }
    assert responses[1] == {
        "for_user": {
            "asignado_id": None,
            "risk": 0.9,
            "effort_days": 2.5,
            "suggested_due_date": "2025-01-03",
            "suggestion": "reasignar",
        }
    }
    assert list(responses[2]) == ["for_user", "candidates"]
    assert responses[3]["recommend_reassign_to"] == 6
