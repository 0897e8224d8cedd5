"""Test where the jobs' lifecycle definitions differ, using one board with hand-computed results."""

import pytest

from boardcast.jobs.audit import audit_board
from boardcast.plans import assignees, audits, boards, training_data
from boardcast.sources.folder import FolderSource
from tests.comparison import assert_same_rows, get_executed_plan, collect_by_key
from tests.tables import BOARD_COLUMNS, january_datetime, move, task, write_tables

TASKS = [
    *(task(task_id, assigned_to=1) for task_id in (1, 2, 3)),
    *(task(task_id, assigned_to=2) for task_id in (4, 5)),
    task(6, project_id=2),
    task(7, assigned_to=99),
    task(8, assigned_to=1, due_date=None),
]
TRANSITION_SCENARIOS = {
    "finished on the due day": (1, [(10, 1, 18), (12, 3, 9)]),
    "finished at the next midnight": (2, [(10, 1, 9), (12, 4, 0)]),
    "reopened": (3, [(10, 1, 9), (12, 2, 9), (11, 3, 9), (12, 9, 9)]),
    "still open": (5, [(10, 1, 9)]),
    "finished in a tied last column": (6, [(22, 2, 9)]),
    "finished on another board": (7, [(10, 1, 9), (21, 6, 9)]),
    "finished without a due date": (8, [(10, 1, 9), (12, 5, 9)]),
}
TRANSITIONS = [
    move(task_id, column_id, january_datetime(day, hour))
    for task_id, steps in TRANSITION_SCENARIOS.values()
    for column_id, day, hour in steps
]


def write_board(folder, transitions):
    users = [{"user_id": 1, "user_name": "Ana"}, {"user_id": 2, "user_name": "Beto"}]
    return write_tables(
        folder,
        tasks=TASKS,
        transitions=transitions,
        board_columns=BOARD_COLUMNS,
        users=users,
    )


@pytest.fixture(scope="module")
def board(tmp_path_factory):
    return write_board(tmp_path_factory.mktemp("board"), TRANSITIONS)


def collect_columns_by_key(df, key, *columns):
    return {
        k: tuple(row[column] for column in columns)
        for k, row in collect_by_key(df, key).items()
    }


def test_task_audit_outcomes(spark, board):
    actual = collect_columns_by_key(
        audits.task_audit(spark, board), "task_id", "user_name", "is_late", "days_late"
    )
    assert actual == {
        1: ("Ana", 0, 0),
        2: ("Ana", 1, 1),
        3: ("Ana", 0, -1),
        4: ("Beto", None, None),
        5: ("Beto", None, None),
        6: (None, 0, -1),
        7: (None, 1, 3),
        8: ("Ana", None, None),
    }


def test_basic_training_set_counts_only_own_board_and_known_users(spark, board):
    training_df = training_data.basic_training_set(spark, board)
    assert collect_columns_by_key(
        training_df, "task_id", "is_late", "days_to_due", "assignee_id"
    ) == {
        1: (0, -1, 1),
        2: (1, -1, 1),
        3: (0, 0, 1),
        4: (0, 0, 2),
        5: (0, 0, 2),
        6: (0, 0, -1),
        7: (0, 0, -1),
    }


def test_serving_history_includes_tasks_without_due_date(spark, board):
    gaps = collect_by_key(
        assignees.training_serving_history_gap(spark, board), "assignee_id"
    )
    assert list(gaps[1].values()) == [1, 3, 1 / 3, 4 / 3, 4, 0.25, 2.0, True]
    assert list(gaps[-1].values()) == [-1, 1, 0, 0, 0, 0, 0, True]
    assert gaps.keys() == {-1, 1, 99}


def test_audits_report_label_disagreements_and_reopened_tasks(spark, board):
    assert collect_columns_by_key(
        audits.label_disagreements(spark, board), "task_id", "reason"
    ) == {
        4: ("overdue_open",),
        5: ("overdue_open",),
        7: ("other_board",),
    }
    reopened_df = audits.reopened_task_audit(spark, board)
    assert collect_columns_by_key(
        reopened_df, "task_id", "still_open", "is_late", "is_late_by_last"
    ) == {3: (False, 0, 1)}


def test_milestones_are_unaffected_by_duplicate_or_reordered_transitions(
    spark, board, tmp_path
):
    reordered_board = write_board(tmp_path, TRANSITIONS[::-1] + TRANSITIONS)
    assert_same_rows(
        boards.task_milestones(spark, reordered_board),
        boards.task_milestones(spark, board),
    )


def test_audit_filters_by_task_and_assignee_ids(spark, board, tmp_path):
    tables = audit_board(
        FolderSource(spark, board), str(tmp_path), [2, 4], assignee_ids=[99]
    )
    assert collect_by_key(tables["tasks"], "task_id").keys() == {2, 4}
    assert collect_by_key(tables["assignee_tasks"], "task_id").keys() == {7}
    assert collect_columns_by_key(
        tables["delay_ranking"], "assignee_id", "delay_rank"
    ) == {99: (1,), 1: (2,)}


def test_task_id_filter_is_pushed_down_to_task_and_transition_scans(spark, board):
    plan = get_executed_plan(audits.task_audit(spark, board, task_ids=[2, 4]))
    assert plan.count("In(task_id, [2,4])") == 2


def test_serving_history_prunes_unused_columns(spark, board):
    plan = get_executed_plan(assignees.assignee_serving_history(spark, board))
    assert "title" not in plan and "logged_at" not in plan
