"""Data profiling and integrity checks for the board tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions.numbers import zero_if_null
from boardcast.operators.audits import with_user
from boardcast.operators.joins import lookup_join, salted_join
from boardcast.operators.lifecycle import count_board_columns


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, in one scan per table."""

    def build_column_stats(table_name: str, column: str) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )

    table_stats = (
        df.agg(
            F.array(*(build_column_stats(name, column) for column in df.columns)).alias(
                "columns"
            )
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, table_stats).select(F.inline("columns"))


def _run_checks(
    df: DataFrame, checked_count: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named check, given aggregates that count checked records and violations."""
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            zero_if_null(checked_count).alias("checked_count"),
            zero_if_null(violation_count).alias("found_count"),
        )
        for name, violation_count in checks.items()
    )
    return df.agg(F.array(*results).alias("checks")).select(F.inline("checks"))


def _check_transitions(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame
) -> DataFrame:
    column_lookup = board_columns.select(
        F.col("column_id").alias("to_column_id"), F.col("project_id").alias("board")
    )
    joined_df = salted_join(
        lookup_join(transitions, column_lookup, "to_column_id"), tasks, "task_id"
    )
    checks = {
        "move_unknown_task": F.count_if(F.col("project_id").isNull()),
        "move_unknown_column": F.count_if(F.col("board").isNull()),
        "move_other_board": F.count_if(F.col("board") != F.col("project_id")),
        "move_before_creation": F.count_if(F.col("changed_at") < F.col("created_at")),
    }
    key_counts = transitions.groupBy("task_id", "to_column_id", "changed_at").count()
    duplicate_report = _run_checks(
        key_counts, F.sum("count"), {"move_repeated": F.sum(F.col("count") - 1)}
    )
    return _run_checks(joined_df, F.count("*"), checks).unionByName(duplicate_report)


def _check_tasks(
    tasks: DataFrame, transitions: DataFrame, boards: DataFrame, users: DataFrame
) -> DataFrame:
    transition_counts = transitions.groupBy("task_id").agg(
        F.count("*").alias("move_count")
    )
    tasks = with_user(lookup_join(tasks, boards, "project_id"), users, "assigned_to")
    tasks = tasks.join(transition_counts, "task_id", "left")
    checks = {
        "task_unknown_assignee": F.count_if(
            F.col("assigned_to").isNotNull() & ~F.col("in_users")
        ),
        "task_without_board": F.count_if(F.col("final_count").isNull()),
        "task_without_moves": F.count_if(F.col("move_count").isNull()),
    }
    return _run_checks(tasks, F.count("*"), checks)


def build_integrity_report(
    tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame, users: DataFrame
) -> DataFrame:
    """Count referential integrity violations and anomalies that silently alter milestones and labels."""
    boards = count_board_columns(board_columns)
    board_checks = {"board_tied_final": F.count_if(F.col("final_count") > 1)}
    return (
        _check_transitions(tasks, transitions, board_columns)
        .unionByName(_check_tasks(tasks, transitions, boards, users))
        .unionByName(_run_checks(boards, F.count("*"), board_checks))
    )
