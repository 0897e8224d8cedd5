"""Sharing out work that costs far more per row than its bytes suggest."""

import math

from pyspark.sql import DataFrame

from boardcast.sources.scratch import checkpoint_rows

# The fewest rows worth a task of their own, and the most that one task should be given.
TRAINING_ROWS_PER_TASK = (4_000, 20_000)
SCORING_ROWS_PER_TASK = (1_000, 200_000)
TRAINING_ROWS_PER_BLOCK = (10_000, 250_000)
# A model depends on how its rows were partitioned, so that must not depend on the cluster.
TRAINING_TASKS = 8


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _choose_partition_count(
    wanted: int, row_count: int, rows_per_task: tuple[int, int]
) -> int:
    fewest, most = rows_per_task
    return max(2, min(wanted, row_count // fewest), math.ceil(row_count / most))


def block_count(row_count: int) -> int:
    """Into how many blocks of arrays, each one task's work in a pass, to pack training rows."""
    return _choose_partition_count(TRAINING_TASKS, row_count, TRAINING_ROWS_PER_BLOCK)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Give every core a share of the rows, unless they already lie in enough partitions.

    Meant for files and checkpoints, whose partitions can be counted without running anything.
    """
    return (
        rows
        if rows.rdd.getNumPartitions() >= _get_default_parallelism(rows)
        else rows.repartition(_get_default_parallelism(rows))
    )


def repartition_for_scoring(rows: DataFrame) -> DataFrame:
    """Deal the rows evenly into tasks of bounded length, however unevenly they arose."""
    rows = checkpoint_rows(rows)
    return rows.repartition(
        _choose_partition_count(
            _get_default_parallelism(rows), rows.count(), SCORING_ROWS_PER_TASK
        )
    )


def repartition_for_training(
    rows: DataFrame, row_count: int, *order_by: str
) -> DataFrame:
    """Checkpoint the rows in even partitions of bounded size and in a fixed order.

    Training makes hundreds of passes, so each must start from a short lineage that survives a
    lost executor. Seeded draws depend on a row's place, so fixing it makes training repeatable.
    The ``order_by`` columns sort the rows ahead of ``task_id`` and are then dropped.
    """
    tasks = _choose_partition_count(TRAINING_TASKS, row_count, TRAINING_ROWS_PER_TASK)
    shared_out = rows.repartition(tasks, "task_id")
    return checkpoint_rows(
        shared_out.sortWithinPartitions(*order_by, "task_id").drop(*order_by)
    )
