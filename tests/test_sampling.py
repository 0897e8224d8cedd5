"""Tests for the stratified train/test split and calibration folds."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardcast.operators import sampling
from boardcast.operators.ordering import with_row_number
from boardcast.operators.sampling import (
    TEST_FRACTION,
    ClassBalance,
    stratified_sample,
    split_train_test,
    stratified_split,
)
from boardcast.plans import training_data, training_data_sql
from tests.comparison import (
    assert_same_rows,
    run_duckdb_query,
    get_executed_plan,
    collect_by_key,
    collect_records,
)


def labels(spark, on_time, late):
    return spark.range(on_time + late).select(
        F.col("id").alias("task_id"), (F.col("id") < late).cast("int").alias("is_late")
    )


def assert_balanced_folds(rows, fold_count):
    for label_values in ({0}, {1}, {0, 1}):
        sizes = Counter(row["fold"] for row in rows if row["is_late"] in label_values)
        assert sizes.keys() <= set(range(fold_count))
        assert (
            max(sizes.values(), default=0) - min(sizes[f] for f in range(fold_count))
            <= 1
        )


def test_holdout_counts_are_exact_for_any_class_sizes():
    for on_time in range(40):
        for late in range(not on_time, 40):
            test_balance = ClassBalance(on_time, late).share(TEST_FRACTION)
            assert test_balance.total == math.ceil((on_time + late) / 5)
            assert (
                abs(test_balance.late - test_balance.total * late / (on_time + late))
                < 1
            )
            assert (
                0 <= test_balance.late <= late and 0 <= test_balance.on_time <= on_time
            )


def test_fold_count_depends_on_smallest_nonempty_class():
    sizes = [(50, 1), (3, 50), (50, 50), (0, 4), (9, 0), (0, 0)]
    assert [ClassBalance(*pair).fold_count for pair in sizes] == [2, 3, 5, 4, 5, 2]


@pytest.mark.parametrize(
    "on_time, late", [(0, 0), (1, 0), (0, 11), (13, 4), (702, 299)]
)
def test_split_and_folds_are_exact(spark, as_on_a_cluster, on_time, late):
    split = stratified_split(labels(spark, on_time, late))
    rows = collect_records(split.rows)
    expected = split.balance.share(TEST_FRACTION)
    test_counts = Counter(row["is_late"] for row in rows if row["split"] == "test")
    assert len(rows) == on_time + late
    assert (test_counts[0], test_counts[1]) == (expected.on_time, expected.late)
    assert_balanced_folds(
        [r for r in rows if r["split"] == "train"], split.train_balance.fold_count
    )


def test_split_depends_only_on_seed(spark, configure):
    df = labels(spark, 300, 100)
    baseline = collect_records(stratified_split(df).rows)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert_same_rows(
        stratified_split(df.orderBy(F.desc("task_id")).repartition(3)).rows, baseline
    )
    assert collect_by_key(stratified_split(df, seed=1).rows, "task_id") != {
        row["task_id"]: row for row in baseline
    }


@pytest.mark.parametrize("on_time, late", [(0, 0), (9, 1), (702, 299)])
def test_split_train_test_matches_stratified_split_without_shuffle(
    spark, on_time, late
):
    df = labels(spark, on_time, late)
    split = split_train_test(df)
    assert_same_rows(split.rows, stratified_split(df).rows.drop("fold"))
    assert "Exchange" not in get_executed_plan(split.rows)


def test_only_ids_near_split_boundary_are_sorted(spark, monkeypatch):
    df = labels(spark, 30_000, 10_000)
    sorted_counts = []
    expected = stratified_split(df).rows.drop("fold")

    def with_row_number_spy(input_df, *args):
        sorted_counts.append(input_df.count())
        return with_row_number(input_df, *args)

    monkeypatch.setattr(sampling, "with_row_number", with_row_number_spy)
    assert_same_rows(split_train_test(df).rows, expected)
    assert sum(sorted_counts) < 400


def test_stratified_sample_preserves_class_proportions(spark):
    df = labels(spark, 900, 100)
    balance = ClassBalance(900, 100)
    assert ClassBalance.of(stratified_sample(df, balance, 50)) == ClassBalance(45, 5)
    assert stratified_sample(df, balance, 1000) is df


def test_sample_tasks_are_evenly_distributed_across_splits_and_folds(spark, medium):
    expected = run_duckdb_query(medium, training_data_sql.BALANCED_CLASS_WEIGHTS)
    split = collect_records(training_data.stratified_holdout_split(spark, medium))
    folds = collect_records(training_data.calibration_folds(spark, medium))
    for rows in (split, folds):
        assert sorted((r["task_id"], r["is_late"]) for r in rows) == sorted(
            (r["task_id"], r["is_late"]) for r in expected
        )
    median_id = statistics.median(row["task_id"] for row in split)
    in_lower_half = [
        row["task_id"] < median_id for row in split if row["split"] == "test"
    ]
    assert 0.42 < statistics.mean(in_lower_half) < 0.58
    assert {row["fold_count"] for row in folds} == {5}
    assert_balanced_folds(folds, 5)
