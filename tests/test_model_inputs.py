"""Test that the models use every feature, however rare, and depend only on their inputs."""

from unittest.mock import PropertyMock, patch

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from boardcast.models.basic import BasicModel, BoostingSettings
from boardcast.models.effort import NetworkSettings
from boardcast.models.forest import ForestSettings, ForestTrainer
from boardcast.models.training import prepare_extended, train_extended
from boardcast.operators.extended_features import (
    FEATURE_NAMES,
    build_assignee_index,
    encode,
)
from boardcast.operators.sampling import (
    ClassBalance,
    assign_folds,
    held_out,
    stratified_split,
)
from tests.comparison import assert_same_rows, collect_by_key


def task_id():
    return F.col("task_id")


def make_finished_tasks(spark, count):
    return (
        spark.range(count)
        .toDF("task_id")
        .withColumns(
            {
                "assignee_id": task_id() % 300,
                "priority": F.lit("Alta"),
                "points": task_id() % 7,
                "estimated_days": task_id() % 7 * 1.0,
                "text_length": task_id() % 11,
                "actual_days": task_id() % 5 * 1.0,
                "is_late": (F.hash(task_id()) % 3 == 0).cast("int"),
            }
        )
    )


def test_rare_term_and_priority_affect_basic_risk(spark):
    tasks_df = make_finished_tasks(spark, 4000).withColumns(
        {
            "assignee_id": F.lit(1),
            "priority": F.when(task_id() < 12, "rara").otherwise(
                F.when(task_id() % 2 == 0, "").otherwise("Alta")
            ),
            "days_to_due": F.lit(0),
            "full_text": F.when(task_id().between(12, 23), "comun raro").otherwise(
                "comun"
            ),
            "is_late": (task_id() < 24).cast("int"),
        }
    )
    model = BasicModel.fit(
        tasks_df, ClassBalance.of(tasks_df), BoostingSettings(trees=3)
    )
    assert model.classifier.numFeatures == 3 + 3 + 2
    assert (
        model.score(tasks_df)
        .filter((F.col("risk") > 0.5) != (task_id() < 24))
        .isEmpty()
    )


def test_rare_assignee_affects_extended_risk(spark):
    tasks_df = make_finished_tasks(spark, 3000).withColumn(
        "is_late", ((task_id() % 300 == 299) | (task_id() % 7 == 0)).cast("int")
    )
    assignee_index = build_assignee_index(tasks_df)
    split = assign_folds(
        encode(tasks_df, assignee_index).withColumn("late_rate", F.lit(0.0))
    )
    model = ForestTrainer(split, assignee_index, ForestSettings(trees=60)).plain()
    assert model.forests[0].numFeatures == len(FEATURE_NAMES) + 300
    mean_risk_df = (
        model.score(split.rows.filter(task_id() % 7 > 0))
        .groupBy("assignee_id")
        .avg("risk")
    )
    *other_risks, rare_risk = (risk for _, risk in sorted(mean_risk_df.collect()))
    assert rare_risk > max(other_risks) + 0.05
    assert model.importances()[len(FEATURE_NAMES) + 299] > 0


def test_predictions_are_independent_of_parallelism(spark, configure):
    def train_and_predict(num_cores):
        configure({"spark.sql.shuffle.partitions": str(num_cores)})
        with patch.object(
            SparkContext, "defaultParallelism", PropertyMock(return_value=num_cores)
        ):
            tasks_df = make_finished_tasks(spark, 16_000).repartition(num_cores)
            settings = ForestSettings(trees=4, depth=4), NetworkSettings(most_passes=2)
            return train_extended(tasks_df, *settings).predictions

    assert_same_rows(train_and_predict(2), train_and_predict(7))


@pytest.mark.parametrize("history_from_train", [False, True])
def test_holdout_duration_leaks_into_features_only_with_full_history(
    spark, history_from_train
):
    def collect_features(df):
        split, _ = prepare_extended(stratified_split(df), history_from_train)
        return collect_by_key(split.rows.select("task_id", *FEATURE_NAMES), "task_id")

    tasks_df = make_finished_tasks(spark, 900)
    holdout_id = held_out(stratified_split(tasks_df).rows).first().task_id
    inflated_days = F.when(task_id() == holdout_id, 99.0).otherwise(
        F.col("actual_days")
    )
    assert (
        collect_features(tasks_df)
        == collect_features(tasks_df.withColumn("actual_days", inflated_days))
    ) == history_from_train
