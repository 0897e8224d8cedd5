"""Test the effort network's numerical correctness and distributed training."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardcast.models import effort
from boardcast.models.effort import EffortModel, NetworkSettings, Scaling, _Trainer
from boardcast.models.network import Network, _Adam, iter_shuffled_batches
from boardcast.sources.scratch import get_checkpoint_dir
from tests import costs
from tests.comparison import collect_records

NETWORK = Network(widths=(3, 5, 4, 1))


def predict(weights, inputs, flag_indices):
    layers, flag_weights = NETWORK.parts(weights)
    return NETWORK.predict(layers, inputs, flag_weights[flag_indices])


@pytest.fixture
def example():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=len(NETWORK.initial_weights(flag_count=4, seed=0)))
    return (
        weights,
        rng.normal(size=(50, 3)),
        rng.integers(0, 3, 50),
        rng.normal(size=50),
    )


def test_weight_update_opposes_numerical_gradient(example):
    weights, inputs, flag_indices, targets = example

    def compute_loss(params):
        return np.square(predict(params, inputs, flag_indices) - targets).sum()

    perturbations = np.eye(len(weights)) * 1e-6
    gradient = np.array(
        [
            compute_loss(weights + delta) - compute_loss(weights - delta)
            for delta in perturbations
        ]
    )
    trained_weights, squared_error = NETWORK.train(
        weights, [(inputs, flag_indices, targets)], rate=0.01
    )
    assert squared_error == pytest.approx(compute_loss(weights))
    assert (np.sign(weights - trained_weights) == np.sign(gradient)).all()


def test_batch_and_single_row_predictions_are_identical(example):
    weights, inputs, flag_indices, _ = example
    batch_predictions = predict(weights, inputs, flag_indices)
    row_predictions = [
        predict(weights, inputs[[i]], flag_indices[[i]])[0] for i in range(50)
    ]
    assert batch_predictions.tolist() == row_predictions


def test_updates_only_flag_weights_present_in_batch(example):
    weights, *batch = example
    trained_weights, _ = NETWORK.train(weights, [batch], rate=0.01)
    assert NETWORK.parts(trained_weights - weights)[1].any(axis=1).tolist() == [
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("sizes", [(50, 32, 41), (17, 1)])
def test_vectorized_shard_training_matches_independent_training(example, sizes):
    weights, inputs, flag_indices, targets = example
    layers, flag_weights = NETWORK.parts(weights)

    def train_shard(size):
        permutation = np.random.default_rng([7]).permutation(size)
        batch_indices = np.split(permutation, range(8, size, 8))
        batches = [
            (inputs[idx], flag_indices[idx], targets[idx]) for idx in batch_indices
        ]
        trained_weights, error = NETWORK.train(weights, batches, 0.01)
        return *NETWORK.parts(trained_weights), error

    shard_layers, shard_flag_weights, shard_errors = zip(*map(train_shard, sizes))
    shards = [
        (
            inputs[:size],
            flag_indices[:size] + shard_index * len(flag_weights),
            targets[:size],
        )
        for shard_index, size in enumerate(sizes)
    ]
    initial_weights = np.concatenate(
        [np.tile(part.ravel(), len(sizes)) for part in (layers, flag_weights)]
    )
    trained_weights, error = NETWORK.train(
        initial_weights, iter_shuffled_batches(shards, 8, [7]), 0.01, len(sizes)
    )
    assert (
        trained_weights.tolist()
        == np.concatenate([*shard_layers, *shard_flag_weights], axis=None).tolist()
    )
    assert error == pytest.approx(sum(shard_errors))


@pytest.fixture
def tasks(spark):
    """Return tasks whose duration is nonlinear in points and longer for odd-indexed assignees."""
    points = F.col("id") % 13 + 1
    user_index = (F.col("id") % 10).cast("int")
    return spark.range(3000).select(
        F.col("id").alias("task_id"),
        points.alias("points"),
        user_index.alias("user_index"),
        (F.abs(points - 6) + 5.0 * (user_index % 2)).alias("actual_days"),
    )


def compute_holdout_mae(model, tasks_df):
    holdout_rows = collect_records(model.score(tasks_df.filter("task_id < 500")))
    return np.mean(
        [abs(row["effort_days"] - row["actual_days"]) for row in holdout_rows]
    )


def test_nonlinear_and_assignee_effects_generalize_to_holdout(tasks):
    model = EffortModel.fit(tasks.filter("task_id >= 500"))
    assert compute_holdout_mae(model, tasks) < 0.3
    assert 1 < model.passes < 100
    assert min(model.losses[:-10]) - min(model.losses) < 10 * NetworkSettings.tolerance


def test_high_cardinality_assignee_weights_train_jointly_with_layers(spark):
    user_index = (F.col("id") % 20_000).cast("int")
    tasks_df = spark.range(60_000).select(
        F.col("id").alias("task_id"),
        (F.col("id") % 7).alias("points"),
        user_index.alias("user_index"),
        (5.0 * (user_index % 2)).alias("actual_days"),
    )
    model = EffortModel.fit(
        tasks_df, NetworkSettings(most_passes=6, learning_rate=0.01)
    )
    assert model.flags.filter(F.array_max("flag_weights") > 0).count() == 20_000
    by_parity = model.score(tasks_df).groupBy(
        F.col("user_index") % 2, F.col("user_index") > 17_000
    )
    assert all(
        (avg_days > 2.5) == is_odd
        for is_odd, _, avg_days in by_parity.avg("effort_days").collect()
    )
    assert model.losses[-1] < 0.5 * model.losses[0]


def test_stops_at_max_epochs_and_predicts_finite_values_for_extreme_inputs(
    spark, tasks
):
    model = EffortModel.fit(tasks, NetworkSettings(most_passes=2))
    extreme_rows = [(2.0**63, None), (-(2.0**63), 3), (float("nan"), 0), (None, 9)]
    scored_rows = collect_records(
        model.score(
            spark.createDataFrame(extreme_rows, "points double, user_index int")
        )
    )
    assert model.passes == 2
    assert np.isfinite([row["effort_days"] for row in scored_rows]).all()


def test_disk_usage_does_not_grow_with_epochs(spark, tasks):
    shuffle_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    folders = [
        Path(name.removeprefix("file:"))
        for name in (get_checkpoint_dir(spark), *shuffle_dirs)
    ]

    def list_files():
        return {
            path for folder in folders for path in folder.rglob("*") if path.is_file()
        }

    initial_files = list_files()
    trainer = _Trainer(tasks, Scaling.fit(tasks), NetworkSettings(shard_rows=1000))
    trainer.run_pass(0)
    first_epoch_file_count = len(list_files() - initial_files)
    for epoch in range(1, 7):
        trainer.run_pass(epoch)
    # Shuffle files are cleaned up asynchronously, so those from the last epoch may still exist.
    assert len(list_files() - initial_files) <= first_epoch_file_count + 30


def test_weights_are_independent_of_spark_task_count(tasks, monkeypatch):
    def fit_weights(task_count):
        monkeypatch.setattr(effort, "TRAINING_TASKS", task_count)
        model = EffortModel.fit(tasks, NetworkSettings(most_passes=2, shard_rows=500))
        return np.concatenate(
            [model.layers, *(row[1] for row in sorted(model.flags.collect()))]
        )

    assert fit_weights(1) == pytest.approx(fit_weights(4), abs=1e-6)


def test_adam_step_allocates_at_most_one_copy_of_weights():
    weights = np.zeros((100, 100))
    gradient = np.ones((100, 100))
    optimizer = _Adam(weights, 0.01)
    assert (
        costs.measure_peak_memory(lambda: optimizer.step(1, slice(None), gradient))
        < 1.5 * weights.nbytes
    )
    assert weights == pytest.approx(-0.01, rel=1e-5)


def test_low_cardinality_assignee_weights_are_exchanged_once_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    min_groups = max(num_cores, effort.TRAINING_TASKS)
    settings = NetworkSettings(shard_rows=4)
    ids_df = spark.range(3 * min_groups * effort.MAX_SHARDS_PER_GROUP * 4).toDF(
        "task_id"
    )

    def count_shard_groups(user_index):
        train_df = ids_df.withColumns(
            {"user_index": user_index.cast("int"), "actual_days": F.lit(1.0)}
        )
        return _Trainer(train_df, Scaling.fit(train_df), settings)._crews.count

    assert count_shard_groups(F.col("task_id") % 100) < min_groups + num_cores
    assert count_shard_groups(F.col("task_id")) == 3 * min_groups


def test_broadcast_and_shuffled_weights_produce_identical_models(tasks, monkeypatch):
    def fit_model():
        model = EffortModel.fit(tasks, NetworkSettings(most_passes=3, shard_rows=500))
        return model.layers.tolist(), sorted(model.flags.collect()), model.losses

    # Use enough assignees that each shard group contains only a subset of them.
    tasks = tasks.withColumn("user_index", (F.col("task_id") % 900).cast("int"))
    *broadcast_weights, losses = fit_model()
    monkeypatch.setattr(effort, "MOST_HASHED_BYTES", 0)
    assert fit_model() == (*broadcast_weights, pytest.approx(losses, rel=1e-12))


def test_epoch_with_few_weights_does_not_shuffle_training_data(spark, tasks):
    trainer = _Trainer(tasks, Scaling.fit(tasks), NetworkSettings(shard_rows=1000))
    trainer.run_pass(0)
    assert costs.count_spark_jobs(spark, lambda: trainer.run_pass(1)) == 2


def test_adam_needs_no_stored_moments_for_rows_updated_once():
    rng = np.random.default_rng(5)
    weights = rng.normal(size=(6, 4)).astype(np.float32)
    dense_adam = _Adam(weights.copy(), 0.01)
    sparse_adam = _Adam(weights, 0.01, recurring=np.array([1, 4]))
    for step, row_indices in enumerate([[4, 0, 1], [2], [1, 5, 4], [4]], 1):
        gradient = rng.normal(size=(len(row_indices), 4)).astype(np.float32)
        for i, row_index in enumerate(row_indices):
            dense_adam.step(step, slice(row_index, row_index + 1), gradient[[i]])
        sparse_adam.step(step, np.array(row_indices), gradient)
    assert sparse_adam.weights.tolist() == dense_adam.weights.tolist()
    assert len(sparse_adam.mean) == len(sparse_adam.square) == 2
