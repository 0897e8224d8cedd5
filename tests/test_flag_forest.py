"""Tests for training, scoring and persisting random forests on high-cardinality assignees."""

import shutil
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardcast.errors import ModelNotFoundError
from boardcast.models import flag_forest, flag_trees
from boardcast.models.bundle import ModelBundle
from boardcast.models.effort import EffortModel, NetworkSettings
from boardcast.models.flag_trees import (
    LEAF,
    NODE_DTYPE,
    OPEN,
    TreeGrowthConfig,
    predict_mean_votes,
)
from boardcast.models.forest import ForestSettings, ForestTrainer, RiskModel
from boardcast.models.saved import require_artifacts
from boardcast.operators.sampling import ClassBalance, Split
from tests import costs
from tests.comparison import collect_by_key

BIN_EDGES = [np.array([0.5, 1.5, 2.5]), np.array([1.5])]


def make_block(numeric_features, flags, labels, keys):
    return SimpleNamespace(
        rows=np.arange(len(flags)),
        keys=keys,
        folds=(keys % 5).astype(np.int8),
        labels=labels,
        flags=flags,
        numbers=numeric_features.T,
        bins=np.array(
            list(map(np.searchsorted, BIN_EDGES, numeric_features.T)), np.uint8
        ),
    )


def test_node_bootstrap_counts_match_naive_traversal():
    rng = np.random.default_rng(1)
    numeric_features = rng.integers(0, 4, (300, 2)) * 1.0
    flags = np.sort(rng.integers(2, 9, 300))
    labels = (numeric_features[:, 0] + (flags % 2) + rng.normal(size=300) > 2).astype(
        np.uint8
    )
    columns = (
        numeric_features,
        flags,
        labels,
        rng.integers(2**64, size=300, dtype=np.uint64),
    )
    config, tree = TreeGrowthConfig(
        BIN_EDGES, 9, 2, np.array([1.0, 3.0]), 42
    ), np.zeros(1, NODE_DTYPE)
    tree["feature"] = OPEN

    def count_labels(row_indices):
        return config.count(
            0, tree, make_block(*(column[row_indices] for column in columns))
        )

    bootstrap_counts = np.array([count_labels([i])[0] for i in range(300)])
    assert (
        not bootstrap_counts[columns[3] % 5 == 2].any()
        and 190 < bootstrap_counts.sum() < 290
    )
    for _ in range(5):
        tree = config.deepen(
            0, tree, sum(count_labels(slice(offset, None, 3)) for offset in range(3))
        )

    node_counts = np.zeros((len(tree), 2), int)
    votes = []
    for values, row_counts in zip(
        np.hstack([numeric_features, np.eye(9)[flags, 2:]]), bootstrap_counts
    ):
        node = 0
        node_counts[node] += row_counts
        while (feature := tree["feature"][node]) >= 0:
            node = tree["left"][node] + (values[feature] > tree["threshold"][node])
            node_counts[node] += row_counts
        votes.append(tree["vote"][node])
    assert 0 in tree["feature"] and tree["feature"].max() >= 2
    assert tree[["on_time", "late"]].tolist() == list(map(tuple, node_counts))
    assert tree["vote"] == pytest.approx(3 * node_counts[:, 1] / (node_counts @ [1, 3]))
    assert (
        predict_mean_votes([tree], numeric_features[::-1].T, flags[::-1]).tolist()
        == votes[::-1]
    )


def test_flag_only_level_allocates_no_memory_for_unrelated_rows():
    rng = np.random.default_rng(2)
    row_count = 1_000_000
    flags = 2 + np.arange(row_count) // 10
    keys = rng.integers(2**64, size=row_count, dtype=np.uint64)
    block = make_block(
        np.zeros((row_count, 2)), flags, (flags % 2).astype(np.uint8), keys
    )
    config = TreeGrowthConfig(BIN_EDGES, 100_002, 2, np.ones(2), 42)
    tree = np.zeros(1, NODE_DTYPE)
    tree["feature"] = OPEN
    tree = config.deepen(0, tree, config.count(0, tree, block))
    tracemalloc.start()
    try:
        counts = config.count(0, tree, block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts.any() and peak_bytes < row_count / 2


def test_partitioning_splits_only_skewed_assignees_and_does_not_change_trees(
    spark, monkeypatch
):
    user_index = (
        F.when(F.col("id") < 3000, 7)
        .when(F.col("id") < 5900, F.col("id") % 50)
        .cast("int")
    )
    train_df = spark.range(6000).select(
        F.col("id").alias("task_id"),
        user_index.alias("user_index"),
        (F.col("id") % 7).alias("points"),
        F.lit(0).alias("fold"),
        (F.hash(user_index, F.col("id") % 7) % 3 == 0).cast("int").alias("is_late"),
    )

    def train_forest(block_count):
        monkeypatch.setattr(flag_forest, "block_count", lambda _: block_count)
        builder = flag_forest.FlagForestBuilder(train_df, 6000, 59, 42)
        [forest] = builder.grow([flag_forest.NO_FOLD], 5, 3)
        flags = builder._blocks.map(lambda block: block.flags.tolist()).collect()
        return np.concatenate(forest.trees).tolist(), flags

    (single_block_nodes, _), (multi_block_nodes, flags_by_block) = train_forest(
        1
    ), train_forest(6)
    assert multi_block_nodes == single_block_nodes
    assert (
        max(map(len, flags_by_block)) < 2000
        and sum(len(set(flags)) for flags in flags_by_block) < 51 + 6
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return data and a model with 2,000 active assignees of 200,000 (32 GB as dense one-hot)."""
    assignee = (F.col("id") % 2000).cast("int")
    train_df = spark.range(40_000).select(
        F.col("id").alias("task_id"),
        (assignee * 100).alias("user_index"),
        (F.col("id") / 8000).cast("int").alias("fold"),
        (assignee % 4 == 0).cast("int").alias("is_late"),
        F.lit("train").alias("split"),
    )
    balance = ClassBalance.of(train_df)
    split = Split(train_df, balance, balance)
    settings = ForestSettings(trees=20, depth=4)
    return train_df, ForestTrainer(split, spark.range(200_000), settings).plain()


def test_trains_on_all_rows_with_high_cardinality_assignees(crowd):
    train_df, model = crowd
    [forest], importances = model.forests, model.importances()
    assert forest.numFeatures == 200_009
    assert all(
        39_000 < tree[0]["on_time"] + tree[0]["late"] < 41_000 for tree in forest.trees
    )
    assert sum(importances.values()) == pytest.approx(1) and max(importances) > 150_000
    assignees_df = (
        train_df.select("user_index")
        .distinct()
        .union(train_df.limit(1).select(F.lit(None)))
    )
    risks = dict(model.score(assignees_df).collect())
    assert all(
        (risks[flag - 9] > risks[None]) == ((flag - 9) % 400 == 0)
        for flag in importances
    )


def test_saved_forest_round_trips_and_reports_missing_artifacts(spark, crowd, tmp_path):
    (train_df, model), model_path, incomplete_path = (
        crowd,
        str(tmp_path / "whole"),
        str(tmp_path / "damaged"),
    )
    model.save(spark, model_path)
    loaded_model = RiskModel.load(spark, model_path)
    sample_df = train_df.filter("task_id < 2000")
    assert collect_by_key(loaded_model.score(sample_df), "task_id") == collect_by_key(
        model.score(sample_df), "task_id"
    )
    assert loaded_model.importances() == model.importances()
    shutil.copytree(model_path, incomplete_path, ignore=shutil.ignore_patterns("data"))
    with pytest.raises(ModelNotFoundError, match="lacks: forest-0/data$"):
        require_artifacts(
            spark, incomplete_path, RiskModel.pieces(spark, incomplete_path)
        )


def test_scoring_makes_fewer_function_calls_than_flag_splits():
    def build_chain_tree(first_flag):
        tree = np.zeros(25, NODE_DTYPE)
        tree["feature"], tree["vote"] = LEAF, np.arange(25)
        split_nodes = [0, *range(1, 23, 2)]
        tree["feature"][split_nodes], tree["left"][split_nodes] = (
            first_flag + np.arange(12),
            range(1, 25, 2),
        )
        return tree

    trees = [build_chain_tree(2 + 12 * tree_index) for tree_index in range(200)]
    flags = 2 + np.arange(2401)
    numeric_features = np.zeros((2, len(flags)))
    matching_tree_votes = np.append(np.tile(np.arange(2, 25, 2), 200), 23)
    assert (
        predict_mean_votes(trees, numeric_features, flags).tolist()
        == ((199 * 23 + matching_tree_votes) / 200).tolist()
    )
    assert (
        costs.count_function_calls(
            lambda: predict_mean_votes(trees, numeric_features, flags)
        )
        < 200 * 12
    )


def test_block_counts_are_batched_across_trees_using_binned_features(monkeypatch):
    rng, row_count = np.random.default_rng(4), 3000
    numeric_features = rng.integers(0, 4, (row_count, 2)) * 1.0
    flags = np.sort(rng.integers(2, 400, row_count))
    labels = (
        numeric_features.sum(axis=1) + flags % 2 + rng.normal(size=row_count) > 3
    ).astype(np.uint8)
    block = make_block(
        numeric_features,
        flags,
        labels,
        rng.integers(2**64, size=row_count, dtype=np.uint64),
    )
    del block.numbers, block.rows
    plans, per_tree_counts = [], []
    for tree_index in range(100):
        config = TreeGrowthConfig(BIN_EDGES, 400, tree_index % 5, np.ones(2), 42)
        tree = np.zeros(1, NODE_DTYPE)
        tree["feature"] = OPEN
        for _ in range(tree_index % 7):
            tree = config.deepen(
                tree_index, tree, config.count(tree_index, tree, block)
            )
        plans.append(config.plan(tree_index, tree))
        per_tree_counts += config.count(tree_index, tree, block).tolist()
    level = flag_trees.Level.of(plans, BIN_EDGES)
    assert costs.count_function_calls(lambda: level.count(block)) < 20 * len(plans)
    monkeypatch.setattr(flag_trees, "ROWS_AT_ONCE", 50)
    assert level.count(block).tolist() == per_tree_counts


def test_spark_job_count_is_independent_of_forest_count(spark, crowd):
    builder = flag_forest.FlagForestBuilder(crowd[0], 40_000, 200_009, 42)
    single_forest_jobs = costs.count_spark_jobs(spark, lambda: builder.grow([0], 2, 2))
    assert (
        costs.count_spark_jobs(spark, lambda: builder.grow([0, 1, 2, 3, 4], 2, 2))
        == single_forest_jobs
        == 2
    )
    assert builder._growth(0).label_weights.tolist() == [
        32_000 / 48_000,
        32_000 / 16_000,
    ]


@pytest.fixture(scope="module")
def bundle(spark, crowd):
    train_df, risk_model = crowd
    assignees_df = spark.range(200_000).selectExpr(
        "id AS assignee_id", "int(id) AS user_index"
    )
    effort_train_df = train_df.withColumn("actual_days", 1.0 + F.col("is_late"))
    return ModelBundle(
        risk_model,
        EffortModel.fit(effort_train_df, NetworkSettings(most_passes=1)),
        assignees_df,
    )


def test_scoring_is_lazy_and_independent_of_partitioning(spark, crowd, bundle):
    input_df = crowd[0].filter("task_id < 3000")
    assert costs.count_spark_jobs(spark, lambda: bundle.score(input_df)) == 0
    repartitioned_df = bundle.risk.score(bundle.effort.score(input_df).repartition(3))
    assert collect_by_key(bundle.score(input_df), "task_id") == collect_by_key(
        repartitioned_df, "task_id"
    )


def test_duplicate_inputs_get_equal_scores_without_materialization(
    spark, crowd, bundle
):
    input_df = crowd[0].filter("task_id < 6000")
    assert costs.count_spark_jobs(spark, lambda: bundle.score_repeating(input_df)) == 0
    score_counts_df = (
        bundle.score_repeating(input_df)
        .groupBy("user_index", "risk", "effort_days")
        .count()
    )
    assert [row["count"] for row in score_counts_df.collect()] == [3] * 2000
