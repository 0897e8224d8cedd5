"""Tests that sparse gradient boosting matches MLlib and scales to high-dimensional features."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from boardcast.functions.vectors import build_sparse_features
from boardcast.models.basic import BasicModel, BoostingSettings
from boardcast.models.boosting import fit_boosted_trees
from boardcast.models.ensembles import BoostedTrees, BoostingClassifier
from boardcast.models.network import to_list_array
from boardcast.models.sparse_trees import Bins, Node
from boardcast.operators.partitioning import repartition_for_training
from boardcast.operators.sampling import ClassBalance
from tests import costs


def hash_bucket(salt, num_buckets):
    return F.pmod(F.xxhash64(F.lit(salt), "task_id"), F.lit(num_buckets)).cast("int")


def test_sparse_boosting_matches_mllib_risks(spark, tmp_path):
    numeric_feature = hash_bucket(1, 90) - 45
    term_index = 1 + hash_bucket(2, 12)
    term_weight = hash_bucket(3, 1000) / 1000
    is_late = (
        numeric_feature / 45 + term_weight * (term_index % 3) + hash_bucket(4, 100) / 50
        > 1.6
    )
    train_df = (
        spark.range(11_000)
        .toDF("task_id")
        .select(
            "task_id",
            is_late.cast("int").alias("is_late"),
            build_sparse_features(
                15,
                F.array(F.lit(0), term_index),
                F.array(numeric_feature * 1.0, term_weight),
            ),
        )
    )
    train_df = repartition_for_training(train_df, 11_000)

    def predict_risks(model):
        scored_df = model.transform(train_df).select(
            "task_id", vector_to_array("probability")[1]
        )
        return dict(scored_df.collect())

    dense_model = BoostingClassifier(
        labelCol="is_late", maxIter=12, maxDepth=3, seed=42
    ).fit(train_df)
    fit_boosted_trees(train_df, 11_000, 12, 3, 0.1, 42).save(str(tmp_path / "trees"))
    assert predict_risks(BoostedTrees.load(str(tmp_path / "trees"))) == pytest.approx(
        predict_risks(dense_model), 1e-9
    )


def test_trains_on_high_cardinality_priorities(spark):
    """A dense one-hot encoding of these rows would take 12 GB."""
    is_late = F.col("id") % 5 == 0
    train_df = spark.range(60_000).select(
        F.col("id").alias("task_id"),
        F.when(is_late, "urgente")
        .otherwise(F.col("id").cast("string"))
        .alias("priority"),
        *(F.lit(0).alias(name) for name in ("assignee_id", "points", "days_to_due")),
        F.lit("comun").alias("full_text"),
        is_late.cast("int").alias("is_late"),
    )
    model = BasicModel.fit(
        train_df, ClassBalance.of(train_df), BoostingSettings(trees=2)
    )
    assert model.classifier.numFeatures == 48_001 + 3 + 1
    assert (
        model.score(train_df)
        .filter((F.col("risk") > 0.5) != (F.col("is_late") == 1))
        .isEmpty()
    )


def test_trees_with_same_top_splits_take_one_spark_job_each(spark):
    values = [hash_bucket(salt, 10) for salt in range(3)]
    is_late = (values[0] > 6) & (values[1] > 3) & (values[2] > 1)
    train_df = (
        spark.range(2000)
        .toDF("task_id")
        .select(
            "task_id",
            is_late.cast("int").alias("is_late"),
            build_sparse_features(3, F.lit([0, 1, 2]), F.array(*values)),
        )
    )
    train_df = repartition_for_training(train_df, 2000)

    def count_training_jobs(tree_count):
        return costs.count_spark_jobs(
            spark, lambda: fit_boosted_trees(train_df, 2000, tree_count, 3, 0.1, 42)
        )

    assert count_training_jobs(7) - count_training_jobs(2) == 5


def test_block_aggregation_does_not_materialize_per_entry_residuals():
    rng = np.random.default_rng(5)
    values = rng.integers(1, 3, (5000, 400)) * 1.0
    labels = rng.integers(0, 2, 5000)
    indices = to_list_array(np.tile(np.arange(400), (5000, 1)))
    bins = Bins.between([np.array([0.5, 1.5])] * 400)
    block = bins.pack(
        pa.table(
            {"is_late": labels, "indices": indices, "values": to_list_array(values)}
        )
    )
    tree = [Node(last_left_bin=1, left=1), Node(), Node()]
    in_bin = values[..., None] == range(3)
    for sums, in_node in zip(
        bins.sums(block, tree, [0, 1]), (values[:, 0] > 0, values[:, 0] == 1)
    ):
        bin_indicators = in_bin[in_node].reshape(in_node.sum(), -1)
        assert sums[3:].tolist() == [
            *bin_indicators.sum(axis=0),
            *((2 * labels[in_node] - 1) @ bin_indicators),
        ]
    assert (
        costs.measure_peak_memory(lambda: bins.sums(block, tree, [0, 1])) < values.size
    )
