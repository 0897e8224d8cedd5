"""Random forests over the fixed numeric features and any number of one-hot assignee flags.

MLlib densifies the flags during training, at a cost of O(rows * assignees). This module trains
equivalent forests (bootstrap sampling, Gini impurity, sqrt feature subsampling at each node) from
each row's active flag index. One Spark job grows all trees by one level: row blocks count labels,
a shuffle aggregates the counts by tree, and each tree then selects its splits. Blocks are
range-partitioned by flag and emit only nonzero counts, so a flag's counts are shuffled once rather
than once per block.
"""

from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.models.binning import BIN_SAMPLE_ROWS, to_block_rdd, compute_bin_edges
from boardcast.models.flag_trees import (
    NODE_DTYPE,
    OPEN,
    TreeGrowthConfig,
    Level,
    SplitPlan,
    predict_mean_votes,
)
from boardcast.operators.extended_features import (
    FEATURE_NAMES,
    ASSIGNEE_FLAG_OFFSET,
    model_input_columns,
)
from boardcast.operators.partitioning import block_count
from boardcast.sources import files

NO_FOLD = -1

# Maps (forest index, tree index) to the tree and the split plan for its next level.
GrowingTrees = dict[tuple[int, int], tuple[np.ndarray, SplitPlan]]


def _assignee_feature_index() -> Column:
    return F.coalesce(ASSIGNEE_FLAG_OFFSET + F.col("user_index"), F.lit(-1)).cast(
        "long"
    )


@dataclass(frozen=True)
class FlagForest:
    """A fitted random forest. Members shared with MLlib's model use MLlib's names."""

    trees: list[np.ndarray]
    numFeatures: int

    def vote(self, encoded_df: DataFrame) -> Column:
        """Return each encoded row's probability of being late, averaged over the trees."""
        trees = self.trees

        @F.arrow_udf("double")
        def mean_vote(flags: pa.Array, *numeric_features: pa.Array) -> pa.Array:
            return pa.array(
                predict_mean_votes(trees, np.stack(numeric_features), flags.to_numpy())
            )

        return mean_vote(_assignee_feature_index(), *model_input_columns(encoded_df))

    @property
    def featureImportances(self) -> SparseVector:
        """Each feature's normalized impurity reduction, averaged over the trees."""
        split_nodes = [tree[tree["feature"] >= 0] for tree in self.trees]
        normalized_gains = np.concatenate(
            [nodes["gain"] / nodes["gain"].sum() for nodes in split_nodes]
        )
        used_features, inverse = np.unique_inverse(
            np.concatenate(split_nodes)["feature"]
        )
        importances = np.bincount(inverse, normalized_gains / normalized_gains.sum())
        return SparseVector(
            self.numFeatures, dict(zip(used_features.tolist(), importances.tolist()))
        )

    def save(self, model_dir: str) -> None:
        """Save the forest to ``model_dir``, which must not already contain one."""
        spark = SparkSession.active()
        nodes = np.concatenate(self.trees)
        metadata = {
            "features": self.numFeatures,
            "tree_sizes": [len(tree) for tree in self.trees],
        }
        files.write_json(spark, f"{model_dir}/metadata.json", metadata)
        columns = {
            "place": np.arange(len(nodes)),
            **{name: nodes[name] for name in NODE_DTYPE.names},
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{model_dir}/data")

    @staticmethod
    def pieces(name: str) -> list[str]:
        """Return the artifact paths of the forest saved under ``name``."""
        return [f"{name}/metadata.json", f"{name}/data"]

    @classmethod
    def load(cls, model_dir: str) -> "FlagForest":
        """Load the forest from ``model_dir``."""
        spark = SparkSession.active()
        metadata = files.read_json(spark, f"{model_dir}/metadata.json")
        node_table = spark.read.parquet(f"{model_dir}/data").toArrow().sort_by("place")
        nodes = np.empty(sum(metadata["tree_sizes"]), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = node_table[name].to_numpy()
        return cls(
            np.split(nodes, np.cumsum(metadata["tree_sizes"])[:-1]),
            metadata["features"],
        )


class FlagForestBuilder:
    """Trains forests with ``num_features`` features on all ``row_count`` encoded training rows."""

    def __init__(
        self, train_df: DataFrame, row_count: int, num_features: int, seed: int
    ):
        self._width, self._seed = num_features, seed
        label_counts = (F.count_if(F.col("is_late") == label) for label in (0, 1))
        self._fold_sizes = np.array(
            train_df.groupBy("fold").agg(*label_counts).collect()
        )
        names = list(FEATURE_NAMES)
        feature_cols = (
            column.alias(name)
            for column, name in zip(model_input_columns(train_df), names)
        )
        key = F.xxhash64(F.lit("bootstrap"), F.lit(seed), "task_id").alias("key")
        keyed_df = train_df.select(
            key,
            "fold",
            "is_late",
            _assignee_feature_index().alias("flag"),
            *feature_cols,
        )
        sample = keyed_df.filter(
            F.pmod("key", F.lit(row_count)) < BIN_SAMPLE_ROWS
        ).toArrow()
        self._edges = edges = [
            compute_bin_edges(sample[name].to_numpy(), len(sample)) for name in names
        ]

        def build_block(table: pa.Table) -> SimpleNamespace:
            table = table.sort_by("flag")
            numeric_features = (table[name].to_numpy() for name in names)
            return SimpleNamespace(
                keys=table["key"].to_numpy().view(np.uint64),
                folds=table["fold"].to_numpy().astype(np.int8),
                labels=table["is_late"].to_numpy().astype(np.uint8),
                flags=table["flag"].to_numpy(),
                bins=np.array(
                    list(map(np.searchsorted, edges, numeric_features)), np.uint8
                ),
            )

        # The hash key avoids skew by spreading a high-volume assignee's rows over several blocks.
        partitioned_df = keyed_df.repartitionByRange(
            block_count(row_count), "flag", "key"
        )
        self._blocks = to_block_rdd(partitioned_df, build_block)

    def _growth(self, fold: int) -> TreeGrowthConfig:
        class_counts = self._fold_sizes[self._fold_sizes[:, 0] != fold, 1:].sum(axis=0)
        class_weights = class_counts.sum() / (2 * np.maximum(class_counts, 1))
        return TreeGrowthConfig(
            self._edges, self._width, fold, class_weights, self._seed
        )

    def _deepened(
        self, configs: list[TreeGrowthConfig], trees: GrowingTrees
    ) -> GrowingTrees:
        """Return the trees, each grown by one level."""
        sc, tree_keys = self._blocks.context, list(trees)
        # Broadcast only plain values, since this package may not be installed on the executors.
        level_broadcast = sc.broadcast(
            vars(Level.of([plan for _, plan in trees.values()], self._edges))
        )
        trees_broadcast = sc.broadcast(
            {key: tree.tobytes() for key, (tree, _) in trees.items()}
        )

        def count_labels(block: SimpleNamespace):
            level = Level(**level_broadcast.value)
            counts = level.count(block)
            for key, (start, end) in zip(
                tree_keys, pairwise(level.tree_lines.tolist())
            ):
                tree_counts = counts[start:end].ravel()
                indices = np.flatnonzero(tree_counts)
                yield key, (
                    len(tree_counts),
                    indices.tolist(),
                    tree_counts[indices].tolist(),
                )

        def grow_tree(grouped_counts: tuple):
            (forest_index, tree_index), block_counts = grouped_counts
            counts = sum(
                np.bincount(indices, values, size)
                for size, indices, values in block_counts
            )
            config = configs[forest_index]
            tree = np.frombuffer(
                trees_broadcast.value[forest_index, tree_index], NODE_DTYPE
            )
            tree = config.deepen(
                tree_index, tree, counts.astype(np.int64).reshape(-1, 2)
            )
            return (forest_index, tree_index), (tree, config.plan(tree_index, tree))

        num_partitions = min(self._blocks.getNumPartitions(), sc.defaultParallelism)
        grown_trees = (
            self._blocks.flatMap(count_labels)
            .groupByKey(num_partitions)
            .map(grow_tree)
            .collectAsMap()
        )
        level_broadcast.unpersist()
        trees_broadcast.unpersist()
        return grown_trees

    def grow(
        self, holdout_folds: list[int], num_trees: int, depth: int
    ) -> list[FlagForest]:
        """Train one class-balanced forest per holdout fold. ``NO_FOLD`` trains on all rows."""
        configs = [self._growth(fold) for fold in holdout_folds]
        root = np.zeros(1, NODE_DTYPE)
        root["feature"] = OPEN
        trees = {
            (forest_index, tree_index): (
                root,
                configs[forest_index].plan(tree_index, root),
            )
            for forest_index, tree_index in np.ndindex(len(configs), num_trees)
        }
        for _ in range(depth):
            if open_trees := {
                key: state
                for key, state in trees.items()
                if OPEN in state[0]["feature"]
            }:
                trees |= self._deepened(configs, open_trees)
        return [
            FlagForest(
                [trees[forest_index, tree_index][0] for tree_index in range(num_trees)],
                self._width,
            )
            for forest_index in range(len(configs))
        ]
