"""Spark tree ensembles that avoid creating a Python wrapper for every tree.

When listing a model's parameters, PySpark evaluates its cached ``trees`` attribute. That wraps
each tree in turn and costs several seconds per ensemble on every fit and load. These subclasses
make ``trees`` a plain property, which parameter listing skips.
"""

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession

from boardcast.models.sparse_trees import Bins, Node

# Subdirectories that Spark writes when saving an ensemble.
SAVED_PARTS = ("metadata", "treesMetadata", "data")


def ensemble_pieces(name: str) -> list[str]:
    """Return the artifact paths of the ensemble saved under ``name``."""
    return [f"{name}/{part}" for part in SAVED_PARTS]


def _load(model_class: type, path: str):
    model = model_class(model_class.__base__.read()._jread.load(path))
    model._transfer_params_from_java()
    return model


class Forest(classification.RandomForestClassificationModel):
    """A fitted random forest."""

    trees = property(classification.RandomForestClassificationModel.trees.func)
    load = classmethod(_load)


class ForestClassifier(classification.RandomForestClassifier):
    """Estimator that fits a :class:`Forest`."""

    def _create_model(self, java_model) -> Forest:
        # Drop the training summary: it references the session, which cannot be sent to executors.
        java_model.setSummary(SparkSession.active()._jvm.scala.Option.empty())
        return Forest(java_model)


class BoostedTrees(classification.GBTClassificationModel):
    """A fitted gradient-boosted trees model."""

    trees = property(classification.GBTClassificationModel.trees.func)
    load = classmethod(_load)


class BoostingClassifier(classification.GBTClassifier):
    """Estimator that fits :class:`BoostedTrees`."""

    def _create_model(self, java_model) -> BoostedTrees:
        return BoostedTrees(java_model)


def sample_rows_for_binning(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return the exact sample that MLlib trees use to compute bin edges for this seed."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def to_mllib_gbt_model(
    spark: SparkSession, trees: list[tuple[list[Node], float]], bins: Bins
) -> BoostedTrees:
    """Convert weighted trees to an MLlib GBT model for scoring, saving and loading."""
    ml = spark._jvm.org.apache.spark.ml
    num_features = len(bins.zero)
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    variance_cls = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    tree_cls = ml.regression.DecisionTreeRegressionModel
    java_array = BoostedTrees._new_java_array
    double = spark._jvm.double

    def build_node(tree: list[Node], node_index: int):
        node = tree[node_index]
        stats = variance_cls(
            java_array([node.count, node.total, node.squares], double), int(node.count)
        )
        prediction_and_impurity = node.total / node.count, stats.calculate()
        if not node.left:
            return leaf_cls(*prediction_and_impurity, stats)
        split_bin = node.last_left_bin
        split = split_cls(
            int(bins.feature[split_bin]), float(bins.upper_edge[split_bin])
        )
        children = build_node(tree, node.left), build_node(tree, node.left + 1)
        return internal_cls(
            *prediction_and_impurity, node.gain, *children, split, stats
        )

    models = java_array(
        [tree_cls(build_node(tree, 0), num_features) for tree, _ in trees], tree_cls
    )
    weights = java_array([float(weight) for _, weight in trees], double)
    uid = BoostedTrees._randomUID()
    return BoostedTrees(
        ml.classification.GBTClassificationModel(uid, models, weights, num_features, 2)
    )
