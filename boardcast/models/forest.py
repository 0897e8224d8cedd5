"""The extended delay model: class-balanced random forests with cross-validated calibration."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.concurrency import run_concurrently
from boardcast.errors import InsufficientDataError
from boardcast.functions.numbers import sigmoid
from boardcast.functions.vectors import build_sparse_features
from boardcast.models.ensembles import Forest, ForestClassifier, ensemble_pieces
from boardcast.models.flag_forest import NO_FOLD, FlagForest, FlagForestBuilder
from boardcast.models.sigmoid import fit_sigmoids
from boardcast.operators.extended_features import (
    ASSIGNEE_FLAG_OFFSET,
    model_input_columns,
)
from boardcast.operators.partitioning import (
    repartition_for_scoring,
    repartition_for_training,
)
from boardcast.operators.sampling import (
    MAX_TRAINING_ROWS,
    SEED,
    ClassBalance,
    Split,
    stratified_sample,
)
from boardcast.sources import files

log = logging.getLogger(__name__)

# Declare both classes so the output vector has two entries even if training saw only one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Sorting by the most common split features sends consecutive rows down the same branches,
# which improves CPU cache locality and roughly halves scoring time.
SIMILARITY_SORT_COLUMNS = ("is_alta", "is_baja", "late_rate", "points")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    With few features, trees branch widely and MLlib trains them best. MLlib stores features
    densely, so it is limited to ``most_dense_features`` features and a stratified sample of at most
    ``most_rows`` rows. Above that feature limit, the sparse implementation trains on all rows using
    each row's active assignee flag. History, calibration and scoring always cover all rows.
    """

    trees: int = 200
    depth: int = 12
    most_rows: int = MAX_TRAINING_ROWS
    seed: int = SEED
    most_dense_features: int = 1024


def _with_feature_vector(df: DataFrame, num_features: int) -> DataFrame:
    """Add a sparse vector of the nine fixed features and the one-hot assignee flag."""
    flag = F.array_compact(F.array(ASSIGNEE_FLAG_OFFSET + F.col("user_index")))
    indices = F.concat(F.lit(list(range(ASSIGNEE_FLAG_OFFSET))), flag)
    values = F.concat(
        F.array(*model_input_columns(df)), F.array_repeat(F.lit(1.0), F.size(flag))
    )
    return df.select("*", build_sparse_features(num_features, indices, values))


def _with_vote(df: DataFrame, forest: Forest, output_col: str) -> DataFrame:
    late_probability = vector_to_array("probability")[1]
    return forest.transform(df).select(*df.columns, late_probability.alias(output_col))


def _with_votes(df: DataFrame, forests: dict[str, Forest | FlagForest]) -> DataFrame:
    """Add a vote column for each of a model's forests, named by its key in ``forests``."""
    first_forest = next(iter(forests.values()))
    if isinstance(first_forest, FlagForest):
        return df.withColumns(
            {name: forest.vote(df) for name, forest in forests.items()}
        )
    sorted_df = df.sortWithinPartitions(
        [c for c in SIMILARITY_SORT_COLUMNS if c in df.columns]
    )
    scored_df = _with_feature_vector(sorted_df, first_forest.numFeatures)
    for name, forest in forests.items():
        scored_df = _with_vote(scored_df, forest, name)
    return scored_df


@dataclass(frozen=True)
class RiskModel:
    """An ensemble of forests whose mean vote is the risk of finishing late.

    A calibrated model applies each forest's (slope, intercept) sigmoid to its vote before
    averaging.
    """

    forests: list[Forest] | list[FlagForest]
    sigmoids: list[tuple[float, float]] | None = None

    @property
    def is_sparse(self) -> bool:
        """Whether the forests use the sparse implementation, which is fast to score."""
        return isinstance(self.forests[0], FlagForest)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition the rows evenly, unless the shuffle would cost more than scoring them."""
        return df if self.is_sparse else repartition_for_scoring(df)

    def score(self, encoded_df: DataFrame, output_col: str = "risk") -> DataFrame:
        """Add each encoded row's predicted risk as ``output_col``."""
        vote_cols = [f"_vote_{index}" for index in range(len(self.forests))]
        scored_df = _with_votes(
            encoded_df, dict(zip(vote_cols, self.forests, strict=True))
        )
        votes = [F.col(vote_col) for vote_col in vote_cols]
        if self.sigmoids:
            votes = [
                sigmoid(a * vote + b) for vote, (a, b) in zip(votes, self.sigmoids)
            ]
        return scored_df.select(
            *encoded_df.columns, (sum(votes) / len(votes)).alias(output_col)
        )

    def importances(self) -> Counter[int]:
        """Return each used feature's mean importance across forests, keyed by catalog index."""
        mean_importances = Counter()
        for forest in self.forests:
            forest_importances = forest.featureImportances
            contributions = (forest_importances.values / len(self.forests)).tolist()
            mean_importances.update(
                dict(
                    zip(forest_importances.indices.tolist(), contributions, strict=True)
                )
            )
        return mean_importances

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain one."""
        metadata = {
            "forests": len(self.forests),
            "sigmoids": self.sigmoids,
            "sparse": self.is_sparse,
        }
        files.write_json(spark, f"{model_dir}/layout.json", metadata)
        save_jobs = [
            partial(forest.save, f"{model_dir}/forest-{index}")
            for index, forest in enumerate(self.forests)
        ]
        run_concurrently(spark, save_jobs)

    @staticmethod
    def pieces(spark: SparkSession, model_dir: str) -> list[str]:
        """Return the artifact paths that a complete model in ``model_dir`` must have."""
        path = f"{model_dir}/layout.json"
        metadata = (
            files.read_json(spark, path)
            if files.exists(spark, path)
            else {"forests": 1}
        )
        list_artifacts = (
            FlagForest.pieces if metadata.get("sparse") else ensemble_pieces
        )
        forest_artifacts = (
            list_artifacts(f"forest-{index}") for index in range(metadata["forests"])
        )
        return [
            "layout.json",
            *(artifact for artifacts in forest_artifacts for artifact in artifacts),
        ]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RiskModel":
        """Load the model from ``model_dir``."""
        metadata = files.read_json(spark, f"{model_dir}/layout.json")
        forest_cls = FlagForest if metadata.get("sparse") else Forest
        load_jobs = [
            partial(forest_cls.load, f"{model_dir}/forest-{index}")
            for index in range(metadata["forests"])
        ]
        return cls(run_concurrently(spark, load_jobs), metadata["sigmoids"])


class ForestTrainer:
    """Fits forests to a split's encoded training rows, with a one-hot flag per assignee."""

    def __init__(
        self,
        split: Split,
        assignees: DataFrame,
        settings: ForestSettings = ForestSettings(),
    ):
        self._train = split.train
        self._balance = split.train_balance
        self._settings = settings
        if self._balance.total < 2:
            raise InsufficientDataError(
                "a forest needs at least two finished tasks with a due date"
            )
        num_features = ASSIGNEE_FLAG_OFFSET + assignees.count()
        self._grower = self._rows = None
        if num_features > settings.most_dense_features:
            self._grower = FlagForestBuilder(
                self._train, self._balance.total, num_features, settings.seed
            )
        else:
            self._rows = self._vectors(num_features)

    def _vectors(self, num_features: int) -> DataFrame:
        max_rows = self._settings.most_rows
        sampled_df = stratified_sample(
            self._train, self._balance, max_rows, self._settings.seed
        )
        label = F.col("is_late").alias("is_late", metadata=BINARY_LABEL_METADATA)
        features_df = _with_feature_vector(sampled_df, num_features).select(
            "task_id", "fold", label, "features", *SIMILARITY_SORT_COLUMNS
        )
        return repartition_for_training(
            features_df, min(self._balance.total, max_rows), *SIMILARITY_SORT_COLUMNS
        )

    def _grow(self, *holdout_folds: int) -> list[FlagForest]:
        return self._grower.grow(
            list(holdout_folds), self._settings.trees, self._settings.depth
        )

    def _fit(self, train_df: DataFrame) -> Forest:
        classifier = ForestClassifier(
            labelCol="is_late",
            weightCol="weight",
            numTrees=self._settings.trees,
            maxDepth=self._settings.depth,
            featureSubsetStrategy="sqrt",
            seed=self._settings.seed,
        )
        return classifier.fit(
            train_df.withColumn("weight", ClassBalance.of(train_df).weight())
        )

    @cached_property
    def _fold_forests(self) -> list[Forest] | list[FlagForest]:
        """One forest per fold, fitted with that fold held out."""
        if self._grower:
            return self._grow(*range(self._balance.fold_count))
        fit_jobs = [
            partial(self._fit, self._rows.filter(F.col("fold") != fold))
            for fold in range(self._balance.fold_count)
        ]
        return run_concurrently(self._rows.sparkSession, fit_jobs)

    def out_of_fold(self) -> DataFrame:
        """Return the training rows with their out-of-fold ``risk`` predictions."""
        scored_folds = (
            RiskModel([forest]).score(self._train.filter(F.col("fold") == fold))
            for fold, forest in enumerate(self._fold_forests)
        )
        return reduce(DataFrame.unionByName, scored_folds)

    def plain(self) -> RiskModel:
        """Fit a single uncalibrated forest with no fold held out."""
        return RiskModel(
            self._grow(NO_FOLD) if self._grower else [self._fit(self._rows)]
        )

    def calibrated(self) -> RiskModel:
        """Return the per-fold forests, each calibrated with a sigmoid fitted on its holdout fold.

        Every fold needs both labels. Otherwise, log a warning and return an uncalibrated forest.
        """
        fold_count = self._balance.fold_count
        if min(self._balance.on_time, self._balance.late) < fold_count:
            log.warning(
                "calibration skipped: a label has fewer than %d train rows", fold_count
            )
            return self.plain()
        calibrations = fit_sigmoids(self.out_of_fold(), by="fold")
        log.info("risk calibrated over %d folds", fold_count)
        sigmoids = [
            (calibrations[fold].slope, calibrations[fold].intercept)
            for fold in range(fold_count)
        ]
        return RiskModel(self._fold_forests, sigmoids)
