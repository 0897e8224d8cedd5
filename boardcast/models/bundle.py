"""A bundle of the extended service's risk and effort models and their shared assignee index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.errors import BoardcastError
from boardcast.models.effort import EffortModel
from boardcast.models.forest import RiskModel
from boardcast.models.saved import require_artifacts
from boardcast.operators.extended_features import (
    FEATURE_NAMES,
    build_feature_catalog,
    model_input_columns,
)
from boardcast.operators.joins import lookup_join
from boardcast.operators.ordering import get_top_n_rows
from boardcast.sources import files
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet
from boardcast.sources.versions import resolve_current_folder

CLASSIFIER_DIR = "classifier"
REGRESSOR_DIR = "regressor"
FEATURE_NAMES_FILE = "feature_names.json"
ASSIGNEES_DIR = "assignees"
ASSIGNEES_SCHEMA = "assignee_id bigint, user_index int"


@dataclass(frozen=True)
class ModelBundle:
    """The risk model, effort model and assignee index.

    State that grows with the number of assignees is kept in DataFrames; the rest has bounded size.
    """

    risk: RiskModel
    effort: EffortModel
    assignees: DataFrame

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``risk`` and ``effort_days`` to rows encoded with this bundle's assignee index."""
        return self.risk.score(self.risk.laid_out(self.effort.score(encoded_df)))

    def score_repeating(self, encoded_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but optimized for rows with many duplicate inputs.

        With MLlib forests, inputs are deduplicated and scored once. Sparse forests score every row,
        which is faster than deduplicating and joining the scores back.
        """
        if self.risk.is_sparse:
            return self.score(encoded_df)
        input_cols = [
            column.alias(name)
            for column, name in zip(model_input_columns(encoded_df), FEATURE_NAMES)
        ]
        keyed_df = checkpoint_rows(
            encoded_df.withColumn(
                "_inputs", F.concat_ws(",", *input_cols, "user_index")
            )
        )
        scores_df = self.score(
            keyed_df.select("_inputs", *input_cols, "user_index").distinct()
        )
        scores_df = materialize_to_parquet(
            scores_df.select("_inputs", "effort_days", "risk")
        )
        return lookup_join(keyed_df, scores_df, "_inputs").drop("_inputs")

    def catalog(self) -> DataFrame:
        """Return the features the models expect, with the assignee for each one-hot feature."""
        return build_feature_catalog(self.assignees)

    def top_features(self, count: int = 10) -> DataFrame:
        """Return the risk model's top ``count`` features by importance."""
        importances_df = self.assignees.sparkSession.createDataFrame(
            list(self.risk.importances().items()),
            "feature_index int, importance double",
        )
        features_df = lookup_join(
            self.catalog(), importances_df, "feature_index"
        ).fillna({"importance": 0.0})
        top_df = get_top_n_rows(
            features_df,
            count,
            [F.desc("importance"), "feature_index"],
            "importance_rank",
        )
        return top_df.select("importance_rank", *features_df.columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle to ``folder``, which must not already contain one."""
        self.risk.save(spark, f"{folder}/{CLASSIFIER_DIR}")
        self.effort.save(spark, f"{folder}/{REGRESSOR_DIR}")
        files.write_json(
            spark, f"{folder}/{FEATURE_NAMES_FILE}", list(FEATURE_NAMES.values())
        )
        self.assignees.write.parquet(f"{folder}/{ASSIGNEES_DIR}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """Load the latest bundle published at ``path``, or raise listing all missing artifacts."""
        folder = resolve_current_folder(spark, path)
        classifier_path = f"{folder}/{CLASSIFIER_DIR}"
        risk_artifacts = [
            f"{CLASSIFIER_DIR}/{artifact}"
            for artifact in RiskModel.pieces(spark, classifier_path)
        ]
        effort_artifacts = [
            f"{REGRESSOR_DIR}/{artifact}" for artifact in EffortModel.PIECES
        ]
        require_artifacts(
            spark,
            folder,
            [*risk_artifacts, *effort_artifacts, FEATURE_NAMES_FILE, ASSIGNEES_DIR],
        )
        if files.read_json(spark, f"{folder}/{FEATURE_NAMES_FILE}") != list(
            FEATURE_NAMES.values()
        ):
            raise BoardcastError(
                f"the bundle in {folder} was trained on other features"
            )
        return cls(
            RiskModel.load(spark, classifier_path),
            EffortModel.load(spark, f"{folder}/{REGRESSOR_DIR}"),
            spark.read.schema(ASSIGNEES_SCHEMA).parquet(f"{folder}/{ASSIGNEES_DIR}"),
        )
