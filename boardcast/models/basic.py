"""The basic delay model: gradient-boosted trees on priority, numeric and TF-IDF features."""

from dataclasses import asdict, dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.functions.vectors import get_feature_count, build_sparse_features
from boardcast.models.boosting import fit_boosted_trees
from boardcast.models.ensembles import BoostedTrees, BoostingClassifier, ensemble_pieces
from boardcast.models.saved import require_artifacts
from boardcast.operators.basic_features import BASIC_NUMERIC_COLUMNS
from boardcast.operators.joins import lookup_join
from boardcast.operators.ordering import index_distinct_values
from boardcast.operators.partitioning import repartition_for_training
from boardcast.operators.sampling import (
    MAX_TRAINING_ROWS,
    SEED,
    ClassBalance,
    stratified_sample,
)
from boardcast.operators.vocabulary import VOCABULARY_SIZE, TextEncoder
from boardcast.sources import files
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.sources.versions import resolve_current_folder

PRIORITIES_SCHEMA = "priority string, priority_index int"


@dataclass(frozen=True)
class BoostingSettings:
    """Training settings for the basic model.

    The trees are fitted on a stratified sample of at most ``most_rows`` rows; the encoder is always
    fitted on all rows. MLlib's trainer is faster per pass but stores features densely, so when rows
    times features exceeds ``most_dense_cells``, the sparse trainer builds the same trees instead.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    vocabulary_size: int = VOCABULARY_SIZE
    most_rows: int = MAX_TRAINING_ROWS
    seed: int = SEED
    most_dense_cells: int = 250_000_000


def _fit_trees(
    df: DataFrame, row_count: int, settings: BoostingSettings
) -> BoostedTrees:
    if row_count * get_feature_count(df) > settings.most_dense_cells:
        return fit_boosted_trees(
            df,
            row_count,
            settings.trees,
            settings.depth,
            settings.learning_rate,
            settings.seed,
        )
    estimator = BoostingClassifier(
        labelCol="is_late",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    return estimator.fit(df)


@dataclass(frozen=True)
class BasicEncoder:
    """Encodes the five inputs as a one-hot priority, three numeric features and TF-IDF weights.

    Priorities are free text with unbounded cardinality, so their index is kept as a DataFrame.
    """

    priorities: DataFrame
    priority_count: int
    text: TextEncoder

    @classmethod
    def fit(cls, df: DataFrame, vocabulary_size: int) -> "BasicEncoder":
        """Fit the priority index and the vocabulary."""
        priorities_df = materialize_to_parquet(
            index_distinct_values(df, "priority", "priority_index")
        )
        return cls(
            priorities_df, priorities_df.count(), TextEncoder.fit(df, vocabulary_size)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector column ``features``. Unseen priorities and terms are ignored."""
        term_offset = self.priority_count + len(BASIC_NUMERIC_COLUMNS)
        priority_indices = F.array_compact(F.array("priority_index"))
        terms = F.unwrap_udt("term_weights")
        indices = F.concat(
            priority_indices,
            F.lit(list(range(self.priority_count, term_offset))),
            F.transform(terms["indices"], lambda index: term_offset + index),
        )
        numeric_values = F.array(
            *(F.col(name).cast("double") for name in BASIC_NUMERIC_COLUMNS)
        )
        values = F.concat(
            F.array_repeat(F.lit(1.0), F.size(priority_indices)),
            numeric_values,
            terms["values"],
        )
        features = build_sparse_features(
            term_offset + len(self.text.terms), indices, values
        )
        encoded_df = self.text.transform(lookup_join(df, self.priorities, "priority"))
        return encoded_df.select(*df.columns, features)


@dataclass(frozen=True)
class BasicModel:
    """A fitted feature encoder and the classifier trained on its output."""

    encoder: BasicEncoder
    classifier: BoostedTrees

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        balance: ClassBalance,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "BasicModel":
        """Fit the encoder and trees on the basic training set, given its class ``balance``."""
        encoder = BasicEncoder.fit(df, settings.vocabulary_size)
        sample_df = stratified_sample(df, balance, settings.most_rows, settings.seed)
        encoded_df = encoder.transform(sample_df).select(
            "task_id", "is_late", "features"
        )
        row_count = min(balance.total, settings.most_rows)
        train_df = repartition_for_training(encoded_df, row_count)
        return cls(encoder, _fit_trees(train_df, row_count, settings))

    def score(self, df: DataFrame, output_col: str = "risk") -> DataFrame:
        """Add each row's probability of finishing late."""
        predictions_df = self.classifier.transform(self.encoder.transform(df))
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        encoder = self.encoder
        encodings = {
            "priority_count": encoder.priority_count,
            "text": asdict(encoder.text),
        }
        files.write_json(spark, f"{folder}/encodings.json", encodings)
        encoder.priorities.write.parquet(f"{folder}/priorities")
        self.classifier.save(f"{folder}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BasicModel":
        """Load the latest model published at ``path``."""
        folder = resolve_current_folder(spark, path)
        artifacts = ["encodings.json", *ensemble_pieces("classifier"), "priorities"]
        require_artifacts(spark, folder, artifacts)
        encodings = files.read_json(spark, f"{folder}/encodings.json")
        priorities_df = spark.read.schema(PRIORITIES_SCHEMA).parquet(
            f"{folder}/priorities"
        )
        encoder = BasicEncoder(
            priorities_df, encodings["priority_count"], TextEncoder(**encodings["text"])
        )
        return cls(encoder, BoostedTrees.load(f"{folder}/classifier"))
