"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages but the last return documents, so a run can be inspected or resumed after any of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.llm import mixing, near_dedup, pieces, queries
from boardcast.sources.steps import MaterializedStep

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    docs = docs.select(*COLUMNS)
    return queries.train_quality_model(docs, sf_dir).accepted(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. Documents without credentials are unchanged."""
    has_secrets = F.size("secrets") > 0
    redacted_cols = {
        "text": F.when(has_secrets, F.col("redacted")).otherwise(F.col("text")),
        "n_chars": F.when(has_secrets, F.length("redacted")).otherwise(
            F.col("n_chars")
        ),
    }
    return (
        queries.train_secret_model(docs)
        .scan(docs)
        .withColumns(redacted_cols)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice into shuffled shards, cycling source weights 3, 1, 2."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_PATTERN)
    return mixing.mix_corpus(docs.select(*COLUMNS), weights).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids with byte offsets, and flag lossless round trips."""
    return pieces.encode(
        docs, queries.load_default_tokenizer(spark), round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "offsets",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = queries.read_table(spark, sf_dir)
    current_step = None
    for _, stage in STAGES[:-1]:
        previous_step = current_step
        current_step = MaterializedStep(stage(spark, docs, sf_dir))
        docs = current_step.rows
        if previous_step:
            previous_step.drop()
    return STAGES[-1][1](spark, docs, sf_dir)
