"""Predefined corpus queries, each applying one operator to a full table in a data folder."""

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.llm import mixing, near_dedup, pieces, top_k, warc
from boardcast.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    is_held_out,
)
from boardcast.llm.quality_rules import apply_quality_rules
from boardcast.llm.secret_examples import generate_synthetic_findings
from boardcast.llm.secret_scan import SecretModel, fit_secret_model
from boardcast.llm.substring_dedup import remove_repeated_words
from boardcast.llm.suffix_dedup import remove_repeated_bytes
from boardcast.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHT_PATTERN = (3, 1, 2)
TOKENIZER_FILE = "piece_bpe_32k.model"
VECTOR_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_tokenizer(spark: SparkSession) -> Broadcast:
    """Load the SentencePiece model from the driver's ``TOKENIZER_DIR`` and broadcast it."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    return fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def train_secret_model(docs: DataFrame) -> SecretModel:
    """Train the secret-detection random forest on synthetic findings."""
    return fit_secret_model(generate_synthetic_findings(docs), docs)


def _removed_count() -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a text digest."""
    return remove_repeated_bytes(read_table(spark, folder)).select(
        "doc_id",
        (F.length("kept") + _removed_count()).alias("n_bytes"),
        _removed_count().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and byte span."""
    model = load_default_tokenizer(spark)
    return pieces.encode(read_table(spark, folder), model, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("offsets", -1).alias("bytes_spanned"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    docs = read_table(spark, folder)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = train_quality_model(docs, folder).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document when source weights cycle through 3, 1, 2."""
    docs = read_table(spark, folder)
    return mixing.build_mix_report(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_PATTERN)
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read the record metadata back."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and summarize each document."""
    return remove_repeated_words(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        _removed_count().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize_vector("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_k.top_k_inner_product(queries, vectors, NUM_NEIGHBOURS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the threshold and outlier checks."""
    return apply_quality_rules(read_table(spark, folder)).drop("n_lines", "n_capitals")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate count, detected secrets and redacted-text digest."""
    docs = read_table(spark, folder)
    scanned = train_secret_model(docs).scan(docs)
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_dedup.find_near_duplicate_clusters(read_table(spark, folder))
