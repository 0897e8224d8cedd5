"""Vocabulary and TF-IDF queries over task text."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.operators.estimates import (
    estimate_encoder_sizes,
    estimate_frequent_terms,
)
from boardcast.operators.partitioning import ensure_min_partitions
from boardcast.operators.training_sets import build_task_documents
from boardcast.operators.vocabulary import TextEncoder, fit_vocabulary
from boardcast.sources.folder import FolderSource


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(
        build_task_documents(FolderSource(spark, folder).read("tasks"))
    )


def text_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 4,000 most frequent terms with their inverse document frequencies."""
    return fit_vocabulary(_read_documents(spark, folder))


def task_text_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return L2-normalized TF-IDF weights for each task's text."""
    documents_df = _read_documents(spark, folder)
    weights_df = TextEncoder.fit(documents_df).weights(documents_df, "task_id")
    return weights_df.select("task_id", "term", "term_count", "weight")


def approx_text_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 4,000 most frequent terms without shuffling rare terms."""
    return estimate_frequent_terms(_read_documents(spark, folder))


def approx_encoder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct assignees, priorities and terms to encode."""
    return estimate_encoder_sizes(FolderSource(spark, folder).read("tasks"))
