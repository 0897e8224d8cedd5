"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., 2013). In each epoch, every shard trains from the same
initial state and the resulting states are averaged (McDonald et al., 2010). The model has a fixed
size, so scoring is a row-wise transformation: one sparse dot product per text.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import flag_run_starts, mix_hash, counts_to_group_ids
from boardcast.llm.texts import (
    Words,
    ngram_hashes,
    bind_group_function,
    rechunk_batches,
    make_text_udf,
)
from boardcast.sources.steps import (
    MaterializedStep,
    sample_by_lowest_hash,
    shuffle_cleanup_enabled,
)

# Character classes for word shape features. Any byte not remapped below is its own class.
BYTE_KINDS = np.arange(256)
BYTE_KINDS[ord("0") : ord("9") + 1] = ord("0")
BYTE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
BYTE_KINDS[ord("a") : ord("z") + 1] = ord("a")
BYTE_KINDS[0x80:] = ord("a")


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters. ``most_examples`` caps the labelled training data via a seeded sample by id."""

    feature_bits: int = 20
    longest_gram: int = 2
    learning_rate: float = 0.5
    smoothing: float = 0.5
    l1: float = 0.05
    l2: float = 0.1
    passes: int = 3
    most_examples: int = 32_768
    examples_per_shard: int = 2_048
    seed: int = 42


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has the features and values in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character class and whether it repeats the previous word."""
    is_run_start = flag_run_starts(hashes)
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    first_class, last_class = (
        BYTE_KINDS[words.texts.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    return mix_hash(first_class << 9 | last_class << 1 | is_run_start)


def featurize(texts: pa.Array, settings: ClassifierSettings) -> SparseRows:
    """Return the square roots of the relative frequencies of each text's hashed n-grams.

    N-grams are built from both words and word shapes, since shapes generalise to unseen words.
    Feature 0 is the intercept.
    """
    words = Words.of(texts)
    bits = settings.feature_bits
    hashes = words.hashes()
    packed_keys = [np.arange(len(texts)) << bits]
    shapes = _word_shapes(words, hashes)
    for ngram_size in range(1, settings.longest_gram + 1):
        rows, starts = words.windows(ngram_size)
        for tokens in (hashes, shapes):
            features = (ngram_hashes(tokens, ngram_size)[starts] >> (64 - bits)).astype(
                np.int64
            )
            packed_keys.append(rows << bits | np.maximum(features, 1))
    packed_keys = np.sort(np.concatenate(packed_keys))
    starts = np.flatnonzero(flag_run_starts(packed_keys))
    rows = packed_keys[starts] >> bits
    features = packed_keys[starts] & (2**bits - 1)
    values = np.sqrt(
        np.diff(starts, append=len(packed_keys)) / np.maximum(words.counts, 1)[rows]
    )
    values[features == 0] = 1.0
    return SparseRows(
        np.searchsorted(rows, np.arange(len(texts) + 1)), features, values
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _compute_ftrl_weights(
    grad_sums: np.ndarray, sq_sums: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss. L1 makes most of them 0."""
    thresholded = np.clip(grad_sums, -settings.l1, settings.l1) - grad_sums
    return thresholded / (
        (settings.smoothing + np.sqrt(sq_sums)) / settings.learning_rate + settings.l2
    )


def update_ftrl_state(
    state: np.ndarray, rows: SparseRows, labels: list, settings: ClassifierSettings
) -> None:
    """Update the sums of adjusted and squared gradients in place, one example at a time."""
    grad_sums, sq_sums = state
    for start, end, label in zip(rows.offsets, rows.offsets[1:], labels):
        features = rows.features[start:end]
        values = rows.values[start:end]
        old_sq_sums = sq_sums[features]
        weights = _compute_ftrl_weights(grad_sums[features], old_sq_sums, settings)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sums = old_sq_sums + gradient**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / settings.learning_rate
        grad_sums[features] += gradient - sigma * weights
        sq_sums[features] = new_sq_sums


def _compute_shard_deltas(
    start: Broadcast, settings: ClassifierSettings, shard: pa.Table
) -> pa.Table:
    state = start.value.copy()
    sorted_shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
    for batch in rechunk_batches(sorted_shard.to_batches()):
        update_ftrl_state(
            state,
            featurize(batch["text"], settings),
            batch["label"].to_pylist(),
            settings,
        )
    state -= start.value
    features = np.flatnonzero(state[1])
    return pa.table([features, *state[:, features]], ["feature", "gradient", "square"])


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with one weight per hashed feature."""

    weights: np.ndarray
    settings: ClassifierSettings

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each ``text`` has label 1.

        The full text is the only model input. A null or empty text gets the intercept's score.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        settings = self.settings

        def score_batch(texts: pa.Array) -> pa.Array:
            rows = featurize(texts, settings)
            terms = broadcast_weights.value[rows.features] * rows.values
            return pa.array(
                _sigmoid(np.bincount(counts_to_group_ids(np.diff(rows.offsets)), terms))
            )

        return docs.withColumn(
            output_col, make_text_udf(lambda: score_batch, "double")("text")
        )

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        wrapped = docs.select("text", F.struct("*").alias("row"))
        return self.score(wrapped).filter(F.col("score") >= threshold).select("row.*")


def is_held_out(doc_id: Column | str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout set: one id in ``num_folds``, chosen by CRC-32."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % num_folds == 0


def _examples(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled = sample_by_lowest_hash(
        mean_labels, F.xxhash64("doc_id", F.lit(settings.seed)), settings.most_examples
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train a model to predict ``label`` (0 or 1) from text, joining ``labels`` on ``doc_id``.

    Null ids and other label values are ignored, and multiple labels for one id are averaged.
    Duplicate documents count as separate examples. With no examples, every score is 0.5. The model
    does not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    examples = MaterializedStep(_examples(docs, labels, settings))
    shard_count = math.ceil(examples.count / settings.examples_per_shard)
    state = np.zeros((2, 2**settings.feature_bits))
    for epoch in range(settings.passes if shard_count else 0):
        broadcast_state = spark.sparkContext.broadcast(state)
        deltas = (
            examples.rows.withColumn("turn", F.xxhash64("doc_id", "text", F.lit(epoch)))
            .groupBy(F.pmod("turn", F.lit(shard_count)).alias("shard"))
            .applyInArrow(
                bind_group_function(_compute_shard_deltas, broadcast_state, settings),
                "feature long, gradient double, square double",
            )
        )
        with shuffle_cleanup_enabled(spark):
            summed_deltas = (
                deltas.groupBy("feature").sum("gradient", "square").toArrow()
            )
        features, *sums = (column.to_numpy() for column in summed_deltas.columns)
        state[:, features] += np.stack(sums) / shard_count
        broadcast_state.destroy()
    examples.drop()
    return QualityModel(
        _compute_ftrl_weights(*state, settings).astype(np.float32), settings
    )
