"""Secret scanning, with a random forest to filter out false positives.

Regular expressions find the candidates. An MLlib random forest trained on labelled findings scores
each one by its length, character-class transitions, corpus dictionary coverage, path and context
words. The fitted trees are broadcast as arrays, so detection, scoring and redaction run as a single
map over the documents, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.errors import InsufficientDataError
from boardcast.llm.documents import with_struct_fields
from boardcast.llm.secret_candidates import (
    FEATURE_NAMES,
    FeatureExtractor,
    Finding,
    find_candidate_spans,
    extract_finding,
)
from boardcast.llm.texts import rechunk_batches, make_text_udf
from boardcast.models.ensembles import ForestClassifier
from boardcast.sources.scratch import checkpoint_rows, new_scratch_path
from boardcast.sources.steps import MaterializedStep, sample_by_lowest_hash

REDACTION = "[REDACTED]"
FOREST_PARTITIONS = 4
COUNTING_CHUNK_BYTES = 2**23
SECRET_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
SCAN_RESULT_SCHEMA = "n_candidates int, secrets array<struct<start: int, end: int, score: double>>, redacted string"


@dataclass(frozen=True)
class ScanSettings:
    """Scanner settings. Training uses a seeded sample of at most ``most_findings`` findings."""

    trees: int = 60
    depth: int = 12
    threshold: float = 0.5
    dictionary_words: int = 20_000
    most_findings: int = 200_000
    seed: int = 42


class Forest(NamedTuple):
    """A random forest stored as flat node arrays.

    Each leaf is its own child. ``shares`` holds the fraction of secrets at each node.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def scores(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's secret probability, averaged over the leaves it reaches."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        rows = np.arange(len(feature_matrix))[:, None]
        while True:
            goes_right = (
                feature_matrix[rows, self.features[nodes]] > self.thresholds[nodes]
            )
            previous_nodes = nodes
            nodes = self.children[nodes, goes_right.astype(np.int8)]
            if np.array_equal(previous_nodes, nodes):
                return self.shares[nodes].mean(axis=1)


def extract_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a fitted model to a :class:`Forest` by reading the node table that MLlib saves."""
    path = new_scratch_path(spark, "forest")
    model.save(path)
    saved_nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    class_counts = F.col("impurityStats")
    nodes = saved_nodes.select(
        "treeID",
        "id",
        F.greatest("split.featureIndex", F.lit(0)),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)),
        class_counts[1] / (class_counts[0] + class_counts[1]),
        *(F.greatest(child, "id") for child in ("leftChild", "rightChild")),
    )
    sorted_nodes = nodes.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    tree_ids, node_ids, features, thresholds, probabilities, *children = map(
        np.array, sorted_nodes.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    return Forest(
        roots, features, thresholds, (roots[tree_ids] + children).T, probabilities
    )


def _count_words(batches):
    for batch in rechunk_batches(batches, size=COUNTING_CHUNK_BYTES):
        word_counts = (
            pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            .flatten()
            .value_counts()
        )
        words, counts = word_counts.flatten()
        counts = pa.record_batch({"word": words, "count": counts})
        yield counts.filter(pc.match_substring_regex(words, "^[a-z]{4,15}$"))


def build_corpus_dictionary(docs: DataFrame, max_words: int) -> list[str]:
    """Return the most frequent words of 4 to 15 ASCII letters across all documents."""
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = MaterializedStep(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Bucket by log frequency so that only words in the top buckets are sorted and collected.
    bucket = F.floor(8 * F.log2("count"))
    min_bucket = 0
    running_total = 0
    for min_bucket, count in sorted(
        word_counts.rows.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + count) >= max_words:
            break
    top_words = (
        word_counts.rows.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .collect()
    )
    word_counts.drop()
    return [row.word for row in top_words]


def _scan_texts(
    describe: FeatureExtractor, forest: Forest, threshold: float, texts, paths
) -> pa.Array:
    texts, paths = texts.to_pylist(), paths.fill_null("").to_pylist()
    spans = [list(find_candidate_spans(text or "")) for text in texts]
    features = [
        describe(extract_finding(text, *span, path))
        for text, path, doc_spans in zip(texts, paths, spans)
        for span in doc_spans
    ]
    scores = iter(
        forest.scores(np.reshape(features, (-1, len(FEATURE_NAMES)))).tolist()
    )
    secrets = [
        [(*span, score) for span, score in zip(doc_spans, scores) if score >= threshold]
        for doc_spans in spans
    ]
    fields = {
        "n_candidates": pa.array(map(len, spans), pa.int32()),
        "secrets": pa.array(secrets, pa.list_(SECRET_TYPE)),
        "redacted": pa.array(map(_redact_secrets, texts, secrets), pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _redact_secrets(
    text: str | None, secrets: list[tuple[int, int, float]]
) -> str | None:
    if not secrets:
        return text
    starts, ends, _ = zip(*secrets)
    return REDACTION.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, None))
    )


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: list[str]
    threshold: float

    def scan(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Scan each full text and add ``n_candidates``, ``secrets`` and ``redacted`` columns.

        Secrets are code point spans with their scores. ``path_col`` names the column holding each
        document's path; a null path is treated as empty. A null text has no candidates and stays
        null, and malformed UTF-8 is replaced with U+FFFD. Every row is scanned, including
        duplicates. Existing columns are preserved unless an output column has the same name.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.forest), self.dictionary)
        )
        threshold = self.threshold

        def make_scanner():
            forest, dictionary = model_broadcast.value
            return partial(
                _scan_texts, FeatureExtractor(dictionary), Forest(*forest), threshold
            )

        scan_udf = make_text_udf(make_scanner, SCAN_RESULT_SCHEMA)
        return with_struct_fields(
            docs, scan_udf(F.make_valid_utf8("text"), F.make_valid_utf8(path_col))
        )


def fit_secret_model(
    findings: DataFrame, docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> SecretModel:
    """Train the random forest on ``findings``, using a dictionary built from ``docs``.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Null strings are treated as empty, and unlabelled findings are ignored. Both
    classes must be present.
    """
    dictionary = build_corpus_dictionary(docs, settings.dictionary_words)

    def make_featurizer():
        extractor = FeatureExtractor(dictionary)

        def featurize_batch(*columns: pa.Array) -> pa.Array:
            rows = map(
                Finding, *(column.fill_null("").to_pylist() for column in columns)
            )
            return pa.array(map(extractor, rows), pa.list_(pa.float64()))

        return featurize_batch

    features = make_text_udf(make_featurizer, "array<double>")(*Finding._fields)
    sample_hash = F.xxhash64(*Finding._fields, "is_secret", F.lit(settings.seed)).alias(
        "draw"
    )
    label = F.col("is_secret").cast("double").alias("label")
    labelled = findings.select(*Finding._fields, label, sample_hash).dropna(
        subset=["label"]
    )
    examples = checkpoint_rows(
        sample_by_lowest_hash(
            MaterializedStep(labelled).rows, F.col("draw"), settings.most_findings
        )
        .repartitionById(FOREST_PARTITIONS, F.hash("draw"))
        .sortWithinPartitions("draw")
        .select("label", array_to_vector(features).alias("features"))
    )
    if examples.agg(F.min("label") < F.max("label")).first()[0] is not True:
        raise InsufficientDataError(
            "the findings must hold both secrets and false positives"
        )
    model = ForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
    ).fit(examples)
    return SecretModel(
        extract_forest(docs.sparkSession, model), dictionary, settings.threshold
    )
