"""Tests for the quality classifier on held-out labels and the quality rules against brute force."""

import math
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardcast.llm import queries
from boardcast.llm.quality_classifier import (
    ClassifierSettings,
    SparseRows,
    featurize,
    fit_quality_model,
    is_held_out,
    update_ftrl_state,
)
from boardcast.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from boardcast.llm.robust_covariance import (
    CovarianceSettings,
    chi_square_quantile,
    fit_robust_estimates,
)
from tests.comparison import collect_by_key
from tests.llm.brute_force import compute_text_stats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    make_documents_df,
)


def test_updates_match_ftrl_proximal():
    settings = ClassifierSettings(learning_rate=0.3, smoothing=1.0, l1=0.2, l2=0.5)
    values = [2.0, 0.5, 1.0, 3.0]
    labels = [1, 1, 0, 1]
    z = n = 0.0
    for value, label in zip(values, labels):
        weight = (
            0
            if abs(z) <= 0.2
            else -(z - math.copysign(0.2, z)) / ((1 + n**0.5) / 0.3 + 0.5)
        )
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        z = z + gradient - ((n + gradient**2) ** 0.5 - n**0.5) / 0.3 * weight
        n = n + gradient**2
    state = np.zeros((2, 1))
    update_ftrl_state(
        state,
        SparseRows(np.arange(5), np.zeros(4, int), np.array(values)),
        labels,
        settings,
    )
    assert state.ravel() == pytest.approx([z, n])


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "ha ha"]
    settings = ClassifierSettings()
    per_text = [featurize(pa.array([text], pa.string()), settings) for text in texts]
    batched = featurize(pa.array(texts), settings)
    assert np.array_equal(
        batched.features, np.concatenate([rows.features for rows in per_text])
    )
    assert np.array_equal(
        batched.values, np.concatenate([rows.values for rows in per_text])
    )


def test_classifier_is_accurate_on_held_out_documents(spark, medium):
    scores = collect_by_key(queries.quality_scores(spark, medium), "doc_id")
    assert scores.keys() == {row["doc_id"] for row in read_sample_rows(medium)}
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [
        row
        for row in read_sample_rows(medium, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        doc_ids = [row["doc_id"] for row in held_out_rows if row["quality"] == label]
        assert mean(scores[doc_id]["predicted"] == label for doc_id in doc_ids) > 0.9


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, small, tmp_path
):
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = queries.read_table(spark, small, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, small)
    other_model = queries.train_quality_model(docs.repartition(5), str(tmp_path))
    assert np.array_equal(
        queries.train_quality_model(docs, small).weights, other_model.weights
    )


def test_classifier_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    label_rows = [
        (row[0], int(len(row[1] or "") > 100)) for row in make_edge_case_rows()
    ] + [(1, None), (8, 7)]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = fit_quality_model(
        docs, labels, ClassifierSettings(most_examples=15, examples_per_shard=6)
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    accepted = model.accepted(docs, 0.7).collect()
    assert [row.score for row in accepted] == ["mine"] * sum(
        row.score >= 0.7 for row in scored
    )
    untrained_model = fit_quality_model(make_documents_df(spark, []), labels)
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(1.959964**2)
    assert chi_square_quantile(0.975, 2) == pytest.approx(-2 * math.log(0.025))


def test_robust_estimates_tolerate_20_percent_outliers(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    centers = {"hot": (0, 0), "cold": (30, -5)}
    rows = []
    for group, size in (("hot", 8000), ("cold", 2000)):
        points = rng.multivariate_normal(centers[group], covariance, size)
        points[: size // 5] += (3, -3)
        rows += [{"group": group, "vector": point} for point in points.tolist()]
    vectors_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    estimates = collect_by_key(
        fit_robust_estimates(vectors_df, CovarianceSettings((1e-3, 1e-3))), "group"
    )
    for group, center in centers.items():
        whitening = np.reshape(estimates[group]["whitening"], (2, 2))
        assert estimates[group]["center"] == pytest.approx(center, abs=0.1)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, abs=0.15
        )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + [(5, "a b\n\n \na b\n a b\n \na b #<")], []]
)
def test_text_stats_and_fixed_thresholds(spark, rows):
    results = apply_quality_rules(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    actual = Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS[:5])) for row in results
    )
    assert actual == Counter((row[0], *compute_text_stats(row[1])) for row in rows)
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed and row.distance is None


def test_outliers_are_detected_per_source(spark):
    def format_as_table(text):
        return text.replace(" ", "| ")

    rows = [(n, generate_text(n, 150), "en", "stories") for n in range(60)]
    rows += [
        (n, format_as_table(generate_text(n, 600)), "en", None) for n in range(60, 95)
    ]
    rows += [
        (100, format_as_table(generate_text(0, 600)), "en", "stories"),
        (101, generate_text(1, 150), "en", None),
    ]
    rows += [
        (102, generate_text(2, 150).upper(), "en", "tiny"),
        (103, generate_text(3, 5000), "en", "tiny"),
    ]
    results = apply_quality_rules(make_documents_df(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {100, 101, 102}


def test_quality_rules_agree_with_sample_labels(spark, medium):
    results = collect_by_key(queries.quality_rules(spark, medium), "doc_id")
    eligible_rows = [
        row
        for row in read_sample_rows(medium, "labels")
        if not results[row["doc_id"]]["base_failed"]
    ]
    for label in (0, 1):
        doc_ids = [row["doc_id"] for row in eligible_rows if row["quality"] == label]
        assert mean(results[doc_id]["kept"] == label for doc_id in doc_ids) > 0.97
