"""Evaluate the models with default settings on held-out tasks from the sample tables."""

import json
import math
from collections import defaultdict
from functools import partial
from pathlib import Path
from statistics import correlation, mean

import pytest

from boardcast.concurrency import run_concurrently
from boardcast.plans import audits_sql, features_sql, models, scoring, training_data_sql
from boardcast.plans.trained import get_trained_bundle_path
from boardcast.sources.folder import FolderSource
from boardcast.sources.versions import resolve_current_folder
from tests.brute_force import roc_auc, read_valid_requests
from tests.comparison import run_duckdb_query, collect_by_key, collect_records

TRAINING_QUERIES = [
    models.basic_model_training,
    models.basic_model_without_days_to_due,
    models.extended_model_training,
    models.extended_model_without_test_history,
    models.forest_out_of_fold_risk,
    models.calibrated_risk_model,
    models.effort_network_training,
    models.saved_models_reload,
    scoring.saved_bundle_diagnosis,
    scoring.retraining_backtest,
]


@pytest.fixture(scope="module")
def results(spark, medium):
    """Run all training queries concurrently and return their rows, keyed by query."""

    def run_query(query):
        return collect_records(query(spark, medium))

    return dict(
        zip(
            TRAINING_QUERIES,
            run_concurrently(
                spark, [partial(run_query, query) for query in TRAINING_QUERIES]
            ),
        )
    )


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def assert_labels_match_sql(rows, folder, sql, label_col="is_late"):
    expected = {row["task_id"]: row[label_col] for row in run_duckdb_query(folder, sql)}
    assert len(rows) == len(expected)
    assert {row["task_id"]: row[label_col] for row in rows} == expected


def assert_valid_risk_scores(rows, risk_col="risk"):
    assert all(
        0 <= row[risk_col] <= 1 and row["predicted"] == (row[risk_col] > 0.5)
        for row in rows
    )


def compute_model_and_baseline_mae(rows):
    """Return the test MAE of the model and of a baseline that predicts the training mean."""
    train_mean = mean(row["actual_days"] for row in filter_by_split(rows, "train"))
    test_rows = filter_by_split(rows, "test")
    return (
        mean(abs(row["effort_days"] - row["actual_days"]) for row in test_rows),
        mean(abs(train_mean - row["actual_days"]) for row in test_rows),
    )


def test_basic_model(results, medium):
    rows = results[models.basic_model_training]
    test_rows = filter_by_split(rows, "test")
    assert_labels_match_sql(rows, medium, training_data_sql.BASIC_TRAINING_SET)
    assert_valid_risk_scores(rows)
    assert len(test_rows) == math.ceil(len(rows) / 5)
    true_positives = sum(row["predicted"] * row["is_late"] for row in test_rows)
    f1 = (
        2 * true_positives / sum(row["predicted"] + row["is_late"] for row in test_rows)
    )
    assert {row["test_f1"] for row in rows} == {f1}
    assert f1 > 0.9


def test_basic_model_is_predictive_without_target_leakage(results):
    rows = results[models.basic_model_without_days_to_due]
    assert_valid_risk_scores(rows)
    assert 0.7 < roc_auc(filter_by_split(rows, "test")) < 0.95


@pytest.mark.parametrize(
    "query",
    [models.extended_model_training, models.extended_model_without_test_history],
)
def test_extended_models(results, medium, query):
    rows = results[query]
    assert_labels_match_sql(rows, medium, training_data_sql.EXTENDED_TRAINING_SET)
    assert_valid_risk_scores(rows)
    assert roc_auc(filter_by_split(rows, "test")) > 0.7
    model_mae, baseline_mae = compute_model_and_baseline_mae(rows)
    assert model_mae < 0.8 * baseline_mae


def test_out_of_fold_risk(results, medium):
    rows = results[models.forest_out_of_fold_risk]
    assert_labels_match_sql(rows, medium, training_data_sql.EXTENDED_TRAINING_SET)
    assert_valid_risk_scores(rows, "raw_risk")
    assert {row["fold"] for row in rows} == set(range(5))
    assert roc_auc(rows, "raw_risk") > 0.7


def test_calibrated_risk_matches_late_rate_and_improves_brier_score(results):
    rows = results[models.calibrated_risk_model]
    test_rows = filter_by_split(rows, "test")
    base_rate = mean(row["is_late"] for row in filter_by_split(rows, "train"))

    def compute_brier_score(get_risk):
        return mean((get_risk(row) - row["is_late"]) ** 2 for row in test_rows)

    calibrated_brier = compute_brier_score(lambda row: row["risk"])
    assert abs(mean(row["risk"] - row["is_late"] for row in test_rows)) < 0.03
    assert calibrated_brier < compute_brier_score(lambda row: row["raw_risk"])
    assert calibrated_brier < compute_brier_score(lambda row: base_rate)


def test_effort_network(results, medium):
    rows = results[models.effort_network_training]
    assert_labels_match_sql(
        rows, medium, training_data_sql.EXTENDED_TRAINING_SET, "actual_days"
    )
    model_mae, baseline_mae = compute_model_and_baseline_mae(rows)
    [(num_epochs, test_mae)] = {(row["passes"], row["test_mae"]) for row in rows}
    assert 1 < num_epochs < 2000
    assert test_mae == pytest.approx(model_mae) and model_mae < 0.8 * baseline_mae


def test_training_is_reproducible(results):
    def get_scores(query, column):
        return {row["task_id"]: row[column] for row in results[query]}

    for standalone_query, column in [
        (models.calibrated_risk_model, "risk"),
        (models.effort_network_training, "effort_days"),
    ]:
        combined_scores = get_scores(models.extended_model_training, column)
        assert get_scores(standalone_query, column) == pytest.approx(combined_scores)


def test_save_and_load_preserves_predictions(results):
    scores = defaultdict(list)
    for row in results[models.saved_models_reload]:
        assert row["score_after"] == row["score_before"]
        scores[row["model"]].append(row["score_after"])
    assert {model: len(values) for model, values in scores.items()} == {
        "basic_risk": len(results[models.basic_model_training]),
        "extended_risk": len(results[models.extended_model_training]),
        "extended_effort": len(results[models.extended_model_training]),
    }
    assert all(len(set(values)) > 1 for values in scores.values())


def test_report_is_saved_with_bundle(spark, results, medium):
    folder = resolve_current_folder(
        spark, get_trained_bundle_path(FolderSource(spark, medium))
    )
    report = json.loads(Path(folder.removeprefix("file:"), "report.json").read_text())
    rows = results[models.extended_model_training]
    assert sum(report["class_balance"].values()) == len(rows)
    assert report["calibration_folds"] == 5
    assert [entry["line"] for entry in report["classes"]] == [
        "on_time",
        "late",
        "macro",
        "weighted",
    ]
    assert sum(bucket["row_count"] for bucket in report["reliability"]) == len(
        filter_by_split(rows, "test")
    )
    assert report["effort_error"][0]["mae_days"] == pytest.approx(
        compute_model_and_baseline_mae(rows)[0]
    )


def test_top_feature_importances(spark, results, medium):
    top_features = collect_by_key(
        models.top_feature_importances(spark, medium), "importance_rank"
    )
    catalog = run_duckdb_query(medium, features_sql.FEATURE_CATALOG)
    importances = [top_features[rank]["importance"] for rank in range(1, 11)]
    assert (
        len(top_features) == 10
        and importances == sorted(importances, reverse=True)
        and sum(importances) <= 1
    )
    assert all(
        {column: row[column] for column in catalog[0]} in catalog
        for row in top_features.values()
    )
    assert top_features[1]["feature_name"] == "user_delay_rate"


def test_overdue_basic_requests_have_high_risk(spark, results, medium):
    rows = collect_records(scoring.basic_request_scoring(spark, medium))
    assert mean(row["risk"] for row in rows if row["days_to_due"] <= -2) > 0.7
    assert mean(row["risk"] for row in rows if row["days_to_due"] >= 0) < 0.3


def test_predicted_effort_increases_with_points(spark, results, medium):
    valid_requests = read_valid_requests(medium, "extended")
    rows = collect_records(scoring.extended_request_scoring(spark, medium))

    def compute_mean_effort(min_points, max_points):
        rows_in_range = (
            row
            for row in rows
            if min_points <= valid_requests[row["request_id"]]["points"] <= max_points
        )
        return mean(row["effort_days"] for row in rows_in_range)

    assert compute_mean_effort(8, 21) > 2 * compute_mean_effort(1, 3) > 0


def test_history_features_improve_replay_auc(spark, results, medium):
    rows = collect_records(scoring.prediction_replay(spark, medium))
    assert_labels_match_sql(rows, medium, audits_sql.TASK_AUDIT)
    auc_with_history = roc_auc(rows, "risk_with_history")
    assert 0.55 < roc_auc(rows) < auc_with_history - 0.02 and auc_with_history > 0.7


def test_mean_risk_correlates_with_assignee_late_rate(spark, results, medium):
    rows = collect_records(scoring.assignee_model_diagnosis(spark, medium))
    frequent_assignees = [row for row in rows if row["completed_count"] >= 30]
    assert (
        correlation(
            [row["mean_risk"] for row in frequent_assignees],
            [row["late_rate"] for row in frequent_assignees],
        )
        > 0.8
    )


def test_backtested_bundles_generalize_to_later_tasks(results):
    rows = results[scoring.retraining_backtest]
    assert roc_auc([row for row in rows if row["bundle"] == "old"]) > 0.6
    assert roc_auc([row for row in rows if row["bundle"] == "retrained"]) > 0.65


def test_old_bundle_assigns_higher_risk_to_late_tasks(results, medium):
    labels = {
        row["task_id"]: row["is_late"]
        for row in run_duckdb_query(medium, audits_sql.TASK_AUDIT)
    }
    risks_by_label = defaultdict(list)
    for row in results[scoring.saved_bundle_diagnosis]:
        if row["source"] == "task":
            risks_by_label[labels[row["row_id"]]].append(row["risk"])
    assert mean(risks_by_label[1]) > mean(risks_by_label[0])
