"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest

from boardcast.plans import (
    assignees,
    assignees_sql,
    audits,
    audits_sql,
    boards,
    boards_sql,
    candidates,
    candidates_sql,
    dataset,
    dataset_sql,
    delivery,
    delivery_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    training_data,
    training_data_sql,
)
from tests.comparison import (
    assert_same_rows,
    run_duckdb_query,
    get_executed_plan,
    collect_records,
)

SQL_BY_QUERY = {
    boards.source_snapshot: boards_sql.SOURCE_SNAPSHOT,
    boards.source_integrity_report: boards_sql.SOURCE_INTEGRITY_REPORT,
    boards.board_final_columns: boards_sql.BOARD_FINAL_COLUMNS,
    boards.task_milestones: boards_sql.TASK_MILESTONES,
    dataset.task_dataset_export: dataset_sql.TASK_DATASET_EXPORT,
    dataset.task_dataset_first_n: dataset_sql.TASK_DATASET_FIRST_N,
    dataset.task_dataset_csv_read_back: dataset_sql.TASK_DATASET_CSV_READ_BACK,
    dataset.task_dataset_incremental_refresh: dataset_sql.TASK_DATASET_INCREMENTAL_REFRESH,
    delivery.delivery_report: delivery_sql.DELIVERY_REPORT,
    delivery.delivery_by_assignee: delivery_sql.DELIVERY_BY_ASSIGNEE,
    delivery.delivery_by_priority: delivery_sql.DELIVERY_BY_PRIORITY,
    delivery.delivery_by_project_month: delivery_sql.DELIVERY_BY_PROJECT_MONTH,
    delivery.estimate_accuracy_by_points: delivery_sql.ESTIMATE_ACCURACY_BY_POINTS,
    delivery.column_dwell_times: delivery_sql.COLUMN_DWELL_TIMES,
    assignees.assignee_profile: assignees_sql.ASSIGNEE_PROFILE,
    assignees.assignee_serving_history: assignees_sql.ASSIGNEE_SERVING_HISTORY,
    assignees.training_serving_history_gap: assignees_sql.TRAINING_SERVING_HISTORY_GAP,
    assignees.assignee_task_history: assignees_sql.ASSIGNEE_TASK_HISTORY,
    assignees.assignee_delay_ranking: assignees_sql.ASSIGNEE_DELAY_RANKING,
    assignees.history_totals: assignees_sql.HISTORY_TOTALS,
    audits.task_audit: audits_sql.TASK_AUDIT,
    audits.label_disagreements: audits_sql.LABEL_DISAGREEMENTS,
    audits.reopened_task_audit: audits_sql.REOPENED_TASK_AUDIT,
    training_data.basic_training_set: training_data_sql.BASIC_TRAINING_SET,
    training_data.extended_training_set: training_data_sql.EXTENDED_TRAINING_SET,
    training_data.training_readiness: training_data_sql.TRAINING_READINESS,
    training_data.balanced_class_weights: training_data_sql.BALANCED_CLASS_WEIGHTS,
    training_data.median_imputation: training_data_sql.MEDIAN_IMPUTATION,
    text.text_vocabulary: text_sql.TEXT_VOCABULARY,
    text.task_text_tfidf: text_sql.TASK_TEXT_TFIDF,
    features.basic_feature_matrix: features_sql.BASIC_FEATURE_MATRIX,
    features.extended_feature_matrix: features_sql.EXTENDED_FEATURE_MATRIX,
    features.audit_feature_explanation: features_sql.AUDIT_FEATURE_EXPLANATION,
    features.feature_catalog: features_sql.FEATURE_CATALOG,
    features.imported_task_features: features_sql.IMPORTED_TASK_FEATURES,
    features.imported_task_durations: features_sql.IMPORTED_TASK_DURATIONS,
    forecasts.forecast_confusion_f1: forecasts_sql.FORECAST_CONFUSION_F1,
    forecasts.forecast_classification_report: forecasts_sql.FORECAST_CLASSIFICATION_REPORT,
    forecasts.forecast_reliability_curve: forecasts_sql.FORECAST_RELIABILITY_CURVE,
    forecasts.forecast_ranking_quality: forecasts_sql.FORECAST_RANKING_QUALITY,
    forecasts.forecast_risk_distribution: forecasts_sql.FORECAST_RISK_DISTRIBUTION,
    forecasts.forecast_effort_error: forecasts_sql.FORECAST_EFFORT_ERROR,
    forecasts.forecast_advice: forecasts_sql.FORECAST_ADVICE,
    forecasts.missed_delay_audit: forecasts_sql.MISSED_DELAY_AUDIT,
    candidates.candidate_ranking: candidates_sql.CANDIDATE_RANKING,
    candidates.reassignment_recommendation: candidates_sql.REASSIGNMENT_RECOMMENDATION,
    candidates.response_documents: candidates_sql.RESPONSE_DOCUMENTS,
    candidates.history_at_scoring_time: candidates_sql.HISTORY_AT_SCORING_TIME,
    candidates.unseen_assignee_demand: candidates_sql.UNSEEN_ASSIGNEE_DEMAND,
    streams.task_milestones_stream: streams_sql.TASK_MILESTONES_STREAM,
    streams.assignee_history_stream: assignees_sql.ASSIGNEE_SERVING_HISTORY,
    streams.forecast_monitor_stream: streams_sql.FORECAST_MONITOR_STREAM,
}

# The exports reject empty tables, and the snapshot's SQL cannot list an empty table's columns.
QUERIES_REQUIRING_ROWS = {
    dataset.task_dataset_export,
    dataset.task_dataset_first_n,
    boards.source_snapshot,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(spark, small, query):
    expected = run_duckdb_query(small, SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(query(spark, small), expected)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_with_cluster_config(
    spark, awkward, as_on_a_cluster, query
):
    result_df = query(spark, awkward)
    expected = run_duckdb_query(awkward, SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(collect_records(result_df), expected)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_executed_plan(result_df)


@parametrize_queries(
    [query for query in SQL_BY_QUERY if query not in QUERIES_REQUIRING_ROWS]
)
def test_matches_sql_on_empty_tables(spark, empty, query):
    assert_same_rows(query(spark, empty), run_duckdb_query(empty, SQL_BY_QUERY[query]))
