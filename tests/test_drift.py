"""Tests for drift between training and request inputs, checked against a NumPy reference."""

import numpy as np
import pytest

from boardcast.errors import SourceError
from boardcast.operators.basic_features import BASIC_NUMERIC_COLUMNS
from boardcast.operators.extended_features import FEATURE_NAMES, PRIORITY_FLAGS
from boardcast.plans import features, training_data_sql
from tests.brute_force import read_valid_requests
from tests.comparison import assert_same_rows, run_duckdb_query, collect_records
from tests.tables import make_request as call
from tests.tables import write_tables


def compute_expected_drift(model, input_name, column, train_rows, request_rows):
    train_values, request_values = (
        np.sort([float(row[column]) for row in rows])
        for rows in (train_rows, request_rows)
    )
    out_of_range_count = ks_statistic = None
    if len(train_values) and len(request_values):
        out_of_range_count = int(
            (
                (request_values < train_values[0]) | (request_values > train_values[-1])
            ).sum()
        )
        ks_statistic = max(
            abs(np.mean(train_values <= x) - np.mean(request_values <= x))
            for x in {*train_values, *request_values}
        )
    return {
        "model": model,
        "input_name": input_name,
        "train_count": len(train_values),
        "request_count": len(request_values),
        "train_mean": train_values.mean() if len(train_values) else None,
        "request_mean": request_values.mean() if len(request_values) else None,
        "outside_count": out_of_range_count,
        "max_gap": ks_statistic,
    }


@pytest.fixture
def only_requests(tmp_path):
    return write_tables(tmp_path, basic_requests=[call(1, {"puntos": 3})])


@pytest.mark.parametrize("tables", ["small", "awkward", "only_requests"])
def test_input_drift_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    basic_requests = read_valid_requests(folder, "basic").values()
    basic_inputs = (
        run_duckdb_query(folder, training_data_sql.BASIC_TRAINING_SET),
        basic_requests,
    )
    extended_train_rows = [
        row
        | {
            flag: row["priority"] == priority
            for flag, priority in PRIORITY_FLAGS.items()
        }
        for row in run_duckdb_query(folder, training_data_sql.EXTENDED_TRAINING_SET)
    ]
    extended_request_rows = collect_records(
        features.extended_request_features(spark, folder)
    )
    expected = [
        compute_expected_drift("basic", name, name, *basic_inputs)
        for name in BASIC_NUMERIC_COLUMNS
    ]
    expected += [
        compute_expected_drift(
            "extended", name, column, extended_train_rows, extended_request_rows
        )
        for column, name in FEATURE_NAMES.items()
    ]
    assert_same_rows(features.request_input_drift(spark, folder), expected)


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    spark.range(1).toDF("request_id").write.parquet(
        str(tmp_path / "basic_requests.parquet")
    )
    with pytest.raises(SourceError, match="basic_requests.body is missing"):
        features.request_input_drift(spark, str(tmp_path))
