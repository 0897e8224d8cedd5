"""Tests that approximate queries stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from boardcast.operators.estimates import estimate_frequent_terms
from boardcast.operators.training_sets import build_task_documents
from boardcast.plans import forecasts, text
from boardcast.sources.folder import FolderSource
from tests.brute_force import count_terms
from tests.comparison import collect_by_key, collect_records
from tests.tables import read_rows

parametrize_datasets = pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])


def read_tasks_with_due_date(folder):
    return [row for row in read_rows(folder, "tasks") if row["due_date"]]


def compute_exact_term_counts(folder):
    texts = (
        row[column] or ""
        for row in read_tasks_with_due_date(folder)
        for column in ("title", "description")
    )
    return count_terms(" ".join(texts))


def assert_frequent_terms(rows, exact_counts, size, relative_error):
    tolerance = math.ceil(relative_error * exact_counts.total())
    rows.sort(key=lambda row: (-row["estimated_count"], row["term"]))
    assert [row["term_rank"] for row in rows] == list(
        range(1, min(size, len(exact_counts)) + 1)
    )
    for row in rows:
        true_count = exact_counts[row["term"]]
        assert max(1, true_count - tolerance) <= row["estimated_count"] <= true_count
    min_selected_count = min((exact_counts[row["term"]] for row in rows), default=0)
    omitted_terms = exact_counts.keys() - {row["term"] for row in rows}
    assert all(
        exact_counts[term] <= min_selected_count + tolerance for term in omitted_terms
    )


@parametrize_datasets
def test_frequent_terms(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = collect_records(text.approx_text_vocabulary(spark, folder))
    assert_frequent_terms(rows, compute_exact_term_counts(folder), 4000, 1e-5)


def test_frequent_terms_when_blocks_prune_rare_terms(spark, medium, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    documents_df = build_task_documents(
        FolderSource(spark, medium).read("tasks")
    ).repartition(3)
    rows = collect_records(
        estimate_frequent_terms(documents_df, size=150, error=0.001, block_size=5000)
    )
    exact_counts = compute_exact_term_counts(medium)
    assert any(row["estimated_count"] < exact_counts[row["term"]] for row in rows)
    assert_frequent_terms(rows, exact_counts, 150, 0.001)


@parametrize_datasets
def test_encoder_sizes(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tasks = read_tasks_with_due_date(folder)
    expected = {
        "assignee": Counter(
            -1 if t["assigned_to"] is None else t["assigned_to"] for t in tasks
        ),
        "priority": Counter(t["priority"] or "" for t in tasks),
        "term": compute_exact_term_counts(folder),
    }
    actual = collect_by_key(text.approx_encoder_sizes(spark, folder), "encoder")
    assert actual.keys() == expected.keys()
    for encoder, value_counts in expected.items():
        assert actual[encoder]["value_count"] == value_counts.total()
        assert actual[encoder]["distinct_estimate"] == pytest.approx(
            len(value_counts), rel=0.05
        )


@parametrize_datasets
def test_risk_quantiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    risks_by_model = defaultdict(list)
    for row in read_rows(folder, "task_forecasts"):
        if row["logged_risk"] is not None and 0 <= row["logged_risk"] <= 1:
            bisect.insort(risks_by_model[row["model_version"]], row["logged_risk"])

    actual = collect_by_key(
        forecasts.approx_risk_quantiles(spark, folder), "model_version", "pct"
    )
    assert actual.keys() == {
        (model, pct) for model in risks_by_model for pct in (5, 25, 50, 75, 95)
    }
    for (model, pct), row in actual.items():
        sorted_risks = risks_by_model[model]
        count = len(risks_by_model[model])
        assert row["row_count"] == count and row["risk"] in sorted_risks
        assert (
            bisect.bisect_left(sorted_risks, row["risk"])
            <= (pct / 100 + 0.001) * count + 1
        )
        assert (
            bisect.bisect_right(sorted_risks, row["risk"])
            >= (pct / 100 - 0.001) * count - 1
        )
