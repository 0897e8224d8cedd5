"""Tests that sigmoid calibration converges to the minimum cross-entropy."""

from collections import defaultdict

import numpy as np
import pytest

from boardcast.models.sigmoid import fit_sigmoids, fit_sigmoid_table
from boardcast.plans.forecasts import sigmoid_calibration_fit
from boardcast.plans.forecasts_sql import EVALUATED_FORECASTS_CTE
from tests.comparison import run_duckdb_query, collect_by_key


def assert_minimizes_cross_entropy(fit, pairs):
    """Assert that the gradient is zero at the fit, which is the minimum as the loss is convex."""
    risk, label = np.array(pairs, float).T
    late, on_time = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (late + 1) / (late + 2), 1 / (on_time + 2))
    margin = fit["slope"] * risk + fit["intercept"]
    residual = 1 / (1 + np.exp(-margin)) - target
    assert (fit["row_count"], fit["late_count"]) == (len(pairs), late)
    assert abs(residual.mean()) < 1e-9
    assert abs((residual * (risk - risk.mean())).mean()) < 1e-9 * np.ptp(risk)
    assert fit["cross_entropy"] == pytest.approx(
        (np.logaddexp(0, margin) - target * margin).mean()
    )


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_fit_converges_on_logged_forecasts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs_by_model = defaultdict(list)
    for row in run_duckdb_query(
        folder, f"{EVALUATED_FORECASTS_CTE} SELECT * FROM evaluated"
    ):
        pairs_by_model[row["model_version"]].append(
            (row["logged_risk"], row["is_late"])
        )
    fittable_models = {
        m
        for m, pairs in pairs_by_model.items()
        if all(len(set(values)) > 1 for values in zip(*pairs))
    }

    fits = collect_by_key(sigmoid_calibration_fit(spark, folder), "model_version")
    assert fits.keys() == fittable_models
    for model, fit in fits.items():
        assert_minimizes_cross_entropy(fit, pairs_by_model[model])


def test_fit_converges_on_edge_case_distributions(spark):
    pairs_by_model = {
        "two rows": [(0.1, 0), (0.9, 1)],
        "cleanly parted": [(0.4 + i / 1e4, int(i >= 1000)) for i in range(2000)],
        "backwards": [(0.2, 1)] * 30 + [(0.8, 0)] * 5,
        "nearly one risk": [(0.5, 0)] * 40 + [(0.500001, 1)] * 40,
        "one late outlier": [(i / 1e5, 0) for i in range(3000)] + [(1.0, 1)],
    }
    rows = [(model, *pair) for model, pairs in pairs_by_model.items() for pair in pairs]
    scored_df = spark.createDataFrame(rows, "name string, risk double, is_late int")
    fits = collect_by_key(fit_sigmoid_table(scored_df, "name"), "name")
    for model, pairs in pairs_by_model.items():
        assert_minimizes_cross_entropy(fits[model], pairs)


def test_constant_risk_gives_zero_slope(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.3, 0), (0, 0.3, 1)], "fold int, risk double, is_late int"
    )
    fit = fit_sigmoids(scored_df, "fold")[0]
    assert (fit.slope, fit.intercept, fit.is_determined) == (0, pytest.approx(0), False)
