"""Tests for column expressions on edge cases where the obvious Spark built-in behaves differently."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from boardcast.functions import advice, dates, numbers, text


def timestamp_lit(value):
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value):
    return F.lit(value).cast("date")


def double_lit(value):
    return F.lit(value).cast("double")


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_whole_days_are_elapsed_days_not_calendar_days(evaluate):
    start = timestamp_lit("2025-01-01 18:00:00")
    ends = [
        "2025-01-03 09:00:00",
        "2025-01-03 17:59:59.999999",
        "2025-01-03 18:00:00",
        None,
    ]
    assert evaluate(
        *(dates.whole_days_between(start, timestamp_lit(end)) for end in ends)
    ) == [1, 1, 2, None]


def test_durations_ignore_daylight_saving(evaluate):
    start = timestamp_lit("2025-03-29 03:00:00")
    end = timestamp_lit("2025-03-30 02:30:00")
    actual = evaluate(
        dates.whole_days_between(start, end), dates.fractional_days_between(start, end)
    )
    assert actual == [0, 23.5 / 24]


def test_finishing_any_time_on_due_date_is_not_late(evaluate):
    due_date = date_lit("2025-01-03")
    finish_times = [
        timestamp_lit("2025-01-03 23:59:59.999999"),
        timestamp_lit("2025-01-04 00:00:00"),
        timestamp_lit(None),
    ]
    assert evaluate(
        *(dates.is_late(finished_at, due_date) for finished_at in finish_times)
    ) == [0, 1, None]
    assert evaluate(
        *(dates.is_late_or_zero(finished_at, due_date) for finished_at in finish_times)
    ) == [0, 1, 0]


def test_days_to_due_rounds_down(evaluate):
    finish_times = [
        "2025-01-02 09:00:00",
        "2025-01-03",
        "2025-01-03 17:00:00",
        "2025-01-04 15:00:00",
    ]
    actual = evaluate(
        *(
            dates.days_to_due(timestamp_lit(finished_at), date_lit("2025-01-03"))
            for finished_at in finish_times
        )
    )
    assert actual == [0, 0, -1, -2]


def test_suggested_due_date_rounds_half_to_even_and_is_null_out_of_range(evaluate):
    efforts = [2.5, 3.5, -1.5, math.nan, math.inf, 3e6, -8e5, None]
    requested_at = timestamp_lit("2025-01-10 23:00:00")
    actual = evaluate(
        *(
            dates.suggested_due_date(requested_at, double_lit(effort))
            for effort in efforts
        )
    )
    assert actual == [
        date(2025, 1, 12),
        date(2025, 1, 14),
        date(2025, 1, 8),
        *[None] * 5,
    ]


def test_round_half_even_uses_double_precision(evaluate):
    values = [1.015, 0.125, 0.375]
    assert evaluate(*(numbers.round_half_even(double_lit(v), 2) for v in values)) == [
        1.01,
        0.12,
        0.38,
    ]


def test_non_finite_numbers_become_zero(evaluate):
    values = [math.nan, math.inf, -math.inf, None, -2.5]
    assert evaluate(*(numbers.finite_or_zero(double_lit(v)) for v in values)) == [
        0,
        0,
        0,
        0,
        -2.5,
    ]


def test_strip_removes_only_unicode_whitespace(evaluate):
    padded = "\u3000\xa0\t a \u200b b\u200b\r\n"
    assert evaluate(text.strip(F.lit(padded))) == [padded.strip()]


def test_tokenization_keeps_accents_and_splits_on_combining_marks(evaluate):
    actual = evaluate(text.terms(F.lit("REVISIÓN y revisio\u0301n, a_b m² 3.14 设置")))
    assert actual == [["revisión", "revisio", "a_b", "m²", "14", "设置"]]


def test_thresholds_are_exclusive_and_null_or_nan_risk_suggests_no_action(evaluate):
    basic_risks = [0.5, 0.51, 0.7, 0.71, None, math.nan]
    assert evaluate(
        *(advice.suggest_basic_action(double_lit(risk)) for risk in basic_risks)
    ) == ("ok revisar revisar subir_prioridad ok ok".split())
    extended_risks = [0.6, 0.61, 0.8, 0.81, None, math.nan]
    assert evaluate(
        *(advice.suggest_extended_action(double_lit(risk)) for risk in extended_risks)
    ) == (
        "mantener subir_prioridad subir_prioridad reasignar mantener mantener".split()
    )


def test_reassignment_margin_uses_double_precision(evaluate):
    risk_pairs = [(0.45, 0.3), (0.4, 0.25), (0.9, None), (math.nan, 0.1)]
    actual = evaluate(
        *(
            advice.suggest_reassignment(
                double_lit(current_risk), double_lit(best_risk), F.lit(7)
            )
            for current_risk, best_risk in risk_pairs
        )
    )
    assert actual == [7, None, None, None]
