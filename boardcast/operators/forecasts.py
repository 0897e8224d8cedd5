"""Analysis of the services' forecast logs against actual task outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.functions import advice
from boardcast.functions.dates import suggested_due_date
from boardcast.functions.numbers import is_finite, is_probability, sigmoid, zero_if_null
from boardcast.operators.audits import with_user
from boardcast.operators.history import (
    filter_assigned,
    build_task_counters,
    with_point_in_time_history,
)
from boardcast.operators.joins import salted_join
from boardcast.operators.lifecycle import get_labelled_tasks


def filter_valid_risks(task_forecasts: DataFrame) -> DataFrame:
    """Keep forecasts whose ``logged_risk`` is a valid probability, and rename it to ``risk``."""
    valid_df = task_forecasts.filter(is_probability(F.col("logged_risk")))
    return valid_df.withColumnRenamed("logged_risk", "risk")


def filter_valid_efforts(task_forecasts: DataFrame) -> DataFrame:
    """Keep forecasts whose ``logged_effort`` is finite, and rename it to ``effort_days``."""
    valid_df = task_forecasts.filter(is_finite(F.col("logged_effort")))
    return valid_df.withColumnRenamed("logged_effort", "effort_days")


def with_outcomes(forecasts: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Join forecasts to their task outcomes, dropping forecasts for unlabelled tasks."""
    outcomes = get_labelled_tasks(lifecycle).select(
        "task_id", "assigned_to", "finished_at", "actual_days", "days_late", "is_late"
    )
    return salted_join(forecasts, outcomes, "task_id", how="inner")


def forecast_advice(task_forecasts: DataFrame) -> DataFrame:
    """Derive both services' suggestions, the audit's low-risk flag and a due date per forecast.

    If no valid probability was logged, the risk falls back to the sigmoid of the raw margin.
    """
    logged_risk = F.col("logged_risk")
    margin = F.col("logged_margin")
    risk = F.col("risk")
    resolved_risk = F.when(is_probability(logged_risk), logged_risk).when(
        is_finite(margin), sigmoid(margin)
    )
    return task_forecasts.withColumn("risk", resolved_risk).select(
        "forecast_id",
        risk,
        advice.suggest_basic_action(risk).alias("basic_suggestion"),
        advice.suggest_extended_action(risk).alias("extended_suggestion"),
        advice.is_low_risk(risk).alias("low_risk"),
        suggested_due_date(F.col("scored_at"), F.col("logged_effort")).alias(
            "suggested_due_date"
        ),
    )


def aggregate_daily_forecasts(task_forecasts: DataFrame) -> DataFrame:
    """Aggregate mean risk, low-risk and action counts per model and day, in batch or streaming."""
    risk = F.when(is_probability(F.col("logged_risk")), F.col("logged_risk"))
    action = advice.suggest_extended_action(risk)
    scored_date = F.col("scored_at").cast("date").alias("scored_date")
    return task_forecasts.groupBy("model_version", scored_date).agg(
        F.count("*").alias("forecast_count"),
        F.count(risk).alias("risk_count"),
        F.avg(risk).alias("mean_risk"),
        F.count_if(advice.is_low_risk(risk)).alias("low_risk_count"),
        F.count_if(action == advice.RAISE_PRIORITY).alias("raise_priority_count"),
        F.count_if(action == advice.REASSIGN).alias("reassign_count"),
    )


def find_missed_delays(
    task_forecasts: DataFrame, lifecycle: DataFrame, users: DataFrame
) -> DataFrame:
    """Return late tasks whose latest forecast before finishing was low risk."""
    latest_forecast = F.max(
        F.struct("scored_at", "forecast_id", "model_version", "risk")
    )
    missed_delays = (
        with_outcomes(filter_valid_risks(task_forecasts), lifecycle)
        .filter((F.col("is_late") == 1) & (F.col("scored_at") < F.col("finished_at")))
        .groupBy("task_id", "assigned_to", "days_late")
        .agg(latest_forecast.alias("last"))
        .filter(advice.is_low_risk(F.col("last.risk")))
    )
    return with_user(missed_delays, users, "assigned_to").select(
        "task_id",
        "last.forecast_id",
        "last.model_version",
        F.col("last.risk").alias("logged_risk"),
        "assigned_to",
        "user_name",
        "days_late",
    )


def get_history_at_scoring_time(
    candidate_forecasts: DataFrame, lifecycle: DataFrame
) -> DataFrame:
    """Return each logged slot with its assignee's history as of the scoring time."""
    slots = candidate_forecasts.select(
        "call_id", "slot", "assignee_id", "scored_at"
    ).distinct()
    slot_id = F.xxhash64("call_id", "slot")
    return with_point_in_time_history(
        slots, build_task_counters(lifecycle), "scored_at", slot_id
    )


def compute_unseen_assignee_demand(
    candidate_forecasts: DataFrame, lifecycle: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the scoring calls for each assignee who is absent from the training data."""
    call_counts = (
        filter_assigned(candidate_forecasts)
        .groupBy("assignee_id", "call_id")
        .agg(
            F.bool_or(F.col("slot") == 0).alias("as_current"),
            F.bool_or(F.col("slot") > 0).alias("as_candidate"),
            F.max("scored_at").alias("scored_at"),
        )
        .groupBy("assignee_id")
        .agg(
            F.count_if("as_current").alias("current_calls"),
            F.count_if("as_candidate").alias("candidate_calls"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    task_counts = lifecycle.groupBy(F.col("assigned_to").alias("assignee_id")).agg(
        F.count("*").alias("task_count"), F.count("is_late").alias("training_count")
    )
    return (
        call_counts.join(task_counts, "assignee_id", "left")
        .filter(zero_if_null("training_count") == 0)
        .join(users, F.col("assignee_id") == F.col("user_id"), "left")
        .select(
            "assignee_id",
            F.col("user_id").isNotNull().alias("in_users"),
            zero_if_null("task_count").alias("task_count"),
            "current_calls",
            "candidate_calls",
            "last_scored_at",
        )
    )
