"""Sigmoid calibration (Platt, 1999) for any number of models in parallel.

Each model is fitted with a damped Newton method, on risks that are centred and scaled to keep the
problem well conditioned. The optimizer state is a DataFrame with one row per model, so each
iteration updates all models with one join and one aggregation.
"""

from collections.abc import Hashable

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from boardcast.errors import BoardcastError
from boardcast.functions.numbers import sigmoid
from boardcast.operators.joins import lookup_join
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet

MAX_ITERATIONS = 200
# A fit has converged when another step would reduce the mean cross-entropy by less than this.
TOLERANCE = 1e-13
FIT_COLUMNS = ("row_count", "late_count", "slope", "intercept", "cross_entropy")


def _init_search_state(label_counts: DataFrame) -> DataFrame:
    """Initialize each model's search state at the best intercept-only fit."""
    row_count = F.sum(F.col("late") + F.col("on_time"))
    late_count = F.sum("late")
    risk_range = F.max("risk") - F.min("risk")
    # Smoothing the targets away from 1 and 0 keeps the fit finite under perfect separation.
    late_target = (late_count + 1) / (late_count + 2)
    on_time_target = 1 / (row_count - late_count + 2)
    mean_target = (
        late_count * late_target + (row_count - late_count) * on_time_target
    ) / row_count
    initial_params = F.struct(
        F.lit(0.0).alias("slope"),
        F.log(mean_target / (1 - mean_target)).alias("intercept"),
    )
    is_determined = (risk_range > 0) & (late_count > 0) & (late_count < row_count)
    return label_counts.groupBy("model").agg(
        row_count.alias("row_count"),
        late_count.alias("late_count"),
        (F.sum((F.col("late") + F.col("on_time")) * F.col("risk")) / row_count).alias(
            "centre"
        ),
        F.when(risk_range > 0, risk_range).otherwise(1.0).alias("scale"),
        late_target.alias("late_target"),
        on_time_target.alias("on_time_target"),
        is_determined.alias("is_determined"),
        initial_params.alias("best"),
        initial_params.alias("trial"),
        (
            -mean_target * F.log(mean_target)
            - (1 - mean_target) * F.log(1 - mean_target)
        ).alias("cross_entropy"),
        (~is_determined).alias("done"),
    )


def _compute_newton_steps(
    label_counts: DataFrame, search_state: DataFrame
) -> DataFrame:
    """Compute the loss, Newton step and expected gain at each unconverged model's trial point."""
    x = (F.col("risk") - F.col("centre")) / F.col("scale")
    margin = F.col("trial.slope") * x + F.col("trial.intercept")
    row_count = F.col("late") + F.col("on_time")
    target = F.col("late") * F.col("late_target") + F.col("on_time") * F.col(
        "on_time_target"
    )
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    residual = row_count * sigmoid(margin) - target
    curvature = row_count * sigmoid(margin) * sigmoid(-margin)
    g_slope = F.sum(residual * x)
    g_intercept = F.sum(residual)
    h_slope = F.sum(curvature * x * x)
    h_cross = F.sum(curvature * x)
    h_intercept = F.sum(curvature)
    determinant = h_slope * h_intercept - h_cross * h_cross
    slope_step = F.try_divide(
        h_intercept * g_slope - h_cross * g_intercept, determinant
    )
    intercept_step = F.try_divide(
        h_slope * g_intercept - h_cross * g_slope, determinant
    )
    return (
        lookup_join(label_counts, search_state.filter(~F.col("done")), "model", "inner")
        .groupBy("model")
        .agg(
            (F.sum(row_count * softplus - target * margin) / F.sum(row_count)).alias(
                "loss"
            ),
            slope_step.alias("slope_step"),
            intercept_step.alias("intercept_step"),
            (
                (g_slope * slope_step + g_intercept * intercept_step) / F.sum(row_count)
            ).alias("gain"),
        )
    )


def _advance_searches(label_counts: DataFrame, search_state: DataFrame) -> DataFrame:
    """Take a Newton step per model, or backtrack halfway to the best point if the loss increased."""
    trial = F.col("trial")
    best = F.col("best")
    param_names = ("slope", "intercept")
    is_accepted = F.col("loss") <= F.col("cross_entropy") + 1e-10
    newton_params = F.struct(
        *((trial[name] - F.col(f"{name}_step")).alias(name) for name in param_names)
    )
    backtracked_params = F.struct(
        *(((trial[name] + best[name]) / 2).alias(name) for name in param_names)
    )
    updates = {
        "trial": F.when(F.col("done"), trial)
        .when(is_accepted, newton_params)
        .otherwise(backtracked_params),
        "best": F.when(is_accepted, trial).otherwise(best),
        "cross_entropy": F.when(is_accepted, F.col("loss")).otherwise(
            F.col("cross_entropy")
        ),
        "done": F.when(is_accepted, F.col("gain") < TOLERANCE).otherwise(F.col("done")),
    }
    with_steps = search_state.join(
        _compute_newton_steps(label_counts, search_state), "model", "left"
    )
    return with_steps.withColumns(updates).select(search_state.columns)


def _fit_sigmoid_params(scored: DataFrame, by: str) -> DataFrame:
    """Fit a sigmoid per model and return its ``FIT_COLUMNS``.

    A model with only one distinct label or risk gets a zero slope and a false ``is_determined``.
    """
    label_counts = checkpoint_rows(
        scored.groupBy(F.col(by).alias("model"), "risk").agg(
            F.count_if(F.col("is_late") == 1).alias("late"),
            F.count_if(F.col("is_late") == 0).alias("on_time"),
        )
    )
    search_state = _init_search_state(label_counts)
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        search_state = materialize_to_parquet(
            search_state.observe(observation, F.count_if(~F.col("done")).alias("open"))
        )
        if not observation.get["open"]:
            slope = F.col("trial.slope") / F.col("scale")
            unscaled_params = {
                "slope": slope,
                "intercept": F.col("trial.intercept") - slope * F.col("centre"),
            }
            return search_state.withColumns(unscaled_params).select(
                "model", *FIT_COLUMNS, "is_determined"
            )
        search_state = _advance_searches(label_counts, search_state)
    raise BoardcastError(f"calibration did not settle within {MAX_ITERATIONS} steps")


def fit_sigmoids(scored: DataFrame, by: str) -> dict[Hashable, Row]:
    """Fit a sigmoid from ``risk`` to ``is_late`` for each value of ``by``.

    The fits are collected to the driver, so ``by`` should have low cardinality, such as a fold id.
    """
    return {fit.model: fit for fit in _fit_sigmoid_params(scored, by).collect()}


def fit_sigmoid_table(scored: DataFrame, by: str) -> DataFrame:
    """Fit ``logistic(slope * risk + intercept)`` per value of ``by``, dropping undetermined fits."""
    fits = _fit_sigmoid_params(scored, by).filter("is_determined")
    return fits.select(F.col("model").alias(by), *FIT_COLUMNS)
