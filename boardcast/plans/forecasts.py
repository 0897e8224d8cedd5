"""Queries that evaluate the logged forecasts of each model version."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.models.sigmoid import fit_sigmoid_table
from boardcast.operators import evaluation, forecasts
from boardcast.operators.lifecycle import read_lifecycle
from boardcast.sources.folder import FolderSource

MODEL_VERSION_COLUMN = "model_version"


def _read_valid_risks(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.filter_valid_risks(
        FolderSource(spark, folder).read("task_forecasts")
    )


def _read_risks_with_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    lifecycle = read_lifecycle(FolderSource(spark, folder))
    return forecasts.with_outcomes(_read_valid_risks(spark, folder), lifecycle)


def forecast_confusion_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's confusion matrix and F1 score for the late class."""
    return evaluation.compute_confusion_matrix(
        _read_risks_with_outcomes(spark, folder), MODEL_VERSION_COLUMN
    )


def forecast_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's per-class and averaged precision, recall and F1, plus its accuracy."""
    return evaluation.build_classification_report(
        _read_risks_with_outcomes(spark, folder), MODEL_VERSION_COLUMN
    )


def forecast_reliability_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's predicted risk with the observed late rate across five bins."""
    return evaluation.compute_reliability_curve(
        _read_risks_with_outcomes(spark, folder), MODEL_VERSION_COLUMN
    )


def forecast_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's threshold-independent metrics: ROC AUC and Brier score."""
    return evaluation.compute_ranking_metrics(
        _read_risks_with_outcomes(spark, folder), MODEL_VERSION_COLUMN
    )


def sigmoid_calibration_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a sigmoid per model that maps predicted risks to calibrated probabilities."""
    return fit_sigmoid_table(
        _read_risks_with_outcomes(spark, folder), MODEL_VERSION_COLUMN
    )


def forecast_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, exact median and standard deviation of each model's predicted risks."""
    return evaluation.compute_risk_distribution(
        _read_valid_risks(spark, folder), MODEL_VERSION_COLUMN
    )


def approx_risk_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five percentiles of each model's predicted risks in a single pass."""
    return evaluation.approximate_risk_quantiles(
        _read_valid_risks(spark, folder), MODEL_VERSION_COLUMN
    )


def forecast_effort_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean absolute error, in days, of each model's effort estimates."""
    source = FolderSource(spark, folder)
    valid_efforts = forecasts.filter_valid_efforts(source.read("task_forecasts"))
    return evaluation.effort_error(
        forecasts.with_outcomes(valid_efforts, read_lifecycle(source)),
        MODEL_VERSION_COLUMN,
    )


def forecast_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the suggested actions, due date and low-risk flag for each logged forecast."""
    return forecasts.forecast_advice(FolderSource(spark, folder).read("task_forecasts"))


def missed_delay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return late tasks whose latest forecast before completion was low risk."""
    source = FolderSource(spark, folder)
    return forecasts.find_missed_delays(
        source.read("task_forecasts"), read_lifecycle(source), source.read("users")
    )
