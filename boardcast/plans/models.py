"""Queries that train the models, end to end or one component at a time."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.concurrency import run_concurrently
from boardcast.functions.advice import predicted_late
from boardcast.jobs.train import publish_basic_model, publish_bundle
from boardcast.models.basic import BasicModel
from boardcast.models.bundle import ModelBundle
from boardcast.models.effort import EffortModel
from boardcast.models.forest import ForestTrainer
from boardcast.models.training import prepare_extended, train_basic, train_extended
from boardcast.operators.evaluation import effort_error
from boardcast.operators.lifecycle import LIFECYCLE_TABLES
from boardcast.operators.partitioning import repartition_for_scoring
from boardcast.operators.sampling import assign_folds, held_out, stratified_split
from boardcast.operators.training_sets import (
    build_basic_training_set,
    prepare_extended_tasks,
)
from boardcast.plans.trained import (
    basic_model_path,
    bundle_path,
    get_trained_bundle_path,
)
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import checkpoint_rows


def _read_extended_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_extended_tasks(
        *FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    )


def basic_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and publish the basic model, and return its predictions with the test set F1."""
    source = FolderSource(spark, folder)
    result = publish_basic_model(source, basic_model_path(source))
    return result.predictions.withColumn(
        "test_f1", F.lit(result.report["confusion"]["f1"])
    )


def basic_model_without_days_to_due(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions of a basic model trained without the label-leaking ``days_to_due``."""
    training_set = build_basic_training_set(
        *FolderSource(spark, folder).read_all(BOARD_TABLES)
    )
    return train_basic(training_set, use_days_to_due=False).predictions


def extended_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and publish the risk and effort models, and return their predictions."""
    source = FolderSource(spark, folder)
    return publish_bundle(source, bundle_path(source)).predictions


def extended_model_without_test_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extended models' predictions with test tasks excluded from assignee history."""
    return train_extended(
        _read_extended_tasks(spark, folder), history_from_train=True
    ).predictions


def forest_out_of_fold_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the random forest's out-of-fold risk prediction for each training task."""
    split, assignees = prepare_extended(
        assign_folds(_read_extended_tasks(spark, folder))
    )
    scored = ForestTrainer(split, assignees).out_of_fold()
    predicted = predicted_late(F.col("risk")).alias("predicted")
    return scored.select(
        "task_id", "is_late", "fold", F.col("risk").alias("raw_risk"), predicted
    )


def calibrated_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training task's risk from the uncalibrated and calibrated random forests."""
    split, assignees = prepare_extended(
        stratified_split(_read_extended_tasks(spark, folder))
    )
    trainer = ForestTrainer(split, assignees)
    uncalibrated, calibrated = run_concurrently(
        spark, [trainer.plain, trainer.calibrated]
    )
    scored = calibrated.score(
        uncalibrated.score(repartition_for_scoring(split.rows), "raw_risk")
    )
    return scored.select("task_id", "is_late", "split", "raw_risk", "risk")


def effort_network_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train only the effort network, and return its predictions with the test set MAE."""
    split, _ = prepare_extended(stratified_split(_read_extended_tasks(spark, folder)))
    model = EffortModel.fit(split.train)
    scored = checkpoint_rows(
        model.score(split.rows).select("task_id", "actual_days", "split", "effort_days")
    )
    test_mae = effort_error(held_out(scored), "split").select("mae_days").scalar()
    return scored.withColumns({"passes": F.lit(model.passes), "test_mae": test_mae})


def top_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most important features of the risk model's random forests."""
    return ModelBundle.load(
        spark, get_trained_bundle_path(FolderSource(spark, folder))
    ).top_features()


def saved_models_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's predictions before and after a save/load round trip."""
    source = FolderSource(spark, folder)
    model_dir = basic_model_path(source)
    bundle_dir = bundle_path(source)
    training_jobs = [
        partial(publish_basic_model, source, model_dir),
        partial(publish_bundle, source, bundle_dir),
    ]
    basic, extended = run_concurrently(spark, training_jobs)
    bundle = ModelBundle.load(spark, bundle_dir)
    inputs = repartition_for_scoring(extended.inputs)
    comparisons = [
        ("basic_risk", basic.inputs, basic.model, BasicModel.load(spark, model_dir)),
        ("extended_risk", inputs, extended.model.risk, bundle.risk),
        ("extended_effort", inputs, extended.model.effort, bundle.effort),
    ]
    scores = (
        loaded_model.score(
            trained_model.score(df, "score_before"), "score_after"
        ).select(F.lit(name).alias("model"), "task_id", "score_before", "score_after")
        for name, df, trained_model, loaded_model in comparisons
    )
    return reduce(DataFrame.unionByName, scores)
