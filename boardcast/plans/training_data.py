"""Queries for training sets, holdout splits, folds, class weights and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.operators import training_sets
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    get_labelled_tasks,
    compute_milestones_by_both_rules,
    read_lifecycle,
)
from boardcast.operators.medians import fill_with_medians
from boardcast.operators.sampling import ClassBalance, assign_folds, stratified_split
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import checkpoint_rows


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return get_labelled_tasks(read_lifecycle(FolderSource(spark, folder))).select(
        "task_id", "is_late"
    )


def basic_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the basic model's five features and label for every task with a due date."""
    return training_sets.build_basic_training_set(
        *FolderSource(spark, folder).read_all(BOARD_TABLES)
    )


def extended_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return finished tasks with their label, actual duration and assignee history."""
    table_dfs = FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    return training_sets.build_extended_training_set(*table_dfs)


def training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each training set's size, class balance and whether its job would accept it."""
    table_dfs = FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    return training_sets.check_training_readiness(
        compute_milestones_by_both_rules(*table_dfs)
    )


def stratified_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified split that holds out exactly 20% of the training tasks."""
    return stratified_split(_labels(spark, folder)).rows.drop("fold")


def calibration_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training tasks to stratified folds of equal size."""
    fold_assignment = assign_folds(_labels(spark, folder))
    fold_count = F.lit(fold_assignment.balance.fold_count).alias("fold_count")
    return fold_assignment.rows.select("task_id", "is_late", fold_count, "fold")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each training task so that the late and on-time classes have equal total weight."""
    labels_df = checkpoint_rows(_labels(spark, folder))
    return labels_df.withColumn("weight", ClassBalance.of(labels_df).weight())


def median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the basic model's three numeric features, imputing nulls with exact medians."""
    table_dfs = FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    features_df = checkpoint_rows(
        training_sets.get_raw_basic_numeric_inputs(*table_dfs)
    )
    return fill_with_medians(features_df, ("assignee_number", "points", "days_to_due"))
