"""Queries that expose the model features of tasks, requests and imported rows."""

from pyspark.sql import DataFrame, SparkSession

from boardcast.jobs.imports import compute_import_durations
from boardcast.operators import (
    basic_features,
    extended_features,
    requests,
    training_sets,
)
from boardcast.operators.drift import ModelInputs, compute_input_drift
from boardcast.operators.history import build_serving_history
from boardcast.operators.imports import build_import_inputs
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    get_labelled_tasks,
    read_lifecycle,
)
from boardcast.operators.partitioning import ensure_min_partitions
from boardcast.sources.folder import FolderSource
from boardcast.sources.schemas import BOARD_TABLES
from boardcast.sources.scratch import checkpoint_rows, new_scratch_path


def _read_documents(source: FolderSource) -> DataFrame:
    return ensure_min_partitions(
        training_sets.build_task_documents(source.read("tasks"))
    )


def _read_training_assignees(source: FolderSource) -> DataFrame:
    return extended_features.build_assignee_index(
        get_labelled_tasks(read_lifecycle(source))
    )


def basic_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of the basic training set's feature matrix.

    The features are one-hot priority, three numeric columns and TF-IDF weights.
    """
    source = FolderSource(spark, folder)
    return basic_features.build_basic_feature_matrix(
        training_sets.build_basic_training_set(*source.read_all(BOARD_TABLES)),
        _read_documents(source),
    )


def basic_request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode valid basic requests using the priorities and vocabulary of the stored tasks."""
    source = FolderSource(spark, folder)
    validated = requests.validate_basic(
        requests.deduplicate_requests(source.read("basic_requests"))
    )
    return basic_features.encode_basic_requests(
        requests.accepted(validated), _read_documents(source)
    )


def extended_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of the extended training set's feature matrix.

    The features are six numeric columns, one-hot priority and one-hot assignee.
    """
    tables = FolderSource(spark, folder).read_all(LIFECYCLE_TABLES)
    tasks = checkpoint_rows(training_sets.prepare_extended_tasks(*tables))
    encoded = extended_features.encode(
        tasks,
        extended_features.build_assignee_index(tasks),
        training_sets.build_training_history(tasks),
    )
    return extended_features.build_feature_matrix(encoded)


def _read_serving_inputs(source: FolderSource) -> DataFrame:
    lifecycle = checkpoint_rows(read_lifecycle(source).drop("title", "description"))
    raw_requests = source.read("extended_requests")
    validated = requests.validate_extended(requests.deduplicate_requests(raw_requests))
    slots = extended_features.build_request_slots(requests.accepted(validated))
    assignees = extended_features.build_assignee_index(get_labelled_tasks(lifecycle))
    return extended_features.build_serving_inputs(
        slots, assignees, build_serving_history(lifecycle)
    )


def request_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the training data and the requests of both services."""
    source = FolderSource(spark, folder)
    validated = requests.validate_basic(
        requests.deduplicate_requests(source.read("basic_requests"))
    )
    basic_inputs = ModelInputs(
        "basic",
        {name: name for name in basic_features.BASIC_NUMERIC_COLUMNS},
        training_sets.build_basic_training_set(*source.read_all(BOARD_TABLES)),
        requests.accepted(validated),
    )
    tasks = training_sets.build_extended_training_set(
        *source.read_all(LIFECYCLE_TABLES)
    )
    extended_inputs = ModelInputs(
        "extended",
        extended_features.FEATURE_NAMES,
        tasks.withColumns(extended_features.priority_flags()),
        _read_serving_inputs(source),
    )
    return compute_input_drift([basic_inputs, extended_inputs])


def extended_request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features for the assignee and each candidate of every valid extended request."""
    return _read_serving_inputs(FolderSource(spark, folder)).select(
        "request_id",
        "slot",
        "assignee_id",
        *extended_features.FEATURE_NAMES,
        "user_index",
        "sent_text_length",
    )


def audit_feature_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model inputs used by the audit, one row per stored task and feature."""
    source = FolderSource(spark, folder)
    encoded = extended_features.build_audit_inputs(
        source.read("tasks"), _read_training_assignees(source)
    )
    return extended_features.explain_features(encoded)


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the extended models' features by index, with the ID of each one-hot encoded assignee."""
    return extended_features.build_feature_catalog(
        _read_training_assignees(FolderSource(spark, folder))
    )


def imported_task_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned numeric features for each imported spreadsheet row."""
    source = FolderSource(spark, folder)
    return build_import_inputs(
        source.read("task_imports"), _read_training_assignees(source)
    )


def imported_task_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates, durations and lateness of imported spreadsheet rows.

    Rows that fail to parse are also quarantined.
    """
    imports = FolderSource(spark, folder).read("task_imports")
    return compute_import_durations(imports, new_scratch_path(spark, "imports"))
