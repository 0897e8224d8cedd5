"""Model scoring for requests, the open backlog and diagnostics on stored tasks."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.functions import advice
from boardcast.functions.dates import suggested_due_date
from boardcast.models.basic import BasicModel
from boardcast.models.bundle import ModelBundle
from boardcast.operators import candidates, extended_features
from boardcast.operators.audits import filter_by_ids
from boardcast.operators.history import (
    HISTORY_COLUMNS,
    attach_history,
    build_serving_history,
)
from boardcast.operators.imports import build_import_inputs
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import (
    get_labelled_tasks,
    build_task_lifecycle,
    with_assignee_id,
)
from boardcast.operators.partitioning import repartition_for_scoring
from boardcast.operators.training_sets import build_training_history
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet


def answer_basic(requests: DataFrame, model: BasicModel) -> DataFrame:
    """Return the predicted risk and suggested action for each valid basic request."""
    return model.score(requests).select(
        "request_id",
        "received_at",
        "assignee_id",
        "days_to_due",
        "risk",
        advice.suggest_basic_action(F.col("risk")).alias("suggestion"),
    )


def score_slots(
    slots: DataFrame, bundle: ModelBundle, history: DataFrame | None = None
) -> DataFrame:
    """Predict risk, effort and a suggested due date for each request slot.

    If ``history`` is not given, ``slots`` must already contain the history columns.
    """
    encoded = extended_features.build_serving_inputs(slots, bundle.assignees, history)
    due_date = suggested_due_date(F.col("received_at"), F.col("effort_days"))
    scored = bundle.score_repeating(encoded).withColumn("suggested_due_date", due_date)
    return scored.select("request_id", *candidates.SLOT_COLUMNS)


def score_extended(
    requests: DataFrame,
    history: DataFrame,
    bundle: ModelBundle,
    use_text_length: bool = False,
) -> DataFrame:
    """Score the slots of each valid extended request using the serving history."""
    return score_slots(
        extended_features.build_request_slots(requests, use_text_length),
        bundle,
        history,
    )


def recommend_backlog_reassignments(
    lifecycle: DataFrame, users: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Recommend whether to reassign each open task to one of its project's most experienced users."""
    tasks = checkpoint_rows(lifecycle.drop("title", "description"))
    requests = checkpoint_rows(candidates.build_backlog_requests(tasks, users))
    encoded = extended_features.build_serving_inputs(
        candidates.expand_slots(requests),
        bundle.assignees,
        build_serving_history(tasks),
    )
    return (
        candidates.recommend_reassignments(bundle.score_repeating(encoded), "task_id")
        .join(requests.select("task_id", "candidates"), "task_id")
        .select(
            "task_id",
            "assignee_id",
            "candidates",
            "risk",
            "best_assignee_id",
            "best_risk",
            "recommend_reassign_to",
        )
    )


def replay(
    tasks: DataFrame,
    transitions: DataFrame,
    board_columns: DataFrame,
    bundle: ModelBundle,
    task_ids: Collection[int] | None = None,
) -> DataFrame:
    """Score the given stored tasks (all by default) as the audit does, and flag low risks.

    The audit scores tasks without assignee history. For comparison, ``risk_with_history`` is
    the risk predicted with the history used in training.
    """
    selected_tasks = filter_by_ids(tasks, "task_id", task_ids)
    encoded = extended_features.build_audit_inputs(selected_tasks, bundle.assignees)
    assignee_tasks = with_assignee_id(tasks.drop("title", "description"))
    if task_ids is not None:
        assignee_ids = with_assignee_id(selected_tasks).select("assignee_id").distinct()
        assignee_tasks = materialize_to_parquet(
            lookup_join(assignee_tasks, assignee_ids, "assignee_id", "left_semi")
        )
        transitions = lookup_join(
            transitions, assignee_tasks.select("task_id"), "task_id", "left_semi"
        )
    lifecycle = checkpoint_rows(
        build_task_lifecycle(assignee_tasks, transitions, board_columns)
    )
    history = build_training_history(get_labelled_tasks(lifecycle)).select(
        "assignee_id", *HISTORY_COLUMNS
    )
    effort_scored = bundle.effort.score(
        encoded.join(lifecycle.select("task_id", "is_late"), "task_id")
    )
    with_history = repartition_for_scoring(attach_history(effort_scored, history))
    without_history = bundle.risk.score(with_history, "risk_with_history").drop(
        *HISTORY_COLUMNS
    )
    return bundle.risk.score(without_history).select(
        "task_id",
        "assignee_id",
        "is_late",
        "risk",
        "effort_days",
        advice.is_low_risk(F.col("risk")).alias("low_risk"),
        "risk_with_history",
    )


def diagnose_assignees(
    tasks: DataFrame, users: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Compare each assignee's mean predicted risk with their actual late rate.

    ``tasks`` is the output of ``prepare_extended_tasks``.
    """
    tasks = checkpoint_rows(tasks)
    encoded = extended_features.encode(
        tasks, bundle.assignees, build_training_history(tasks)
    )
    is_false_negative = (F.col("is_late") == 1) & advice.is_low_risk(F.col("risk"))
    return (
        bundle.risk.score(bundle.risk.laid_out(encoded))
        .groupBy("assignee_id")
        .agg(
            F.count("*").alias("completed_count"),
            F.avg("is_late").alias("late_rate"),
            F.avg("risk").alias("mean_risk"),
            F.count_if(is_false_negative).alias("missed_count"),
        )
        .join(users, F.col("assignee_id") == F.col("user_id"), "left")
        .select(
            "assignee_id",
            "user_name",
            "completed_count",
            "late_rate",
            "mean_risk",
            (F.col("mean_risk") - F.col("late_rate")).alias("risk_gap"),
            "missed_count",
        )
    )


def score_audit_rows(
    tasks: DataFrame, imports: DataFrame | None, bundle: ModelBundle
) -> DataFrame:
    """Encode and score stored tasks and imported rows with the bundle.

    ``inputs`` holds the nine fixed feature values in catalog order. ``user_feature`` is the name of
    the assignee's one-hot feature in the bundle's index, or null for an unseen assignee.
    """

    def select_audit_columns(source: str, key: str, encoded: DataFrame) -> DataFrame:
        named_columns = zip(
            extended_features.model_input_columns(encoded),
            extended_features.FEATURE_NAMES,
        )
        input_columns = (column.alias(name) for column, name in named_columns)
        id_columns = F.lit(source).alias("source"), F.col(key).alias("row_id")
        return encoded.select(*id_columns, "assignee_id", "user_index", *input_columns)

    audit_rows = select_audit_columns(
        "task", "task_id", extended_features.build_audit_inputs(tasks, bundle.assignees)
    )
    if imports is not None:
        import_inputs = build_import_inputs(imports, bundle.assignees)
        audit_rows = audit_rows.union(
            select_audit_columns("import", "import_id", import_inputs)
        )
    return bundle.score(audit_rows).select(
        "source",
        "row_id",
        "assignee_id",
        F.array(*extended_features.FEATURE_NAMES).alias("inputs"),
        extended_features.assignee_flag_name().alias("user_feature"),
        "risk",
        "effort_days",
        advice.is_low_risk(F.col("risk")).alias("low_risk"),
    )


def explode_named_inputs(audit_rows: DataFrame) -> DataFrame:
    """Explode the inputs from :func:`score_audit_rows` into one row per feature name and value."""
    feature_names = F.array_append(
        F.lit(list(extended_features.FEATURE_NAMES.values())), F.col("user_feature")
    )
    pairs = F.inline(F.arrays_zip(feature_names, F.array_append("inputs", 1.0)))
    exploded = audit_rows.select(
        "source", "row_id", pairs.alias("feature_name", "feature_value")
    )
    return exploded.filter(F.col("feature_name").isNotNull())


def score_imports(imports: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return the audit's risk, effort and low-risk flag for each imported spreadsheet row."""
    return bundle.score(build_import_inputs(imports, bundle.assignees)).select(
        "import_id",
        "assignee_id",
        F.col("user_index").isNotNull().alias("known_assignee"),
        "risk",
        "effort_days",
        advice.is_low_risk(F.col("risk")).alias("low_risk"),
    )
