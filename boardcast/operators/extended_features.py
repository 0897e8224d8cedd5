"""Features for the extended models: six numeric inputs plus one-hot priority and assignee flags.

The assignee flags are never materialized as columns. Each row stores the position of its active
flag in ``user_index``, joined from the *assignee index*: an arbitrarily large lookup table of
``assignee_id`` and ``user_index``. Unseen assignees have a null index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions import text
from boardcast.functions.numbers import finite_or_zero, zero_if_null
from boardcast.operators.basic_features import explode_matrix_cells
from boardcast.operators.candidates import expand_slots
from boardcast.operators.history import HISTORY_COLUMNS, filter_assigned
from boardcast.operators.joins import lookup_join
from boardcast.operators.lifecycle import DEFAULT_PRIORITY, with_assignee_id
from boardcast.operators.ordering import index_distinct_values

# Input columns in model order, mapped to the feature names used in reports.
FEATURE_NAMES = {
    "points": "puntos",
    "estimated_days": "dias_estimados",
    "text_length": "longitud_texto",
    "completed_count": "user_tasks_count",
    "late_rate": "user_delay_rate",
    "avg_actual_days": "user_avg_days_real",
    "is_alta": "prioridad_Alta",
    "is_baja": "prioridad_Baja",
    "is_media": "prioridad_Media",
}
PRIORITY_FLAGS = {"is_alta": "Alta", "is_baja": "Baja", "is_media": "Media"}
ASSIGNEE_FLAG_OFFSET = len(FEATURE_NAMES)


def build_assignee_index(training_df: DataFrame) -> DataFrame:
    """Index the distinct training assignees in ascending order of ID."""
    return index_distinct_values(training_df, "assignee_id", "user_index")


def priority_flags(other_priorities_as: str | None = None) -> dict[str, Column]:
    """One-hot encode the priority. Unknown values map to ``other_priorities_as``, or to all zeros."""
    raw_priority = F.col("priority")
    priority = F.when(
        raw_priority.isin(*PRIORITY_FLAGS.values()), raw_priority
    ).otherwise(other_priorities_as)
    return {
        flag: priority.eqNullSafe(name).cast("int")
        for flag, name in PRIORITY_FLAGS.items()
    }


def encode(
    df: DataFrame,
    assignee_index: DataFrame,
    history: DataFrame | None = None,
    other_priorities_as: str | None = None,
) -> DataFrame:
    """Add priority flags, ``user_index`` and, if given, the ``history`` features (0 if unmatched)."""
    flags = priority_flags(other_priorities_as)
    if history is None:
        return lookup_join(df, assignee_index, "assignee_id").withColumns(flags)
    # Combine the two lookup tables first so that the much larger input is joined only once.
    assignee_lookup = assignee_index.join(
        history.select("assignee_id", *HISTORY_COLUMNS), "assignee_id", "full"
    )
    history_features = {column: zero_if_null(column) for column in HISTORY_COLUMNS}
    return lookup_join(df, assignee_lookup, "assignee_id").withColumns(
        {**flags, **history_features}
    )


def model_input_columns(df: DataFrame) -> list[Column]:
    """Return the nine fixed inputs in model order, with 0 for missing columns and non-finite values."""
    available_cols = set(df.columns)
    return [
        finite_or_zero(F.col(name) if name in available_cols else F.lit(0))
        for name in FEATURE_NAMES
    ]


def assignee_flag_name() -> Column:
    return F.concat(F.lit("user_"), F.col("user_index").cast("string"))


def build_feature_catalog(assignee_index: DataFrame) -> DataFrame:
    """List each feature's index and name, with the ``assignee_id`` for assignee flags."""
    fixed_features = assignee_index.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(FEATURE_NAMES.values()))).alias(
            "feature_index", "feature_name"
        )
    )
    assignee_features = assignee_index.select(
        (ASSIGNEE_FLAG_OFFSET + F.col("user_index")).alias("feature_index"),
        assignee_flag_name().alias("feature_name"),
        "assignee_id",
    )
    return fixed_features.unionByName(assignee_features, allowMissingColumns=True)


def build_feature_matrix(encoded_df: DataFrame) -> DataFrame:
    """Convert encoded tasks to a sparse matrix, with one row per task and non-zero feature index."""
    assignee_entry = (
        ASSIGNEE_FLAG_OFFSET + F.col("user_index"),
        F.col("user_index").isNotNull(),
    )
    return explode_matrix_cells(
        encoded_df, [*enumerate(model_input_columns(encoded_df)), assignee_entry]
    )


def explain_features(encoded_df: DataFrame) -> DataFrame:
    """Unpivot encoded tasks by feature name: the nine fixed inputs and the assignee flag, if any."""
    fixed_features = zip(
        map(F.lit, FEATURE_NAMES.values()), model_input_columns(encoded_df), strict=True
    )
    features = (
        F.struct(name.alias("feature_name"), value.alias("feature_value"))
        for name, value in [*fixed_features, (assignee_flag_name(), F.lit(1.0))]
    )
    return (
        encoded_df.select("task_id", F.inline(F.array(*features)))
        .filter(F.col("feature_name").isNotNull())
        .withColumn("is_active", F.col("feature_value") != 0)
    )


def build_audit_inputs(tasks: DataFrame, assignee_index: DataFrame) -> DataFrame:
    """Encode stored tasks for the audit, using stripped text length and no history features."""
    features_df = with_assignee_id(tasks).withColumns(
        {
            "points": zero_if_null("points"),
            "estimated_days": zero_if_null("points"),
            "text_length": F.length(text.strip(text.full_text())),
        }
    )
    without_text_df = features_df.drop("title", "description")
    return encode(without_text_df, assignee_index, other_priorities_as=DEFAULT_PRIORITY)


def build_request_slots(
    requests: DataFrame, use_text_length: bool = False
) -> DataFrame:
    """Expand each valid request into one row per assignee to score.

    The service passes a text length of 0 to the models although they were trained on real lengths.
    Set ``use_text_length`` to use the length of the request text instead.
    """
    request_text_length = F.length(text.full_text())
    features_df = requests.withColumns(
        {
            "points": F.col("points").cast("double"),
            "estimated_days": F.col("estimated_days").cast("double"),
            "text_length": request_text_length if use_text_length else F.lit(0),
            "sent_text_length": request_text_length,
        }
    )
    return expand_slots(features_df.drop("title", "description"))


def build_serving_inputs(
    slots: DataFrame, assignee_index: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Encode slots as the service does. Without ``history``, they must include the history features.

    Unknown priorities map to the default priority, and the unassigned pool has no history.
    """
    history = None if history is None else filter_assigned(history)
    return encode(slots, assignee_index, history, other_priorities_as=DEFAULT_PRIORITY)
