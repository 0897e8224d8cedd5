"""The basic model's features in sparse long format, with one row per non-zero cell."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.operators.joins import lookup_join
from boardcast.operators.ordering import index_distinct_values
from boardcast.operators.vocabulary import TextEncoder

BASIC_NUMERIC_COLUMNS = ("assignee_id", "points", "days_to_due")


def explode_matrix_cells(
    df: DataFrame, cells: Iterable[tuple[Column | int, Column]]
) -> DataFrame:
    """Explode each row's (index, value) pairs into a long-format task-by-feature matrix."""
    cell_structs = (
        F.struct(
            F.lit(index).cast("int").alias("feature_index"),
            value.cast("double").alias("feature_value"),
        )
        for index, value in cells
    )
    return df.select("task_id", F.inline(F.array(*cell_structs))).filter(
        F.col("feature_value") != 0
    )


def build_basic_feature_matrix(
    training_set: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build the feature matrix: one-hot priority, then the three numeric columns, then term weights.

    ``documents`` holds the priority and text of the same tasks. Reading them from there keeps the
    text columns out of the training set's joins.
    """
    priorities = index_distinct_values(documents, "priority", "priority_index")
    numeric_offset = priorities.count()
    term_offset = numeric_offset + len(BASIC_NUMERIC_COLUMNS)

    numeric_cells = [
        (numeric_offset + i, F.col(name))
        for i, name in enumerate(BASIC_NUMERIC_COLUMNS)
    ]
    tabular_features = explode_matrix_cells(
        lookup_join(training_set, priorities, "priority"),
        [(F.col("priority_index"), F.lit(1)), *numeric_cells],
    )
    term_features = explode_matrix_cells(
        TextEncoder.fit(documents).weights(documents, "task_id"),
        [(term_offset + F.col("term_index"), F.col("weight"))],
    )
    return tabular_features.unionByName(term_features)


def encode_basic_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Encode valid requests as named features, using encodings fitted on the stored ``documents``.

    Priorities and terms that appear in no stored task are ignored.
    """

    def select_features(
        df: DataFrame, block_name: str, name_column: str, value: Column
    ) -> DataFrame:
        return df.select(
            "request_id",
            F.lit(block_name).alias("block"),
            F.col(name_column).alias("feature_name"),
            value.cast("double").alias("feature_value"),
        )

    priorities = documents.select("priority").distinct()
    known_priority_requests = lookup_join(
        requests, priorities, "priority", how="left_semi"
    )
    numeric_values = requests.unpivot(
        "request_id", list(BASIC_NUMERIC_COLUMNS), "name", "value"
    )
    term_weights = TextEncoder.fit(documents).weights(requests, "request_id")
    return (
        select_features(known_priority_requests, "priority", "priority", F.lit(1))
        .unionByName(
            select_features(
                numeric_values.filter(F.col("value") != 0),
                "number",
                "name",
                F.col("value"),
            )
        )
        .unionByName(select_features(term_weights, "term", "term", F.col("weight")))
    )
