"""Document keys and helpers for joining per-document results back to the input.

A document's key is its ``doc_id`` plus a hash of its text, so results join to the correct row even
when IDs are null or duplicated. A null ID is treated as the largest possible ID.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ("doc", "variant")
MAX_DOC_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the :data:`DOC_KEY` columns, derived from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text").bitwiseAND(MAX_DOC_ID).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key and text."""
    return docs.select(*key_columns(), "text")


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` on the document key and add the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is none. ``results``
    must have at most one row per key. A shuffle hash join avoids sorting the texts.
    """
    result_col = unused_column_name(docs)
    result_structs = results.select(F.struct("*").alias(result_col)).hint(
        "shuffle_hash"
    )
    join_condition = [
        key_col == F.col(result_col)[name]
        for key_col, name in zip(key_columns(), DOC_KEY)
    ]
    return (
        docs.join(result_structs, join_condition, "left")
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(result_col)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))
