"""Parsing and validation of loosely typed task rows imported from spreadsheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions import dates, text
from boardcast.functions.numbers import finite_or_zero, parse_decimal
from boardcast.operators.extended_features import PRIORITY_FLAGS, encode
from boardcast.operators.lifecycle import UNASSIGNED
from boardcast.sources.schemas import TABLES

TIMESTAMP_COLUMN_MAP = {
    "created_text": "created_at",
    "start_text": "started_at",
    "finish_text": "finished_at",
    "due_text": "due_at",
}


def _add_missing_columns(imports: DataFrame) -> DataFrame:
    """Add any columns missing from the ``task_imports`` schema as typed nulls."""
    missing_cols = TABLES["task_imports"].keys() - imports.columns
    return imports.withColumns(
        {c: F.lit(None).cast(TABLES["task_imports"][c]) for c in missing_cols}
    )


def build_import_inputs(imports: DataFrame, assignee_index: DataFrame) -> DataFrame:
    """Build extended model inputs from every imported row. Unparseable points default to 0."""
    cleaned_df = _add_missing_columns(imports).select(
        "import_id",
        F.coalesce("assigned_to", "assignee_id", F.lit(UNASSIGNED)).alias(
            "assignee_id"
        ),
        "priority",
        finite_or_zero(parse_decimal(F.col("points_text"))).alias("points"),
        F.length(text.strip(text.full_text())).alias("text_length"),
    )
    return encode(cleaned_df, assignee_index).select(
        "import_id",
        "assignee_id",
        "points",
        F.col("points").alias("estimated_days"),
        "text_length",
        *PRIORITY_FLAGS,
        "user_index",
    )


def _with_parsed_times(imports: DataFrame) -> DataFrame:
    """Parse the four timestamps, and list non-blank columns that fail to parse in ``unreadable``."""

    def name_if_unparseable(raw_col: str) -> Column:
        return F.when(
            (F.trim(raw_col) != "") & F.col(TIMESTAMP_COLUMN_MAP[raw_col]).isNull(),
            raw_col,
        )

    return (
        _add_missing_columns(imports)
        .withColumns(
            {
                ts_col: dates.parse_time(F.trim(raw_col))
                for raw_col, ts_col in TIMESTAMP_COLUMN_MAP.items()
            }
        )
        .withColumn(
            "unreadable",
            F.concat_ws(", ", *map(name_if_unparseable, TIMESTAMP_COLUMN_MAP)),
        )
    )


def import_durations(imports: DataFrame) -> DataFrame:
    """Compute timestamps, fractional durations and lateness per row; all null if any date is invalid."""
    is_valid = F.col("unreadable") == ""
    created_at, started_at, finished_at, due_at = map(
        F.col, TIMESTAMP_COLUMN_MAP.values()
    )
    return (
        _with_parsed_times(imports)
        .withColumns(
            {
                ts_col: F.when(is_valid, F.col(ts_col))
                for ts_col in TIMESTAMP_COLUMN_MAP.values()
            }
        )
        .withColumn("started_at", F.coalesce(started_at, created_at))
        .select(
            "import_id",
            is_valid.alias("is_valid"),
            *TIMESTAMP_COLUMN_MAP.values(),
            dates.fractional_days_between(started_at, finished_at).alias("actual_days"),
            dates.fractional_days_between(created_at, started_at).alias(
                "days_to_start"
            ),
            dates.fractional_days_between(created_at, due_at).alias("days_available"),
            dates.days_late(finished_at, due_at).alias("days_late"),
            dates.is_late(finished_at, due_at).alias("is_late"),
        )
    )


def find_unparseable_imports(imports: DataFrame) -> DataFrame:
    """Return the raw rows with an unparseable date, with an ``error`` listing the failed columns."""
    error = F.concat(F.lit("unreadable date in "), "unreadable").alias("error")
    invalid_df = _with_parsed_times(imports).filter(F.col("unreadable") != "")
    return invalid_df.select(*imports.columns, error)
