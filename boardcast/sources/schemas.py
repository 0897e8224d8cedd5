"""Declared schemas of the input tables and of the exported dataset."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

TABLES = {
    "tasks": {
        "task_id": "bigint",
        "project_id": "bigint",
        "title": "string",
        "description": "string",
        "assigned_to": "bigint",
        "priority": "string",
        "points": "int",
        "due_date": "date",
        "created_at": "timestamp_ntz",
    },
    "transitions": {
        "task_id": "bigint",
        "to_column_id": "bigint",
        "changed_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
    },
    "board_columns": {
        "column_id": "bigint",
        "project_id": "bigint",
        "column_order": "int",
    },
    "users": {"user_id": "bigint", "user_name": "string"},
    "basic_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "extended_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "task_forecasts": {
        "forecast_id": "bigint",
        "task_id": "bigint",
        "model_version": "string",
        "scored_at": "timestamp_ntz",
        "logged_risk": "double",
        "logged_margin": "double",
        "logged_effort": "double",
    },
    "candidate_forecasts": {
        "call_id": "bigint",
        "slot": "int",
        "scored_at": "timestamp_ntz",
        "assignee_id": "bigint",
        "logged_risk": "double",
        "logged_effort": "double",
    },
    "task_imports": {
        "import_id": "bigint",
        "title": "string",
        "description": "string",
        "assigned_to": "bigint",
        "assignee_id": "bigint",
        "priority": "string",
        "points_text": "string",
        "created_text": "string",
        "start_text": "string",
        "finish_text": "string",
        "due_text": "string",
    },
}

BOARD_TABLES = ("tasks", "transitions", "board_columns", "users")

# Schema of the exported dataset, in output column order.
DATASET_COLUMNS = {
    "task_id": "bigint",
    "title": "string",
    "description": "string",
    "assignee_id": "bigint",
    "priority": "string",
    "points": "int",
    "created_at": "timestamp_ntz",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "due_date": "date",
    "estimated_days": "double",
    "actual_days": "double",
    "is_late": "int",
    "days_late": "int",
    "is_completed": "int",
    "is_on_time": "int",
    "full_text": "string",
    "text_length": "int",
    "has_description": "int",
    "completed_count": "bigint",
    "avg_actual_days": "double",
    "avg_points": "double",
    "late_rate": "double",
    "late_count": "bigint",
    "avg_days_late": "double",
    "estimate_error": "double",
    "days_to_start": "double",
    "days_available": "double",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())


def get_column_types(schema: StructType) -> dict[str, str]:
    """Convert a Spark schema to the column-to-type mapping used in ``TABLES``."""
    return {field.name: field.dataType.simpleString() for field in schema}
