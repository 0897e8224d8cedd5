"""Validation of raw scoring requests.

Bodies are parsed and validated with Spark's built-in JSON functions. An invalid body never fails
the job: its row gets an ``error`` listing all of its validation failures.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions import json_values
from boardcast.functions.text import full_text
from boardcast.operators.lifecycle import UNASSIGNED
from boardcast.session import switched_on
from boardcast.sources.scratch import checkpoint_rows


@dataclass(frozen=True)
class JsonType:
    """A JSON value type, with its name for error messages and its parsing function."""

    name: str
    read: Callable[[Column], Column]


TEXT = JsonType("a string", json_values.as_text)
INTEGER = JsonType("an integer", json_values.as_integer)
INTEGERS = JsonType("an array of integers", json_values.as_integers)


@dataclass(frozen=True)
class FieldSpec:
    """A request field's JSON path, output column, defaults and validation rules."""

    path: str
    column: str
    kind: JsonType
    if_absent: int | str | None = None
    if_null: int | str | None = None
    required: bool = False
    nullable: bool = True

    def problem(self, raw: Column, typed: Column) -> Column:
        """Return the validation error message, or null if the value is valid."""
        return (
            F.when(raw.isNull(), f"{self.path} is required" if self.required else None)
            .when(
                F.is_variant_null(raw),
                None if self.nullable else f"{self.path} is null",
            )
            .when(typed.isNull(), f"{self.path} is not {self.kind.name}")
        )

    def value(self, raw: Column, typed: Column) -> Column:
        """Return the typed value with defaults applied."""
        return F.coalesce(
            typed, F.when(raw.isNull(), self.if_absent).otherwise(self.if_null)
        )


# Request schemas and defaults for the basic and extended services.
BASIC_FIELDS = (
    FieldSpec(
        "asignado_id", "assignee_id", INTEGER, if_absent=UNASSIGNED, if_null=UNASSIGNED
    ),
    FieldSpec("prioridad", "priority", TEXT, if_absent="", if_null=""),
    FieldSpec("puntos", "points", INTEGER, if_absent=0, if_null=0),
    FieldSpec("dias_hasta_vencer", "days_to_due", INTEGER, if_absent=0, if_null=0),
    FieldSpec("titulo", "title", TEXT, if_absent="", if_null=""),
    FieldSpec("descripcion", "description", TEXT, if_absent="", if_null=""),
)
EXTENDED_FIELDS = (
    FieldSpec("t.asignado_id", "assignee_id", INTEGER, if_absent=UNASSIGNED),
    FieldSpec("t.prioridad", "priority", TEXT, required=True, nullable=False),
    FieldSpec("t.puntos", "points", INTEGER, required=True, nullable=False),
    FieldSpec("t.dias_estimados", "estimated_days", INTEGER),
    FieldSpec("t.titulo", "title", TEXT, if_absent="", nullable=False),
    FieldSpec("t.descripcion", "description", TEXT, if_absent="", nullable=False),
    FieldSpec("candidates", "candidates", INTEGERS),
)


def deduplicate_requests(raw_requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, which are exact duplicates and are combined before the shuffle."""
    return raw_requests.distinct()


def _with_parsed_fields(requests: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Add ``is_valid``, ``error`` and one column per field, which is null on invalid rows."""
    body, document, raw, typed = map(F.col, ("body", "_document", "_sent", "_typed"))

    def build_struct(field_expr: Callable[[FieldSpec], Column]) -> Column:
        return F.struct(*(field_expr(field).alias(field.column) for field in fields))

    field_errors = (
        field.problem(raw[field.column], typed[field.column]) for field in fields
    )
    error = (
        F.when(body.isNull(), "body is missing")
        .when(document.isNull(), "body is not JSON")
        .when(~json_values.is_object(document), "body is not a JSON object")
        .otherwise(F.nullif(F.concat_ws("; ", *field_errors), F.lit("")))
    )
    values = build_struct(
        lambda field: field.value(raw[field.column], typed[field.column])
    )
    is_valid = F.col("error").isNull()
    return (
        requests.withColumn("_document", json_values.parse_json_with_checksum(body))
        .withColumn("_document", json_values.extract_validated_json(document, body))
        .withColumn(
            "_sent",
            build_struct(
                lambda field: json_values.get_json_field(document, field.path)
            ),
        )
        .withColumn(
            "_typed", build_struct(lambda field: field.kind.read(raw[field.column]))
        )
        # The generator blocks predicate pushdown, which would otherwise re-parse each body.
        .select(
            "*",
            F.inline(F.array(F.struct(error.alias("error"), values.alias("_values")))),
        )
        .select(
            *requests.columns,
            is_valid.alias("is_valid"),
            *(
                F.when(is_valid, F.col("_values")[f.column]).alias(f.column)
                for f in fields
            ),
            "error",
        )
    )


def _validate(requests: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Validate the requests eagerly and checkpoint the result so each body is parsed once."""
    # Spark's parse function has no option to keep the last duplicate key, so use the session conf.
    with switched_on(requests.sparkSession, "spark.sql.variant.allowDuplicateKeys"):
        return checkpoint_rows(_with_parsed_fields(requests, fields))


def validate_basic(requests: DataFrame) -> DataFrame:
    """Validate basic requests and derive the basic model's five features from the valid ones."""
    return (
        _validate(requests, BASIC_FIELDS)
        .withColumn("title", F.when(F.col("is_valid"), full_text()))
        .withColumnRenamed("title", "full_text")
        .drop("description")
    )


def validate_extended(requests: DataFrame) -> DataFrame:
    """Validate extended requests, defaulting a missing estimate to one day per point."""
    validated_df = _validate(requests, EXTENDED_FIELDS)
    return validated_df.withColumn(
        "estimated_days", F.coalesce("estimated_days", "points")
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests with their parsed fields."""
    return validated_df.filter("is_valid").drop("body", "is_valid", "error")


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests for quarantine, with their raw body and error message."""
    return validated_df.filter(~F.col("is_valid")).select(
        "request_id", "received_at", "body", "error"
    )


def count_rejection_reasons(validated_df: DataFrame) -> DataFrame:
    """Count requests per rejection reason, with the first and last time each was seen."""
    reasons_df = get_rejected_requests(validated_df).withColumn(
        "reason", F.explode(F.split("error", "; "))
    )
    return reasons_df.groupBy("reason").agg(
        F.count("*").alias("request_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
