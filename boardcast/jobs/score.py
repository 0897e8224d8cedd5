"""Batch jobs that run the basic and extended scoring services on tables of raw requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boardcast.models.basic import BasicModel
from boardcast.models.bundle import ModelBundle
from boardcast.models.scoring import answer_basic, score_extended
from boardcast.operators import candidates
from boardcast.operators.history import build_serving_history
from boardcast.operators.lifecycle import LIFECYCLE_TABLES, read_lifecycle
from boardcast.operators.partitioning import ensure_min_partitions
from boardcast.operators.requests import (
    accepted,
    deduplicate_requests,
    get_rejected_requests,
    validate_basic,
    validate_extended,
)
from boardcast.sources.base import Source
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet
from boardcast.sources.versions import resolve_current_folder, publishing

Validator = Callable[[DataFrame], DataFrame]


def _validate_and_quarantine(
    raw_requests_df: DataFrame, validator: Validator, folder: str
) -> DataFrame:
    validated_df = validator(deduplicate_requests(raw_requests_df))
    get_rejected_requests(validated_df).write.parquet(f"{folder}/quarantine")
    return validated_df


def _write_responses(scored_df: DataFrame, key_col: str, folder: str) -> None:
    json_df = candidates.build_responses(scored_df, key_col).select(
        candidates.response_json(key_col)
    )
    json_df.write.text(f"{folder}/responses")


def read_responses(
    spark: SparkSession, output_path: str, key_col: str = "request_id"
) -> DataFrame:
    """Read the latest JSON responses published at ``output_path`` as nested rows."""
    reader = spark.read.schema(f"{key_col} bigint, {candidates.RESPONSE_SCHEMA}")
    return reader.json(
        f"{resolve_current_folder(spark, output_path)}/responses", mode="FAILFAST"
    )


def validate_requests(
    raw_requests_df: DataFrame, validator: Validator, output_path: str
) -> DataFrame:
    """Deduplicate and validate requests, overwriting the ``quarantine`` at ``output_path``."""
    with publishing(raw_requests_df.sparkSession, output_path) as staging:
        return _validate_and_quarantine(raw_requests_df, validator, staging.folder)


def score_basic_requests(
    model_path: str, raw_requests_df: DataFrame, output_path: str
) -> DataFrame:
    """Score valid requests and overwrite ``answers`` and ``quarantine`` at ``output_path``."""
    spark = raw_requests_df.sparkSession
    model = BasicModel.load(spark, model_path)
    with publishing(spark, output_path) as staging:
        validated_df = _validate_and_quarantine(
            raw_requests_df, validate_basic, staging.folder
        )
        return materialize_to_parquet(
            answer_basic(ensure_min_partitions(accepted(validated_df)), model),
            f"{staging.folder}/answers",
        )


def score_extended_requests(
    bundle_path: str,
    raw_requests_df: DataFrame,
    source: Source,
    output_path: str,
    use_text_length: bool = False,
) -> DataFrame:
    """Score valid requests and overwrite ``responses`` and ``quarantine`` at ``output_path``.

    Assignee history comes from the source's current tables. Returns the scored rows, one per
    request and assignee slot.
    """
    bundle = ModelBundle.load(source.spark, bundle_path)
    source.check(*LIFECYCLE_TABLES)
    history_df = build_serving_history(read_lifecycle(source))
    with publishing(source.spark, output_path) as staging:
        validated_df = _validate_and_quarantine(
            raw_requests_df, validate_extended, staging.folder
        )
        scored_df = checkpoint_rows(
            score_extended(accepted(validated_df), history_df, bundle, use_text_length)
        )
        _write_responses(scored_df, "request_id", staging.folder)
    return scored_df


def publish_logged_responses(
    candidate_forecasts_df: DataFrame, output_path: str
) -> DataFrame:
    """Rebuild the response for each logged call and overwrite ``responses`` at ``output_path``."""
    spark = candidate_forecasts_df.sparkSession
    with publishing(spark, output_path) as staging:
        _write_responses(
            candidates.get_logged_slots(candidate_forecasts_df),
            "call_id",
            staging.folder,
        )
    return read_responses(spark, staging.folder, "call_id")
