"""Validation queries for raw scoring requests, using each service's rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.jobs.score import validate_requests
from boardcast.operators.requests import (
    deduplicate_requests,
    count_rejection_reasons,
    validate_basic,
    validate_extended,
)
from boardcast.sources.folder import FolderSource
from boardcast.sources.scratch import new_scratch_path


def basic_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each basic request's defaulted inputs or error, quarantining invalid requests."""
    requests_df = FolderSource(spark, folder).read("basic_requests")
    validated_df = validate_requests(
        requests_df, validate_basic, new_scratch_path(spark, "checked")
    )
    return validated_df.drop("received_at", "body")


def extended_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each extended request's parsed fields or error, quarantining invalid requests."""
    requests_df = FolderSource(spark, folder).read("extended_requests")
    validated_df = validate_requests(
        requests_df, validate_extended, new_scratch_path(spark, "checked")
    )
    return validated_df.drop("received_at", "body")


def request_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's rejection reasons, with counts and first-seen times.

    Use this to see what clients need to fix.
    """
    source = FolderSource(spark, folder)
    basic_df, extended_df = (
        count_rejection_reasons(
            validate(deduplicate_requests(source.read(f"{service}_requests")))
        ).select(F.lit(service).alias("service"), "*")
        for service, validate in (
            ("basic", validate_basic),
            ("extended", validate_extended),
        )
    )
    return basic_df.unionByName(extended_df)
