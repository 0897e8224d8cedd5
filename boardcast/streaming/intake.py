"""Streaming ingestion and deduplication of raw requests.

A duplicate can arrive arbitrarily late, so no watermark could safely evict an id from Spark's
state. Requests are instead deduplicated against the stored ids, reading only the buckets that each
batch's keys fall in.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.concurrency import run_concurrently
from boardcast.operators import requests
from boardcast.sources.folder import FolderSource
from boardcast.streaming.runner import StreamSettings, run_stream
from boardcast.streaming.store import Table, BatchUpdate, read_table

QUARANTINE = Table.by_id(
    "quarantine", "request_id", "received_at timestamp_ntz, body string, error string"
)
BASIC_REQUESTS = Table.by_id(
    "requests",
    "request_id",
    "received_at timestamp_ntz, assignee_id bigint, priority string, points bigint, "
    "days_to_due bigint, full_text string",
)
EXTENDED_REQUESTS = Table.by_id(
    "requests",
    "request_id",
    "received_at timestamp_ntz, assignee_id bigint, priority string, points bigint, "
    "estimated_days bigint, title string, description string, candidates array<bigint>",
)
DAILY_COUNTS = Table(
    "daily_counts",
    "received_date date, delivered_count bigint, request_count bigint, valid_count bigint, "
    "invalid_count bigint",
    key=("received_date",),
    bucket="year(received_date)",
)


@dataclass(frozen=True)
class ScoringService:
    """A scoring service's input table, request validator and table of parsed requests."""

    name: str
    deliveries: str
    validate: Callable[[DataFrame], DataFrame]
    parsed: Table


BASIC_SERVICE = ScoringService(
    "basic", "basic_requests", requests.validate_basic, BASIC_REQUESTS
)
EXTENDED_SERVICE = ScoringService(
    "extended", "extended_requests", requests.validate_extended, EXTENDED_REQUESTS
)


def validate_new_requests(
    raw_requests: DataFrame,
    update: BatchUpdate,
    service: ScoringService,
    processed_table: Table,
) -> DataFrame:
    """Deduplicate and validate the requests not yet in ``processed_table`` or the quarantine table.

    Invalid requests are quarantined. The caller must append the valid ones to ``processed_table``.
    """
    existing_dfs = [
        update.read(table, near=raw_requests) for table in (processed_table, QUARANTINE)
    ]
    existing_ids = reduce(
        DataFrame.union, (df.select("request_id") for df in existing_dfs)
    )
    new_requests = requests.deduplicate_requests(raw_requests).join(
        existing_ids, "request_id", "left_anti"
    )
    validated_requests = service.validate(new_requests)
    update.append(QUARANTINE, requests.get_rejected_requests(validated_requests))
    return validated_requests


def _compute_daily_counts(
    raw_requests: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    received_date = F.col("received_at").cast("date").alias("received_date")
    delivery_counts = raw_requests.groupBy(received_date).agg(
        F.count("*").alias("delivered_count")
    )
    request_counts = validated_requests.groupBy(received_date).agg(
        F.count("*").alias("request_count"),
        F.count_if("is_valid").alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )
    return delivery_counts.join(request_counts, "received_date", "left").fillna(0)


def take_in(
    source: FolderSource,
    service: ScoringService,
    path: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Ingest one service's requests into its tables at ``path`` and return its daily counts."""
    source.check(service.deliveries)

    def process_batch(raw_requests: DataFrame, update: BatchUpdate) -> None:
        validated_requests = validate_new_requests(
            raw_requests, update, service, service.parsed
        )
        update.append(service.parsed, requests.accepted(validated_requests))
        update.add(
            DAILY_COUNTS, _compute_daily_counts(raw_requests, validated_requests)
        )

    run_stream(source.stream(service.deliveries), path, process_batch, settings)
    daily_counts = read_table(source.spark, path, DAILY_COUNTS)
    return daily_counts.select(F.lit(service.name).alias("service"), "*")


def take_in_requests(
    source: FolderSource, path: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Ingest both services' requests concurrently, each into its own directory under ``path``."""
    ingestion_jobs = [
        partial(take_in, source, service, f"{path}/{service.name}", settings)
        for service in (BASIC_SERVICE, EXTENDED_SERVICE)
    ]
    return reduce(DataFrame.unionByName, run_concurrently(source.spark, ingestion_jobs))
