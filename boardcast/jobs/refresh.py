"""Incrementally refresh the stored task dataset by merging newly logged transitions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.operators.dataset import (
    init_incremental_dataset,
    merge_incremental_load,
    build_task_dataset,
    with_assignee_profile,
)
from boardcast.operators.lifecycle import (
    LIFECYCLE_TABLES,
    logged_before,
    compute_milestones,
)
from boardcast.operators.partitioning import ensure_min_partitions
from boardcast.sources.base import Source
from boardcast.sources.schemas import DATASET_COLUMNS, to_ddl
from boardcast.sources.scratch import materialize_to_parquet
from boardcast.sources.versions import (
    resolve_current_folder,
    get_current_version,
    publishing,
)

log = logging.getLogger(__name__)

LOAD_METADATA_COLUMNS = {"first_move_at": "timestamp_ntz", "settled_load": "int"}
STORED_COLUMNS = {**DATASET_COLUMNS, **LOAD_METADATA_COLUMNS}


def read_refreshed_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset at ``path`` as of its last committed load."""
    folder = resolve_current_folder(spark, path)
    return spark.read.schema(to_ddl(STORED_COLUMNS)).parquet(f"{folder}/dataset")


def refresh_dataset(
    source: Source, path: str, until: datetime | None = None
) -> DataFrame:
    """Merge transitions logged since the last load and before ``until`` into the stored dataset.

    Transitions before the watermark are not reprocessed. Loads are atomic and idempotent. The
    tasks table is only read by the initial load; rebuild at a new path to pick up changes to it.

    Some sources provide event time instead of ingestion time, so late-arriving transitions fall
    before the watermark. They are detected by row count: if the log has more rows before the
    watermark than the last load recorded, this load merges the full log.
    """
    spark = source.spark
    prev_version = get_current_version(spark, path)
    watermark = (
        datetime.fromisoformat(prev_version.details["until"])
        if prev_version
        else datetime.min
    )
    if prev_version and until and until <= watermark:
        return read_refreshed_dataset(spark, path)

    source.check(*LIFECYCLE_TABLES)
    full_log_df = source.read("transitions")
    transitions_df = full_log_df.filter(~logged_before(watermark))
    new_count, max_logged_at = transitions_df.agg(
        F.count("*"), F.max("logged_at")
    ).first()
    prior_count = full_log_df.count() - new_count
    # Without `until`, the next load rereads the latest timestamp, as more rows may arrive with it.
    next_watermark = until or max_logged_at or watermark
    processed_count = (
        prior_count + transitions_df.filter(logged_before(next_watermark)).count()
    )
    if prev_version and prior_count > prev_version.details.get("moves_before", 0):
        log.warning(
            "moves dated before %s have arrived since; merging the whole log", watermark
        )
        transitions_df = full_log_df
    if until:
        transitions_df = transitions_df.filter(logged_before(until))

    if prev_version:
        existing_df = read_refreshed_dataset(spark, prev_version.folder)
        load_number = prev_version.number + 1
    else:
        existing_df = init_incremental_dataset(
            ensure_min_partitions(source.read("tasks"))
        )
        load_number = 1
    merged_df = materialize_to_parquet(
        merge_incremental_load(
            existing_df,
            compute_milestones(transitions_df, source.read("board_columns")),
            load_number,
        )
    )
    with publishing(spark, path) as staging:
        dataset_df = build_task_dataset(
            with_assignee_profile(merged_df), *LOAD_METADATA_COLUMNS
        )
        dataset_df.write.parquet(f"{staging.folder}/dataset")
        staging.details.update(
            until=next_watermark.isoformat(), moves_before=processed_count
        )
    return read_refreshed_dataset(spark, staging.folder)
