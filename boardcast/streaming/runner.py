"""Run a streaming query that writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boardcast.streaming.store import DEFAULT_IDS_PER_BUCKET, StoreWriter, BatchUpdate


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and bucketing settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query polls for new files at that interval
    until stopped. Without one, it processes the available data and returns. ``bucket_ids`` is the
    number of ids per bucket of a stored table, which bounds the rows rewritten for one changed key.
    """

    interval: str | None = None
    bucket_ids: int = DEFAULT_IDS_PER_BUCKET


def run_stream(
    stream: DataFrame,
    path: str,
    batch_handler: Callable[[DataFrame, BatchUpdate], None],
    settings: StreamSettings,
) -> None:
    """Apply each micro-batch to the tables at ``path``, resuming from the last checkpoint."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            StoreWriter(stream.sparkSession, path, batch_handler, settings.bucket_ids)
        )
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
