"""Daily metrics maintained incrementally from the forecast stream."""

from pyspark.sql import DataFrame

from boardcast.operators.forecasts import aggregate_daily_forecasts
from boardcast.sources.folder import FolderSource
from boardcast.streaming.runner import StreamSettings, run_stream
from boardcast.streaming.store import Table, BatchUpdate, read_table

DAILY_METRICS = Table(
    "daily_figures",
    "model_version string, scored_date date, forecast_count bigint, risk_count bigint, "
    "mean_risk double, low_risk_count bigint, raise_priority_count bigint, reassign_count bigint",
    key=("model_version", "scored_date"),
    bucket="year(scored_date)",
)


def monitor_forecasts(
    source: FolderSource, path: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Upsert each model's daily metrics into a table at ``path`` and return that table.

    The aggregation has no watermark, so late forecasts are always included in their day's metrics.
    Its state is one small row per model and day.
    """
    source.check("task_forecasts")

    def process_batch(updated_metrics: DataFrame, update: BatchUpdate) -> None:
        update.upsert(DAILY_METRICS, updated_metrics)

    run_stream(
        aggregate_daily_forecasts(source.stream("task_forecasts")),
        path,
        process_batch,
        settings,
    )
    return read_table(source.spark, path, DAILY_METRICS)
