"""SparkSession setup for the CLI, and temporary configuration overrides."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "boardcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, the session uses the master configured by ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_original_values: dict[tuple[str, str], str] = {}


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a setting within the block. The last thread to exit restores the original value."""
    key = (spark._jsparkSession.sessionUUID(), setting)
    with _lock:
        _original_values.setdefault(key, spark.conf.get(setting))
        _setting_ref_counts[key] += 1
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        with _lock:
            _setting_ref_counts[key] -= 1
            if not _setting_ref_counts[key]:
                del _setting_ref_counts[key]
                spark.conf.set(setting, _original_values.pop(key))
