"""Skew-aware joins to a lookup table with one row per join key."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from boardcast.functions.numbers import zero_if_null
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet

# Maximum lookup data held in memory at once, either as a broadcast or as one task's partition.
MOST_HASHED_BYTES = 64 * 2**20
WORD_BYTES = 8

# Hot keys are detected from a 1% sample. Any key outside the 1,000 most frequent accounts for
# less than 0.1% of the rows and needs no salting.
SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_ROWS = 1000
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 1000


def _join(rows: DataFrame, lookup_df: DataFrame, how: str, *keys: str) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``rows``."""
    joined_df = rows.join(lookup_df, list(keys), how)
    return joined_df.select(*dict.fromkeys(rows.columns + joined_df.columns))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on file sizes, is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(rows)


def _plan_contains_join(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return re.search(r"^[ :+-]*Join ", plan, re.MULTILINE) is not None


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    key_counts = (
        rows.select(key)
        .dropna()
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = key_counts.filter(
        F.col("count") >= MIN_HOT_KEY_ROWS * SKEW_SAMPLE_FRACTION
    )
    return [
        row[key]
        for row in hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts hot and null keys to spread them across partitions.

    Only the hot keys' rows in ``lookup_df`` are replicated, once per salt. Hot key detection
    affects partitioning, never the join result. The salt is derived from the input partition ID,
    which is stable across task retries and also spreads out exact duplicates.
    """
    if _is_estimated_broadcastable(rows):
        return _join(rows, lookup_df, how, key)
    if _plan_contains_join(rows):
        # Hot key detection scans the input again, so materialize it to avoid recomputing a join.
        rows = materialize_to_parquet(rows)
    num_salt_buckets = min(_get_shuffle_partitions(rows), MAX_SALT_BUCKETS)
    is_hot = F.col(key).isNull() | F.col(key).isin(_find_hot_keys(rows, key))
    salt_count = F.when(is_hot, num_salt_buckets).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % salt_count)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return _join(salted_df, replicated_df, how, key, "_salt").drop("_salt")


def _measure_size_bytes(df: DataFrame) -> int:
    """Measure a DataFrame of numbers, strings and numeric arrays, in bytes of Spark's row format."""
    row_bytes = F.lit(WORD_BYTES * (len(df.columns) + 2)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zero_if_null(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += WORD_BYTES * (zero_if_null(F.array_size(field.name)) + 2)
    return df.agg(zero_if_null(F.sum(row_bytes))).first()[0]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is usually much smaller, but grows with the data.

    ``lookup_df`` is broadcast only if it passes a size check; otherwise this falls back to
    :func:`salted_join`. Spark cannot estimate the size of a join result, and would shuffle all
    ``rows`` before finding it small, so such a lookup table is checkpointed and measured first.
    When ``rows`` is the small side, as in a micro-batch, a semi join on its keys filters the
    lookup table instead.
    """
    if _is_estimated_broadcastable(lookup_df):
        return _join(rows, F.broadcast(lookup_df), how, key)
    if _is_estimated_broadcastable(rows):
        filtered_lookup_df = lookup_df.join(
            F.broadcast(rows.select(key).distinct()), key, "left_semi"
        )
        return _join(rows, filtered_lookup_df, how, key)
    lookup_df = checkpoint_rows(lookup_df)
    size_bytes = _measure_size_bytes(lookup_df)
    if size_bytes <= MOST_HASHED_BYTES and _get_broadcast_threshold(rows) >= 0:
        return _join(rows, F.broadcast(lookup_df), how, key)
    if size_bytes <= MOST_HASHED_BYTES * _get_shuffle_partitions(rows):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        lookup_df = lookup_df.hint("shuffle_hash")
    return salted_join(rows, lookup_df, key, how)
