"""Test that operators stay correct and keep partitions balanced under key skew."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boardcast.operators import joins
from boardcast.operators.candidates import get_most_experienced_users
from boardcast.operators.joins import lookup_join, salted_join
from boardcast.operators.lifecycle import read_lifecycle
from boardcast.operators.medians import compute_exact_medians, fill_with_medians
from boardcast.operators.ordering import with_row_number, with_running_totals
from boardcast.sources.folder import FolderSource
from tests.comparison import (
    assert_same_rows,
    get_executed_plan,
    collect_by_key,
    collect_records,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 997 + 1)
    amount = F.when(row_id % 5 > 0, row_id % 7 - 3)
    return spark.range(ROW_COUNT, numPartitions=16).withColumns(
        {"key": key, "amount": amount}
    )


def largest_partition_share(df):
    partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROW_COUNT


def test_running_totals_match_window_function(skewed):
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected = skewed.withColumn(
        "total", F.coalesce(F.sum("amount").over(window), F.lit(0))
    )
    actual = with_running_totals(
        skewed, {"total": F.col("amount")}, [F.desc("id")], ["key"]
    )
    assert_same_rows(actual, expected)
    assert largest_partition_share(expected) > 0.5
    assert largest_partition_share(actual) < 0.2


def test_global_row_numbers_keep_partitions_balanced(skewed):
    numbered_df = with_row_number(skewed, "place", ["id"])
    assert numbered_df.filter(F.col("place") == F.col("id") + 1).count() == ROW_COUNT
    assert largest_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["salted", "broadcast"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_plain_join(skewed, configure, how, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    counts_df = skewed.filter("key < 500 OR key IS NULL").groupBy("key").count()
    actual = lookup_join(skewed, counts_df, "key", how)
    assert_same_rows(actual, skewed.join(counts_df, "key", how).select(actual.columns))


def test_lookup_join_selects_strategy_by_measured_size(skewed, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MOST_HASHED_BYTES", 100_000)
    keys_df = skewed.select("key").distinct()

    def get_join_plan(payload):
        return get_executed_plan(
            lookup_join(skewed, keys_df.withColumn("payload", payload), "key")
        )

    assert "BroadcastHashJoin" in get_join_plan(F.lit("short"))
    assert "ShuffledHashJoin" in get_join_plan(F.lit("long" * 30))
    assert "ShuffledHashJoin" in get_join_plan(F.lit([1] * 20))
    assert "SortMergeJoin" in get_join_plan(F.lit("very long" * 200))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_prefilters_large_table_with_semi_join(
    spark, skewed, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small_df = spark.range(-2, 6).select((F.col("id") % 4).alias("id"))
    actual = lookup_join(small_df, skewed, "id", how)
    assert "BroadcastHashJoin LeftSemi" in get_executed_plan(actual)
    assert_same_rows(actual, small_df.join(skewed, "id", how))


def test_salted_join_distributes_hot_keys_with_duplicate_rows(skewed):
    duplicates_df = skewed.select("key")
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_share(duplicates_df.join(counts_df, "key", "left")) > 0.5
    assert largest_partition_share(salted_join(duplicates_df, counts_df, "key")) < 0.3


def test_hot_key_detection_does_not_recompute_upstream_join(spark, skewed):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    joined_df = skewed.join(
        spark.range(ROW_COUNT).mapInArrow(count_rows, "id long"), "id"
    )
    assert (
        salted_join(joined_df, skewed.groupBy("key").count(), "key").toArrow().num_rows
        == ROW_COUNT
    )
    assert rows_evaluated.value == ROW_COUNT


def test_top_n_limit_is_applied_before_shuffle(spark, small):
    source = FolderSource(spark, small)
    plan = get_executed_plan(
        get_most_experienced_users(read_lifecycle(source), source.read("users"), 5)
    )
    assert "row_number(), 5, Partial" in plan


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "two ties": [1.0, 1.0, 5.0, 5.0],
        "mostly one value": [0.5] * 900 + [rng.random() for _ in range(1001)],
        "all different": [rng.random() for _ in range(3000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [*rows, ("no values", None)], "name string, value double"
    )
    assert dict(compute_exact_medians(df, "value", by="name").collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_median_imputation_leaves_all_null_column_unfilled(spark):
    rows = [(1, 2, None), (2, None, None), (3, 5, None)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    imputed = collect_by_key(fill_with_medians(df, ["a", "b"]), "id")
    assert imputed[2] == {"id": 2, "a": 3.5, "b": None, "missing_count": 2}
    assert collect_records(fill_with_medians(df.limit(0), ["a"])) == []
