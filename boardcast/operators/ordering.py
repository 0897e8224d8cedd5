"""Running totals and row numbers over groups of any size.

A plain window processes each group in a single task. These operators instead range-partition the
rows into roughly equal partitions, compute running totals within each one, and add the group's
total from the preceding partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardcast.functions.numbers import zero_if_null
from boardcast.sources.scratch import checkpoint_rows


def with_running_totals(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each named expression's cumulative sum within the group, including the current row.

    ``order_by`` must be unique within a group, since tied rows have no defined order and cannot
    be split across partitions.
    """
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same ones.
    partitioned_df = checkpoint_rows(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    offset_key = F.struct("_slice", *group_by)

    # This window sees only one row per partition of a group, regardless of the group's size.
    prior_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *(F.sum(name).over(prior_window).alias(name) for name in value_exprs)
    )
    has_prior = F.count("*").over(prior_window) > 0
    # Only a partition's first group can start earlier, so this has at most one row per partition.
    offsets_df = (
        partitioned_df.groupBy("_slice", *group_by)
        .agg(*(F.sum(expr).alias(name) for name, expr in value_exprs.items()))
        .withColumn("_carried", F.when(has_prior, prior_totals))
        .filter(F.col("_carried").isNotNull())
        .select("_slice", offset_key.alias("_part"), "_carried")
    )

    running_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = {
        name: zero_if_null(F.sum(expr).over(running_window))
        for name, expr in value_exprs.items()
    }
    group_offset = F.when(offset_key == F.col("_part"), F.col("_carried"))
    totals = {
        name: F.col(name) + zero_if_null(group_offset[name]) for name in value_exprs
    }
    # Repartition by id to keep tasks balanced; hash collisions would merge some partitions.
    # Join the offsets after the window to keep them out of the sort.
    return (
        partitioned_df.repartitionById(num_partitions, "_slice")
        .withColumns(local_totals)
        .join(F.broadcast(offsets_df), "_slice", "left")
        .withColumns(totals)
        .drop("_slice", "_part", "_carried")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows without ``group_by``."""
    return with_running_totals(df, {output_col: F.lit(1)}, order_by, group_by)


def index_distinct_values(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return a column's distinct values with a 0-based index in ascending order."""
    numbered_df = with_row_number(df.select(column).distinct(), output_col, [column])
    return numbered_df.withColumn(output_col, (F.col(output_col) - 1).cast("int"))


def get_top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based row number.

    Each partition emits only its own top ``n`` rows, and the window sees at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
