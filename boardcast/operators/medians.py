"""Exact medians, computed without moving all of a group's values to one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.operators.joins import lookup_join
from boardcast.operators.ordering import with_running_totals


def compute_exact_medians(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values.

    For an even count, the median is the mean of the two middle values.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(by, value_col).count()
    )
    cumulative = with_running_totals(
        value_counts, {"last_place": F.col("count")}, [value_col], [by]
    )
    group_sizes = cumulative.groupBy(by).agg(F.sum("count").alias("size"))
    rows_below = F.col("last_place") - F.col("count")
    rows_above = F.col("size") - F.col("last_place")
    return (
        lookup_join(cumulative, group_sizes, by, how="inner")
        .filter(2 * F.greatest(rows_below, rows_above) <= F.col("size"))
        .groupBy(by)
        .agg(F.avg(value_col).alias("median"))
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the median of each given column, omitting columns that are entirely null."""
    numeric_df = df.select(*(F.col(column).cast("double") for column in columns))
    unpivoted_df = numeric_df.unpivot([], list(columns), "column", "value")
    return dict(compute_exact_medians(unpivoted_df, "value", by="column").collect())


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, impute nulls with the median and add a ``missing_count``.

    ``missing_count`` is the number of these columns that were null in each row.
    """
    medians = compute_column_medians(df, columns)
    imputed_cols = {
        column: F.coalesce(F.col(column).cast("double"), F.lit(medians.get(column)))
        for column in columns
    }
    missing_count = sum(F.col(column).isNull().cast("int") for column in columns)
    return df.withColumns({**imputed_cols, "missing_count": missing_count})
