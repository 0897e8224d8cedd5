"""Input drift between a model's training data and its scoring requests."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.operators.ordering import with_running_totals
from boardcast.sources.scratch import materialize_to_parquet

INPUT_KEY_COLUMNS = ["model", "input_name"]
SIDES = ("train", "request")


class ModelInputs(NamedTuple):
    """A model's training and request data, with a mapping of compared columns to report names."""

    model: str
    names: Mapping[str, str]
    train: DataFrame
    request: DataFrame

    def cells(self, side: str) -> DataFrame:
        """Unpivot the ``train`` or ``request`` data to one row per input value."""
        input_cols = [
            F.col(column).cast("double").alias(name)
            for column, name in self.names.items()
        ]
        wide_df = getattr(self, side).select(*input_cols)
        long_df = wide_df.unpivot([], wide_df.columns, "input_name", "value")
        return long_df.withColumns({"model": F.lit(self.model), "side": F.lit(side)})


def compute_input_drift(models: Sequence[ModelInputs]) -> DataFrame:
    """Return drift metrics per model and input, including training and request counts and means.

    ``outside_count`` counts the request values outside the training range. ``max_gap`` is the
    exact Kolmogorov-Smirnov distance. Both are null if either dataset is empty.
    """
    long_df = reduce(
        DataFrame.union, (model.cells(side) for model in models for side in SIDES)
    )
    value_counts = materialize_to_parquet(
        long_df.groupBy(*INPUT_KEY_COLUMNS, "value").agg(
            *(F.count_if(F.col("side") == side).alias(side) for side in SIDES)
        )
    )
    value = F.col("value")
    train_value = F.when(F.col("train") > 0, F.col("value"))
    totals = value_counts.groupBy(INPUT_KEY_COLUMNS).agg(
        *(F.sum(side).alias(f"{side}_count") for side in SIDES),
        *(
            F.try_divide(F.sum(value * F.col(side)), F.sum(side)).alias(f"{side}_mean")
            for side in SIDES
        ),
        F.min(train_value).alias("lowest"),
        F.max(train_value).alias("highest"),
    )
    running_total_cols = {f"{side}_so_far": F.col(side) for side in SIDES}
    train_cdf, request_cdf = (
        F.try_divide(f"{side}_so_far", f"{side}_count") for side in SIDES
    )
    ks_distance = F.max(F.abs(train_cdf - request_cdf))
    out_of_range = F.col("request") * (
        ~value.between(F.col("lowest"), F.col("highest"))
    ).cast("long")
    # The totals have only one row per model input, so they are safe to broadcast.
    metrics = (
        with_running_totals(
            value_counts, running_total_cols, ["value"], INPUT_KEY_COLUMNS
        )
        .join(F.broadcast(totals), INPUT_KEY_COLUMNS)
        .groupBy(totals.drop("lowest", "highest").columns)
        .agg(
            F.when(ks_distance.isNotNull(), F.sum(out_of_range)).alias("outside_count"),
            ks_distance.alias("max_gap"),
        )
    )
    input_keys = [
        (model.model, name) for model in models for name in model.names.values()
    ]
    inputs = value_counts.sparkSession.createDataFrame(input_keys, INPUT_KEY_COLUMNS)
    return inputs.join(metrics, INPUT_KEY_COLUMNS, "left").fillna(
        0, [f"{side}_count" for side in SIDES]
    )
