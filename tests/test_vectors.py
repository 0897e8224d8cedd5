"""Tests for building sparse vectors from columns."""

import math

from pyspark.sql import functions as F

from boardcast.functions.vectors import get_feature_count, build_sparse_features
from tests.comparison import get_executed_plan


def test_sparse_vectors_preserve_exact_values_without_json_round_trip(spark):
    entries = [
        ([0, 4], [0.1 + 0.2, 5e-324]),
        ([], []),
        ([1, 2, 3], [-math.inf, None, 2.0**63]),
    ]
    df = spark.createDataFrame(entries, "positions array<int>, values array<double>")
    vectors_df = df.coalesce(1).select(
        build_sparse_features(5, F.col("positions"), F.col("values"))
    )
    actual = [
        (vector.size, vector.indices.tolist(), vector.values.tolist())
        for [vector] in vectors_df.collect()
    ]
    assert actual == [
        (5, [0, 4], [0.1 + 0.2, 5e-324]),
        (5, [], []),
        (5, [1, 2, 3], [-math.inf, 0.0, 2.0**63]),
    ]
    assert get_feature_count(vectors_df) == 5
    assert "json" not in get_executed_plan(vectors_df).lower()
