"""Build MLlib vectors from columns."""

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_sparse_features(num_features: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column named ``features`` from ascending indices and their values.

    MLlib's encoders store metadata for every index, so the schema would grow with the vector size.
    Spark has no function to construct a vector from its fields, but it accepts one directly from
    Arrow, which avoids formatting and parsing the numbers. Null values are treated as 0.
    """

    @F.arrow_udf(VectorUDT())
    def to_sparse_vector(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        fields = {
            "type": pa.repeat(pa.scalar(0, pa.int8()), len(index_lists)),
            "size": pa.repeat(pa.scalar(num_features, pa.int32()), len(index_lists)),
            "indices": index_lists,
            "values": pa.ListArray.from_arrays(
                value_lists.offsets, value_lists.values.fill_null(0)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    vector = to_sparse_vector(indices.cast("array<int>"), values.cast("array<double>"))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": num_features}})


def get_feature_count(df: DataFrame) -> int:
    """Return the vector size from the column metadata set by :func:`build_sparse_features`."""
    return df.schema["features"].metadata["ml_attr"]["num_attrs"]
