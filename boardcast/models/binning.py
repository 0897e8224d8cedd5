"""Data preparation for tree training: candidate split thresholds and packed row blocks."""

import pickle
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from boardcast.sources.scratch import checkpoint_rows

# As in MLlib: the maximum bins per feature, and the approximate sample size for computing edges.
MAX_BINS = 32
BIN_SAMPLE_ROWS = 10_000


def compute_bin_edges(values: np.ndarray, row_count: float) -> np.ndarray:
    """Compute approximately equal-frequency bin edges. Rows not in ``values`` count as zeros."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (zero_count := row_count - counts.sum()) > 1e-6:
        zero_index = distinct.searchsorted(0)
        distinct = np.insert(distinct, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = row_count / MAX_BINS
    for edge, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            edges.append(edge)
            target += stride
    return np.array(edges)


def to_block_rdd(df: DataFrame, pack: Callable[[pa.Table], SimpleNamespace]) -> RDD:
    """Pack each partition into one block of arrays, so repeated passes avoid parsing rows."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {"block": [pickle.dumps(pack(pa.Table.from_batches(batches)))]}
            )

    blocks_df = checkpoint_rows(df.mapInArrow(pack_partition, "block binary"))
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))
