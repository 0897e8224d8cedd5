"""Exact top-k search by integer inner product, using columnar branch and bound.

Each tile of candidates is stored with one dimension per row, and scores are accumulated one block
of dimensions at a time (de Vries et al., 2002). The contribution of the remaining dimensions is
bounded by the product of the two vectors' remaining norms. Pairs whose upper bound cannot reach the
query's k-th best score are pruned, and the rest are compacted before the next block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardcast.llm.arrays import counts_to_group_ids, concat_ranges
from boardcast.sources.steps import MaterializedStep

MAX_SCORE = 2**63 - 1
# Numeric dtypes, fastest first, each with the largest product of norms for which it is exact.
EXACT_TYPES = ((np.float64, 2.0**52), (np.int64, 2.0**62), (object, math.inf))
# Bounds are computed in doubles, so widen them by this fraction of the maximum possible score.
ROUNDING_TOLERANCE = 1e-12
# Below this fraction of active pairs in a tile, a sparse pair list is cheaper than a dense matrix.
SPARSE_DENSITY_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class SearchLayout:
    """Task, tile and block sizes. These affect performance only, not results."""

    candidates_per_task: int = 16_384
    queries_per_task: int = 4_096
    tile_candidates: int = 1_024
    tile_queries: int = 128
    block_dimensions: int = 8


class Columns(NamedTuple):
    """Vectors stored as ``values[d, i]``, with their ``remaining`` norms from dimension ``d``."""

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_dims: int) -> "Columns":
        """Load the ``id`` and ``vector`` columns of a table, sorted by ascending id."""
        table = table.sort_by("id")
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        values = np.zeros((num_dims + 1, len(table)), np.int64)
        values[concat_ranges(0, lengths), counts_to_group_ids(lengths)] = (
            vectors.flatten().to_numpy()
        )
        squared_norms = np.cumsum(np.square(values[::-1], dtype=np.float64), axis=0)[
            ::-1
        ]
        return cls(table["id"].to_numpy(), values[:-1], np.sqrt(squared_norms))

    def part(self, start: int, end: int) -> "Columns":
        """Return the vectors in the index range ``[start, end)``."""
        return Columns(*(array[..., start:end] for array in self))


def prune_and_score(
    queries: Columns, tile: Columns, thresholds: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, candidate index and score of pairs that may exceed ``thresholds``."""
    max_scores = queries.remaining[0] * tile.remaining[0].max()
    exact_dtype = next(
        dtype for dtype, limit in EXACT_TYPES if max_scores.max() <= limit
    )
    queries, tile = (
        side._replace(values=side.values.astype(exact_dtype))
        for side in (queries, tile)
    )
    min_scores = thresholds + 1 - ROUNDING_TOLERANCE * max_scores
    num_dims = len(tile.values)
    not_self = queries.ids[:, None] != tile.ids
    scores = np.zeros(not_self.shape, tile.values.dtype)
    active = not_self
    dim_offset = 0
    while (
        dim_offset < num_dims
        and np.count_nonzero(active) > SPARSE_DENSITY_THRESHOLD * active.size
    ):
        dim_slice = slice(dim_offset, dim_offset + block)
        dim_offset = min(dim_offset + block, num_dims)
        scores += queries.values[dim_slice].T @ tile.values[dim_slice]
        upper_bounds = scores + np.outer(
            queries.remaining[dim_offset], tile.remaining[dim_offset]
        )
        active = not_self & (upper_bounds >= min_scores[:, None])
    query_idx, candidate_idx = np.nonzero(active)
    scores = scores[query_idx, candidate_idx]
    while dim_offset < num_dims and len(scores):
        dim_slice = slice(dim_offset, dim_offset + block)
        dim_offset = min(dim_offset + block, num_dims)
        scores += np.einsum(
            "dp,dp->p",
            queries.values[dim_slice, query_idx],
            tile.values[dim_slice, candidate_idx],
        )
        upper_bounds = (
            scores
            + queries.remaining[dim_offset, query_idx]
            * tile.remaining[dim_offset, candidate_idx]
        )
        active = upper_bounds >= min_scores[query_idx]
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return (
        query_idx,
        candidate_idx,
        np.clip(scores, -MAX_SCORE, MAX_SCORE).astype(np.int64),
    )


def _iter_tiles(
    candidates: Columns, initial_size: int, max_size: int
) -> Iterator[Columns]:
    """Yield tiles of growing size, starting small to establish a pruning threshold cheaply."""
    start = 0
    while start < len(candidates.ids):
        end = start + min(max(start, initial_size), max_size)
        yield candidates.part(start, end)
        start = end


def _find_top_k(
    queries: Columns, candidates: Columns, k: int, layout: SearchLayout
) -> pa.Table:
    """Return each query's top k candidates. Later tiles have larger ids, so they lose ties."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in _iter_tiles(candidates, 2 * k, layout.tile_candidates):
        query_idx, candidate_idx, scores = prune_and_score(
            queries, tile, thresholds, layout.block_dimensions
        )
        top_k = np.hstack([top_k, [tile.ids[candidate_idx], -scores, query_idx]])
        top_k = top_k[:, np.lexsort(top_k)]
        ranks = concat_ranges(1, np.bincount(top_k[2]))
        thresholds[top_k[2, ranks == k]] = -top_k[1, ranks == k]
        top_k = top_k[:, ranks <= k]
    return pa.table(
        {"query_id": queries.ids[top_k[2]], "vec_id": top_k[0], "score": -top_k[1]}
    )


def _search_grid_cell(
    queries: pa.Table, candidates: pa.Table, k: int, layout: SearchLayout
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
        )
    tables = (queries, candidates)
    num_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
    )
    sides = [Columns.of(table, num_dims) for table in tables]
    return pa.concat_tables(
        _find_top_k(
            sides[0].part(start, start + layout.tile_queries), sides[1], k, layout
        )
        for start in range(0, len(queries), layout.tile_queries)
    )


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is NaN or overflows int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    has_no_nulls = F.forall("vector", lambda value: value.isNotNull())
    return vectors.filter(F.col("id").isNotNull() & has_no_nulls).distinct()


def _replicate_across_grid(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows along one axis of the task grid and replicate them along the other."""
    return df.withColumn(
        bucket_col, F.pmod(F.hash("id"), F.lit(num_buckets))
    ).withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))))


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query is
    not matched with its own id, and ties go to the smaller id. Shorter vectors are zero-padded and
    rows are deduplicated. Rows with a null id, vector or component are dropped. Scores that
    overflow 64 bits are clamped to plus or minus ``MAX_SCORE``. A query with fewer than ``k``
    candidates returns all of them, and a query with none returns no rows.

    Each query group is cogrouped with each candidate shard in a task of bounded size, so neither
    side is broadcast.
    """
    valid_queries = MaterializedStep(_select_valid_vectors(queries))
    valid_candidates = MaterializedStep(_select_valid_vectors(candidates))
    num_groups = max(math.ceil(valid_queries.count / layout.queries_per_task), 1)
    num_shards = max(math.ceil(valid_candidates.count / layout.candidates_per_task), 1)
    shard_top_k = (
        _replicate_across_grid(
            valid_queries.rows, "group", num_groups, "shard", num_shards
        )
        .groupBy("group", "shard")
        .cogroup(
            _replicate_across_grid(
                valid_candidates.rows, "shard", num_shards, "group", num_groups
            ).groupBy("group", "shard")
        )
        .applyInArrow(
            lambda left, right: _search_grid_cell(left, right, k, layout),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
