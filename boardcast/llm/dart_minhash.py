"""Weighted shingle sets, DartMinHash signatures (Christiani, 2020) and exact similarities.

Each element's hash seeds a Poisson process that generates points ("darts") in a weight-rank plane.
A dart hits a set if it falls below the set's weight for that element. Each dart also maps to one
signature coordinate, which keeps the hit with the lowest rank. Two sets agree in a coordinate with
probability equal to their weighted Jaccard similarity. A signature of ``k`` coordinates needs
about ``k ln k`` darts, regardless of the set's size.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boardcast.llm.arrays import (
    combine_hashes,
    dense_ranks,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from boardcast.llm.texts import Words, ngram_hashes

# Inverse Poisson(1) CDF: maps a uniform 16-bit value to the dart count of a unit-area cell.
POISSON_LOOKUP_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
)
SIGNATURE_BATCH_SIZE = 64
MAX_MATRIX_CELLS = 2**22


class WeightedSets(NamedTuple):
    """A batch of ``count`` weighted sets in sparse coordinate (COO) format.

    Set ``rows[i]`` contains ``elements[i]`` with weight ``weights[i]``. ``rows`` is sorted ascending.
    """

    count: int
    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.bincount(self.rows, self.weights, self.count)

    def between(self, start: int, end: int) -> "WeightedSets":
        """Return the sets with indices in ``[start, end)``."""
        entries = slice(*np.searchsorted(self.rows, [start, end]))
        count = min(end, self.count) - start
        return WeightedSets(
            count,
            self.rows[entries] - start,
            self.elements[entries],
            self.weights[entries],
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build each text's set of ``shingle_words``-word shingles, weighted by frequency.

    Shorter texts, including empty ones, are padded to a single shingle.
    """
    words = Words.of(texts)
    padded_counts = np.maximum(words.counts, shingle_words)
    offsets = counts_to_offsets(padded_counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rows = counts_to_group_ids(padded_counts - shingle_words + 1)
    shingles = ngram_hashes(hashes, shingle_words)[
        concat_ranges(offsets[:-1], padded_counts - shingle_words + 1)
    ]
    ranks = dense_ranks([rows, shingles >> 32, shingles & 0xFFFFFFFF])
    weights = np.bincount(ranks)
    unique_indices = np.empty(len(weights), np.int64)
    unique_indices[ranks] = np.arange(len(ranks))
    return WeightedSets(
        len(texts), rows[unique_indices], shingles[unique_indices], weights
    )


def _compute_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, rank and hash of each dart that hits a set below its rank limit.

    Region ``r`` of an element covers the weights from ``2**r - 1`` up to ``2**(r + 1) - 1``, so even
    large weights need few regions. Each region is split along the rank axis into unit-area cells.
    """
    region_counts = np.ceil(np.log2(1 + sets.weights)).astype(np.int64)
    element_indices = counts_to_group_ids(region_counts)
    regions = concat_ranges(0, region_counts)
    rows = sets.rows[element_indices]
    widths = 2.0**regions
    coverage = (sets.weights[element_indices] - (widths - 1)) / widths

    cell_counts = np.ceil(rank_limits[rows] * widths).astype(np.int64)
    region_indices = counts_to_group_ids(cell_counts)
    cells = concat_ranges(0, cell_counts)
    seeds = combine_hashes(
        combine_hashes(sets.elements[element_indices], regions)[region_indices], cells
    )

    dart_counts = POISSON_LOOKUP_TABLE[(seeds >> 48).astype(np.int64)]
    cell_indices = counts_to_group_ids(dart_counts)
    darts = combine_hashes(seeds[cell_indices], concat_ranges(0, dart_counts))
    region_indices = region_indices[cell_indices]
    ranks = (cells[cell_indices] + (darts >> 32) / 2**32) / widths[region_indices]
    is_hit = ((darts & 0xFFFF) < coverage[region_indices] * 2**16) & (
        ranks < rank_limits[rows][region_indices]
    )
    return rows[region_indices[is_hit]], ranks[is_hit], darts[is_hit]


def _compute_signature_batch(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    min_ranks = np.full(sets.count * num_hashes, np.inf)
    signatures = np.zeros(sets.count * num_hashes, np.uint64)
    totals = sets.totals
    rank_limits = np.divide(
        num_hashes * (math.log(num_hashes) + 2),
        totals,
        np.zeros(sets.count),
        where=totals > 0,
    )
    while rank_limits.any():
        rows, ranks, darts = _compute_dart_hits(sets, rank_limits)
        indices = rows * num_hashes + (
            ((darts >> 16) & 0xFFFF) * np.uint64(num_hashes) >> 16
        ).astype(np.int64)
        np.minimum.at(min_ranks, indices, ranks)
        is_min = ranks == min_ranks[indices]
        signatures[indices[is_min]] = darts[is_min]
        rank_limits *= 2 * np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
    return signatures.reshape(-1, num_hashes)


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature of ``num_hashes`` coordinates per set.

    A set with an unfilled coordinate is retried with more darts.
    """
    batch_starts = range(0, max(sets.count, 1), SIGNATURE_BATCH_SIZE)
    return np.vstack(
        [
            _compute_signature_batch(
                sets.between(start, start + SIGNATURE_BATCH_SIZE), num_hashes
            )
            for start in batch_starts
        ]
    )


def paired_similarities(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of sets at the same index."""
    rows, elements = (np.concatenate(pair) for pair in zip(left[1:3], right[1:3]))
    ranks = dense_ranks([rows, elements >> 32, elements & 0xFFFFFFFF])
    right_weights = np.zeros(len(ranks))
    right_weights[ranks[len(left.rows) :]] = right.weights
    shared_weights = np.minimum(left.weights, right_weights[ranks[: len(left.rows)]])
    intersections = np.bincount(left.rows, shared_weights, left.count)
    return intersections / (left.totals + right.totals - intersections)


def similarity_matrix(sets: WeightedSets) -> np.ndarray:
    """Return all pairwise weighted Jaccard similarities for a few hundred integer-weighted sets.

    An element of weight ``w`` is expanded into ``w`` numbered copies, so intersection sizes can be
    computed as a matrix product.
    """
    rows = np.repeat(sets.rows, sets.weights)
    columns = dense_ranks(
        [np.repeat(sets.elements, sets.weights), concat_ranges(0, sets.weights)]
    )
    is_shared = np.bincount(columns) > 1
    order = np.flatnonzero(is_shared[columns])
    order = order[np.argsort(columns[order])]
    rows = rows[order]
    columns = counts_to_offsets(is_shared)[columns[order]]
    intersections = np.zeros((sets.count, sets.count))
    column_count = int(is_shared.sum())
    chunk_width = max(min(MAX_MATRIX_CELLS // sets.count, column_count), 1)
    for start in range(0, column_count, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        membership = np.zeros((sets.count, chunk_width), np.float32)
        membership[rows[chunk], columns[chunk] - start] = 1
        intersections += membership @ membership.T
    np.fill_diagonal(intersections, sets.totals)
    return intersections / (sets.totals[:, None] + sets.totals - intersections)
