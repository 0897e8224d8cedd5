"""Vectorized NumPy helpers for processing batches of texts within a task."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    mixed = values ^ (values >> 30)
    mixed *= HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with another value. The result is order-sensitive."""
    return mix_hash(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group ID of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` integers starting at ``starts[i]``, ``step`` apart."""
    offsets = counts_to_offsets(counts) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between adjacent offsets. The offsets must span all values."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_span_start], running_max_end[np.roll(is_span_start, -1)]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    boundaries = np.stack(merge_spans(starts, ends), axis=1).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _pack_sort_keys(columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Bit-pack the columns into as few 64-bit columns as possible, preserving sort order."""
    packed, free_bits = None, -1
    for column in columns:
        bits = int(column.max(initial=0)).bit_length()
        if bits <= free_bits:
            packed <<= bits
            packed |= column.astype(np.uint64, copy=False)
            free_bits -= bits
            continue
        if packed is not None:
            yield packed
        packed = column.astype(np.uint64)
        free_bits = 64 - bits
    yield packed


def dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's zero-based lexicographic dense rank over non-negative columns.

    After the first sort, only groups of tied rows that differ in a later column are re-sorted.
    """
    primary_key, *tie_breakers = _pack_sort_keys(columns)
    order = np.argsort(primary_key)
    is_group_start = flag_run_starts(primary_key[order])
    for column in tie_breakers:
        values = column[order]
        splits = flag_run_starts(values) & ~is_group_start
        if not splits.any():
            continue
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(group_ids[-1] + 1, bool)
        is_split[group_ids[splits]] = True
        indices = np.flatnonzero(is_split[group_ids])
        by_value = indices[np.argsort(values[indices])]
        by_group = by_value[
            np.sort(group_ids[by_value] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
        ]
        order[indices], values[indices] = order[by_group], values[by_group]
        is_group_start |= flag_run_starts(values)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_group_start) - 1
    return ranks
