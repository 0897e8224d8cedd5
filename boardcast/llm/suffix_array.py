"""Distributed suffix sorting with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003).

1. Sort the symbol triples at the *sampled* positions (those not divisible by 3) and use each
   triple's rank as its lexicographic name.
2. Encode each string with these names, once from position 1 and once from position 2, and
   recursively sort the suffixes of the reduced strings. This ranks all sampled suffixes.
3. Merge in the remaining suffixes. Any two positions are both sampled after a common shift of at
   most 2, so comparing two suffixes takes up to two symbols and one rank.

Suffixes are ordered by their first ``depth`` symbols only, and shorter suffixes are excluded. Each
level divides the depth by three, so the number of levels does not grow with the corpus. The
trailing symbols of a prefix that its sample rank does not cover (at most four) are compared last.
Adjacent suffixes in the merged order therefore tie if and only if their prefixes are equal.

A block stores whole strings in the arrays ``lengths`` and ``symbols``. Each sort spans all blocks.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from boardcast.llm.arrays import dense_ranks, counts_to_offsets, concat_ranges
from boardcast.llm.blocks import (
    Arrays,
    SortSpec,
    flag_duplicates,
    rank_keys_globally,
    zip_blocks,
)
from boardcast.sources.steps import MaterializedStep

# For each shift, the two residues modulo 3 that it maps to sampled positions.
RESIDUES_BY_SHIFT = ((1, 2), (0, 1), (0, 2))
# For each residue, the two shifts that map it to a sampled position.
SHIFTS_BY_RESIDUE = np.array([(1, 2), (0, 1), (0, 2)])
# Base case: prefixes up to this length are sorted directly by their symbols.
MIN_RECURSION_DEPTH = 4


def count_suffixes(lengths: np.ndarray, depth: int) -> np.ndarray:
    """Count the suffixes of each string that have at least ``depth`` symbols."""
    return np.maximum(lengths.astype(np.int64) - depth + 1, 0)


def _sample_depth(depth: int) -> int:
    """Return the number of complete triples that fit in a prefix after any shift."""
    return (depth - 2) // 3


def _reduced_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the triple counts of all strings from position 1, then from position 2."""
    return np.concatenate([count_suffixes(lengths, 1 + start) // 3 for start in (1, 2)])


def _prefix_sort_keys(depth: int, lengths: np.ndarray, symbols: np.ndarray) -> Arrays:
    positions = concat_ranges(
        counts_to_offsets(lengths)[:-1], count_suffixes(lengths, depth)
    )
    return [symbols[offset:][positions] for offset in range(depth)]


def _sampled_triples(lengths: np.ndarray, symbols: np.ndarray) -> Arrays:
    starts = counts_to_offsets(lengths)[:-1]
    positions = concat_ranges(
        np.concatenate([starts + 1, starts + 2]), _reduced_lengths(lengths), step=3
    )
    return [symbols[offset:][positions] for offset in range(3)]


def _build_merge_keys(depth: int, lengths, symbols, _, sample_ranks) -> Arrays:
    """Build each suffix's key: residue, two leading symbols, two sample ranks, trailing symbols."""
    starts = counts_to_offsets(lengths)[:-1]
    counts = count_suffixes(lengths, depth)
    sample_counts = count_suffixes(_reduced_lengths(lengths), _sample_depth(depth))
    rank_by_position = np.zeros(len(symbols), sample_ranks.dtype)
    rank_by_position[
        concat_ranges(np.concatenate([starts + 1, starts + 2]), sample_counts, step=3)
    ] = sample_ranks
    positions = concat_ranges(starts, counts)
    residues = (concat_ranges(0, counts) % 3).astype(np.uint8)
    return [
        residues,
        *(symbols[offset:][positions] for offset in range(2)),
        *(
            rank_by_position[positions + shifts[residues]]
            for shifts in SHIFTS_BY_RESIDUE.T
        ),
        *(
            symbols[offset:][positions]
            for offset in range(3 * _sample_depth(depth), depth)
        ),
    ]


def merge_suffixes(keys: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return dense ranks and tie flags for the suffixes with the given merge keys.

    Each pair of residue classes is merged using its common shift. A suffix's sorted position is
    the number of smaller suffixes in its two merges, minus those in its own residue class, which
    would otherwise be counted twice.
    """
    residues = keys[0]
    heads = keys[1:3]
    sample_ranks = keys[3:5]
    tails = keys[5:]
    rows_by_residue = [np.flatnonzero(residues == residue) for residue in range(3)]
    positions = np.zeros(len(residues), np.int64)
    for shift, pair in enumerate(RESIDUES_BY_SHIFT):
        shift_indices = [
            int(SHIFTS_BY_RESIDUE[residue, 1] == shift) for residue in pair
        ]
        rows = np.concatenate([rows_by_residue[residue] for residue in pair])
        sample_key = np.concatenate(
            [
                sample_ranks[shift_index][rows_by_residue[residue]]
                for shift_index, residue in zip(shift_indices, pair)
            ]
        )
        ranks = dense_ranks(
            [
                *(head[rows] for head in heads[:shift]),
                sample_key,
                *(tail[rows] for tail in tails[shift:]),
            ]
        )
        counts = np.bincount(ranks)
        for shift_index, residue, residue_ranks in zip(
            shift_indices, pair, np.split(ranks, [len(rows_by_residue[pair[0]])])
        ):
            adjusted_counts = (
                counts - np.bincount(residue_ranks, minlength=len(counts))
                if shift_index
                else counts
            )
            positions[rows_by_residue[residue]] += counts_to_offsets(adjusted_counts)[
                residue_ranks
            ]
    is_occupied = np.zeros(len(positions), bool)
    is_occupied[positions] = True
    return flag_duplicates(counts_to_offsets(is_occupied)[positions])


def _to_reduced_strings(levels: int, names, _, lengths, *__) -> Arrays:
    for _level in range(levels):
        lengths = _reduced_lengths(lengths)
    return lengths, names


def sort_suffixes(
    strings: DataFrame,
    layout: DataFrame,
    depth: int,
    finalize,
    keys_per_task: int,
    level: int = 0,
) -> MaterializedStep:
    """Sort the suffixes of all strings and materialize ``finalize(ranks, ties, *layout arrays)``.

    ``ranks`` and ``ties`` have one entry, in text order, for each suffix in a block with at least
    ``depth`` symbols: the dense rank of its prefix, and whether another suffix shares that prefix.
    ``layout`` has the same blocks as the top-level strings; its first array is their ``lengths``.
    """
    if depth <= MIN_RECURSION_DEPTH:
        prefix_spec = SortSpec(partial(_prefix_sort_keys, depth))
        return rank_keys_globally(strings, prefix_spec, layout, finalize, keys_per_task)
    reduce_strings = partial(_to_reduced_strings, level + 1)
    reduced = rank_keys_globally(
        strings, SortSpec(_sampled_triples), layout, reduce_strings, keys_per_task
    )
    sample_ranks = sort_suffixes(
        reduced.rows,
        layout,
        _sample_depth(depth),
        reduce_strings,
        keys_per_task,
        level + 1,
    )
    reduced.drop()
    merge_spec = SortSpec(partial(_build_merge_keys, depth), merge_suffixes)
    merged = rank_keys_globally(
        zip_blocks(strings, sample_ranks.rows),
        merge_spec,
        layout,
        finalize,
        keys_per_task,
    )
    sample_ranks.drop()
    return merged
