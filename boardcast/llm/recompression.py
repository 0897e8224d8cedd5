"""Recompression (Jeż, 2016) of a block's words, used to detect duplicate word windows.

Each round first replaces every run of one symbol with a new symbol. It then classifies each symbol
as *left* or *right* by hash, and replaces every adjacent left-right pair with a new symbol. Symbol
ids are assigned across the whole corpus, so identical runs and pairs get the same id in every
block.

How the symbols at a window's boundaries are replaced depends on the surrounding text. The remaining
symbols form its *interior*, which is the same for every occurrence of the window. A window whose
interior contains a unique symbol is therefore unique, and two windows are equal if and only if
their interiors and the words around those interiors are equal.
"""

from typing import NamedTuple

import numpy as np

from boardcast.llm.arrays import (
    flag_run_starts,
    combine_hashes,
    merge_spans,
    mix_hash,
    counts_to_offsets,
    concat_ranges,
)
from boardcast.llm.blocks import Arrays

# Sentinel values in ``names``. Any other value is the id of a new symbol starting at that word.
ABSORBED, PLAIN_WORD = 0, 1


class Stretches(NamedTuple):
    """Concatenated document segments that may contain duplicate windows.

    The first four arrays have one value per segment, the rest one per word. ``suspect`` flags
    whether the window starting at a word is still a duplicate candidate. ``lows`` and ``highs`` are
    the start and end offsets of that window's interior, relative to the word.
    """

    docs: np.ndarray
    variants: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    names: np.ndarray
    suspect: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the symbol starting at each word, or ``ABSORBED`` if none starts there."""
        return np.where(self.names == PLAIN_WORD, self.words, self.names).astype(
            np.uint64
        )

    def locate(self, positions: np.ndarray) -> Arrays:
        """Map word positions in the block to document keys and word offsets in those documents."""
        offsets = counts_to_offsets(self.lengths)
        segment_ids = np.searchsorted(offsets, positions, side="right") - 1
        return (
            self.docs[segment_ids],
            self.variants[segment_ids],
            positions - offsets[segment_ids] + self.firsts[segment_ids],
        )

    def cover(
        self, windows: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge windows into maximal spans within each segment and return starts and lengths."""
        offsets = counts_to_offsets(self.lengths)
        shifted_starts = windows + np.searchsorted(offsets, windows, side="right") - 1
        starts, ends = merge_spans(shifted_starts, shifted_starts + window_size)
        segment_ids = (
            np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1
        )
        return starts - segment_ids, ends - starts

    def trimmed(self, window_size: int) -> "Stretches":
        """Keep only the words in candidate windows. Interiors do not depend on dropped words."""
        starts, lengths = self.cover(np.flatnonzero(self.suspect), window_size)
        positions = concat_ranges(starts, lengths)
        return Stretches(
            *self.locate(starts), lengths, *(array[positions] for array in self[4:])
        )


class RecompressionRound:
    """One round's symbol replacements for a block, and the resulting window interiors."""

    def __init__(self, state: Stretches, round_index: int):
        self.state, self.number = state, round_index
        starts = np.flatnonzero(state.names)
        symbols = state.symbols()[starts]
        run_starts = np.flatnonzero(flag_run_starts(symbols))
        self.symbols = symbols[run_starts]
        self.repeats = np.diff(run_starts, append=len(symbols))
        self.bounds = np.append(starts[run_starts], len(state.names))
        is_right = (
            combine_hashes(combine_hashes(self.symbols, self.repeats), round_index)
            >> 63
            == 1
        )
        self.pairs_up = np.zeros(len(run_starts), bool)
        self.pairs_up[:-1] = ~is_right[:-1] & is_right[1:]

        # Shrink each interior: its boundary runs may extend beyond it, and the adjacent runs may
        # pair with those boundary runs.
        self.windows = np.flatnonzero(state.suspect)
        lows, highs = (
            self.windows + offsets[self.windows]
            for offsets in (state.lows, state.highs)
        )
        run_ids = np.repeat(np.arange(len(run_starts)), np.diff(self.bounds))
        run_ids = np.pad(run_ids, (self.bounds[0], 1))
        first_run, end_run = run_ids[lows] + 1, run_ids[np.maximum(highs - 1, lows)]
        is_right = np.pad(is_right, (0, 2))
        first_run, end_run = (
            first_run + is_right[first_run],
            end_run - ~is_right[end_run - 1],
        )
        self.first, self.end = (
            np.where(first_run < end_run, bound, 0) for bound in (first_run, end_run)
        )

        is_absorbed = np.roll(self.pairs_up, 1)
        self.made = np.flatnonzero(self.pairs_up | (self.repeats > 1) & ~is_absorbed)

    def rules(self) -> Arrays:
        """Return each new symbol's production rule: a run and an optional second run."""
        is_paired = self.pairs_up[self.made]
        return [
            self.symbols[self.made],
            self.repeats[self.made],
            self.symbols[self.made + is_paired] * is_paired,
            self.repeats[self.made + is_paired] * is_paired,
        ]

    def applied(
        self, ranks: np.ndarray, is_repeated: np.ndarray, num_rounds: int
    ) -> Stretches:
        """Return the block after this round, given each rule's rank and whether it is repeated."""
        symbol_ids = self.state.names.astype(np.int64)
        starts = self.bounds[self.made]
        ends = self.bounds[self.made + 1 + self.pairs_up[self.made]]
        symbol_ids[concat_ranges(starts, ends - starts)] = ABSORBED
        symbol_ids[starts] = PLAIN_WORD + 1 + ranks * num_rounds + self.number

        is_unique = np.zeros(len(self.symbols), bool)
        is_unique[self.made] = ~is_repeated
        unique_prefix_sums = counts_to_offsets(is_unique)
        keep_mask = unique_prefix_sums[self.end] == unique_prefix_sums[self.first]
        is_candidate, lows, highs = np.zeros((3, len(symbol_ids)), np.int32)
        is_candidate[self.windows[keep_mask]] = True
        keep_mask &= self.first < self.end
        windows = self.windows[keep_mask]
        lows[windows] = self.bounds[self.first[keep_mask]] - windows
        highs[windows] = self.bounds[self.end[keep_mask]] - windows
        return self.state._replace(
            names=symbol_ids, suspect=is_candidate, lows=lows, highs=highs
        )


def compute_window_signatures(state: Stretches, window_size: int) -> Arrays:
    """Compute two 64-bit hashes of each candidate window's interior symbols and boundary words."""
    windows = np.flatnonzero(state.suspect)
    symbols = state.symbols()
    lows = state.lows[windows]
    highs = state.highs[windows]
    hash1, hash2 = np.zeros((2, len(windows)), np.uint64)
    for offset in range(window_size):
        in_interior = (lows <= offset) & (offset < highs)
        values = np.where(
            in_interior, symbols[offset:][windows], state.words[offset:][windows]
        )
        hash1 = combine_hashes(hash1, values)
        hash2 = mix_hash(hash2 ^ values) + np.uint64(1)
    return hash1, hash2
