"""SentencePiece normalisation that tracks the source offset of every output byte.

A model's rules are compiled into a double-array trie that maps source strings to replacements. The
longest rule matching at a character is applied, and all its output bytes align to that character.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from boardcast.llm.arrays import span_coverage_mask, counts_to_offsets, concat_ranges
from boardcast.llm.texts import Texts

SPACE = 0x20
SPACE_MARK = "▁".encode()


class Aligned(NamedTuple):
    """Normalised texts with the source offset of each byte and the bounds of each source text."""

    texts: Texts
    origins: np.ndarray
    source_starts: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return the alignment with the bytes at ``positions`` (sorted ascending) removed."""
        if not len(positions):
            return self
        data, offsets = self.texts
        texts = Texts(
            np.delete(data, positions), offsets - np.searchsorted(positions, offsets)
        )
        return self._replace(texts=texts, origins=np.delete(self.origins, positions))


class CharacterMap:
    """A precompiled character map: trie size, 32-bit trie units, then NUL-terminated replacements."""

    def __init__(self, compiled_map: bytes):
        trie_end = 4 + int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4:trie_end], "<u4").astype(np.int64)
        self.replacements = np.frombuffer(compiled_map[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = (units & 0x100) != 0
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)

    def longest_matches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and its replacement offset at each position.

        The trie traversal is vectorised: all positions advance one byte per iteration until none
        can continue.
        """
        lengths, values = np.zeros((2, len(texts.data)), np.int32)
        if not len(self._jumps):
            return lengths, values
        starts = np.arange(len(texts.data))
        text_ends = np.repeat(texts.offsets[1:], texts.lengths)
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(starts):
            labels = texts.data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self._labels[nodes] == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_rule[nodes]
            nodes ^= self._jumps[nodes]
            lengths[starts[is_match]], values[starts[is_match]] = (
                depth,
                self._values[nodes[is_match]],
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return lengths, values

    def replacement_lengths(self, offsets: np.ndarray) -> np.ndarray:
        """Return the byte length of the replacement at each offset."""
        return self._terminators[np.searchsorted(self._terminators, offsets)] - offsets


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a greedy left-to-right scan."""
    selected = np.ones(len(starts), bool)
    for i in np.flatnonzero(ends[:-1] > starts[1:]):
        if selected[i]:
            selected[i + 1 : np.searchsorted(starts, ends[i])] = False
    return selected


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Map each byte to the position of the first byte of its UTF-8 character."""
    positions = np.arange(len(data), dtype=np.int32)
    positions[data & 0xC0 == 0x80] = 0
    return np.maximum.accumulate(positions)


class Normalizer:
    """Applies a model's character map and whitespace rules.

    The output uses a plain space in place of the model's space marker. ``reserved`` strings (the
    model's user-defined pieces) pass through unchanged.
    """

    def __init__(
        self,
        compiled_map: bytes,
        add_prefix: bool,
        squeeze_spaces: bool,
        reserved: Sequence[bytes],
    ):
        self.add_prefix = add_prefix
        self.squeeze_spaces = squeeze_spaces
        self._map = CharacterMap(compiled_map)
        reserved_pattern = b"|".join(
            map(re.escape, sorted(reserved, key=len, reverse=True))
        )
        self._reserved = (
            re.compile(b"(?=(%s))" % reserved_pattern) if reserved else None
        )

    def normalize(self, texts: Texts) -> Aligned:
        """Normalise texts into the form the model's segmenter expects."""
        aligned = self._rewritten(texts)
        if self.squeeze_spaces:
            aligned = _collapse_spaces(aligned)
        aligned = _replace_space_marks(aligned)
        if self.squeeze_spaces:
            aligned = _strip_trailing_spaces(aligned)
        non_empty = (aligned.texts if self.squeeze_spaces else texts).lengths > 0
        return _add_dummy_prefix(aligned, non_empty) if self.add_prefix else aligned

    def _rewritten(self, texts: Texts) -> Aligned:
        lengths, values = self._map.longest_matches(texts)
        if self._reserved:
            data = texts.data.tobytes()
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                for match in self._reserved.finditer(data, start, end):
                    lengths[match.start()], values[match.start()] = len(match[1]), -1
        origins = _character_starts(texts.data)
        starts = np.flatnonzero(lengths)
        if not len(starts) and not self.squeeze_spaces:
            return Aligned(texts, origins, texts.offsets[:-1], texts.offsets[1:])
        starts = starts[
            _select_leftmost_matches(starts, starts + lengths[starts])
            & (values[starts] >= 0)
        ]
        lengths, values = lengths[starts], values[starts]
        sizes = self._map.replacement_lengths(values)
        replacements = self._map.replacements
        output_counts = (
            ~span_coverage_mask(starts, starts + lengths, len(texts.data))
        ).astype(np.int64)
        output_counts[starts] = sizes
        output_offsets = counts_to_offsets(output_counts)
        data = np.repeat(texts.data, output_counts)
        data[concat_ranges(output_offsets[starts], sizes)] = replacements[
            concat_ranges(values, sizes)
        ]

        source_starts = texts.offsets[:-1]
        if self.squeeze_spaces:
            is_blank = np.append(texts.data == SPACE, False)
            maps_to_space = (sizes == 1) & (replacements[values] == SPACE)
            is_blank[concat_ranges(starts, lengths)] = np.repeat(maps_to_space, lengths)
            non_blank = np.flatnonzero(~is_blank)
            source_starts = non_blank[np.searchsorted(non_blank, source_starts)]
        rewritten = Texts(data, output_offsets[texts.offsets])
        return Aligned(
            rewritten,
            np.repeat(origins, output_counts),
            source_starts,
            texts.offsets[1:],
        )


def _collapse_spaces(aligned: Aligned) -> Aligned:
    is_space = aligned.texts.data == SPACE
    follows_space = np.insert(is_space, 0, True)
    follows_space[aligned.texts.offsets] = True
    return aligned.without(np.flatnonzero(is_space & follows_space[:-1]))


def _replace_space_marks(aligned: Aligned) -> Aligned:
    data, offsets = aligned.texts
    marks = np.flatnonzero(data[:-2] == SPACE_MARK[0])
    marks = marks[
        (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
    ]
    data = data.copy()
    data[marks] = SPACE
    return aligned._replace(texts=Texts(data, offsets)).without(
        (marks[:, None] + [1, 2]).ravel()
    )


def _strip_trailing_spaces(aligned: Aligned) -> Aligned:
    data, offsets = aligned.texts
    non_space_ends = np.insert(np.flatnonzero(data != SPACE) + 1, 0, 0)
    new_ends = non_space_ends[
        np.searchsorted(non_space_ends, offsets[1:], side="right") - 1
    ]
    new_ends = np.maximum(new_ends, offsets[:-1])
    source_ends = aligned.source_ends.copy()
    is_trimmed = new_ends < offsets[1:]
    source_ends[is_trimmed] = aligned.origins[new_ends[is_trimmed]]
    return aligned._replace(source_ends=source_ends).without(
        concat_ranges(new_ends, offsets[1:] - new_ends)
    )


def _add_dummy_prefix(aligned: Aligned, needs_prefix: np.ndarray) -> Aligned:
    data, offsets = aligned.texts
    positions = offsets[:-1][needs_prefix]
    return aligned._replace(
        texts=Texts(
            np.insert(data, positions, SPACE), offsets + counts_to_offsets(needs_prefix)
        ),
        origins=np.insert(
            aligned.origins, positions, aligned.source_starts[needs_prefix]
        ),
    )
