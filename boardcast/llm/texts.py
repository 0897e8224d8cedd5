"""Vectorized tokenization and hashing of text batches stored as one UTF-8 byte array.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. A null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from boardcast.llm.arrays import (
    GOLDEN_RATIO_64,
    flag_run_starts,
    combine_hashes,
    mix_hash,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target chunk size. Kernels need dozens of bytes of memory per input byte, so chunks stay small.
CHUNK_BYTES = 2**19


class Texts(NamedTuple):
    """A batch of texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes at each position as a uint64, zero-padded past the last text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span. Spans must be non-empty."""
        chunk_counts = (ends - starts + 7) >> 3
        positions = concat_ranges(starts, chunk_counts, step=8)
        remaining = (np.repeat(ends, chunk_counts) - positions).astype(np.uint64)
        chunks = self.eight_bytes()[positions] << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.cumsum(
            mix_hash(mix_hash(chunks) + remaining * GOLDEN_RATIO_64)
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


class Words(NamedTuple):
    """Byte spans of words. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        """Tokenize an Arrow text column on whitespace."""
        texts = Texts.of(column)
        is_word_byte = np.pad(
            (texts.data != 0x20) & (texts.data - 0x09 > 0x0D - 0x09), 1
        )
        is_boundary = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.span_hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return counts_to_group_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = np.full(num_ngrams, size, np.uint64)
    for shift in range(size):
        ngrams = combine_hashes(ngrams, hashes[shift : shift + num_ngrams])
    return ngrams


def build_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list column from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_chunk_slices(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into row slices, each holding at most ``size`` bytes plus one text."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        flag_run_starts(counts_to_offsets(lengths)[:-1] // size)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(column)])


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, using :func:`iter_chunk_slices`."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column], size):
            yield batch[row_slice]


def make_text_udf(
    kernel_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    size: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes a text column, and any further columns, in chunks.

    Each task calls ``kernel_factory`` once to get the function that maps Arrow columns to results.
    """

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_chunk_slices(columns[0], size):
                yield kernel(*(column[row_slice] for column in columns))

    return F.arrow_udf(evaluate, result_type)


def bind_group_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind a function's leading arguments for ``applyInArrow``, which cannot inspect a partial."""
    return lambda group: func(*args, group)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, evaluated in the JVM."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
