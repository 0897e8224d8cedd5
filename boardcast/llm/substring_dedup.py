"""Word-level substring deduplication using recompression.

Each round is a Spark job that assigns new symbols to the runs and pairs in all documents, finds
which of those symbols occur more than once, and keeps only the segments whose windows consist of
such shared symbols. This reduces the corpus to little more than its actual duplicates, which are
then distinguished by their symbols.

Words are identified by a 64-bit hash and a window's symbols by a 128-bit digest. All intermediate
symbol assignment is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boardcast.llm.arrays import (
    span_coverage_mask,
    dense_ranks,
    group_sums,
    counts_to_offsets,
)
from boardcast.llm.blocks import Arrays, SortSpec, make_blocks, rank_keys_globally
from boardcast.llm.documents import select_keyed_texts
from boardcast.llm.recompression import (
    PLAIN_WORD,
    RecompressionRound,
    Stretches,
    compute_window_signatures,
)
from boardcast.llm.spans import (
    SPAN_ARRAY_TYPE,
    remove_spans,
    encode_doc_keys,
    merge_document_spans,
    to_absolute_spans,
)
from boardcast.llm.texts import Texts, Words, rechunk_batches, make_text_udf


@dataclass(frozen=True)
class SubstringSettings:
    """``window_words`` sets the window size. The other settings only affect performance."""

    window_words: int = 20
    rounds: int = 3
    block_bytes: int = 2**21
    keys_per_task: int = 2**19


def _build_word_blocks(settings: SubstringSettings, batches) -> Iterator[Stretches]:
    """Yield blocks with every window marked as a candidate. Very long texts span several blocks."""
    window_size = settings.window_words
    max_windows = settings.block_bytes // 2
    for batch in rechunk_batches(batches, size=settings.block_bytes):
        words = Words.of(batch["text"])
        num_words, (_, window_starts) = len(words.starts), words.windows(window_size)
        segments = Stretches(
            *encode_doc_keys(batch),
            firsts=np.zeros(len(batch), np.int64),
            lengths=words.counts,
            words=words.hashes(),
            names=np.full(num_words, PLAIN_WORD, np.uint8),
            suspect=np.zeros(num_words, bool),
            lows=np.zeros(num_words, np.uint8),
            highs=np.full(num_words, window_size, np.int32),
        )
        for offset in range(0, len(window_starts), max_windows):
            segments.suspect[:] = False
            segments.suspect[window_starts[offset : offset + max_windows]] = True
            yield segments.trimmed(window_size)


def _extract_round_rules(number: int, *state) -> Arrays:
    return RecompressionRound(Stretches(*state), number).rules()


def _apply_round(
    number: int, settings: SubstringSettings, ranks, shared, *state
) -> Stretches:
    compressed = RecompressionRound(Stretches(*state), number).applied(
        ranks, shared, settings.rounds
    )
    return compressed.trimmed(settings.window_words)


def _build_occurrence_keys(size: int, *arrays) -> Arrays:
    segments = Stretches(*arrays)
    docs, _, starts = segments.locate(np.flatnonzero(segments.suspect))
    return *compute_window_signatures(segments, size), docs, starts


def _flag_later_occurrences(keys: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Rank occurrences by signature and flag all but the earliest for each signature."""
    signature_ranks = dense_ranks(keys[:2])
    position_ranks = dense_ranks(keys[2:])
    earliest = np.full(len(signature_ranks), len(signature_ranks))
    np.minimum.at(earliest, signature_ranks, position_ranks)
    return signature_ranks, position_ranks > earliest[signature_ranks]


def _find_duplicate_spans(size: int, _, is_later, *arrays) -> Arrays:
    segments = Stretches(*arrays)
    block_starts, lengths = segments.cover(
        np.flatnonzero(segments.suspect)[is_later], size
    )
    docs, variants, span_starts = segments.locate(block_starts)
    return docs, variants, span_starts, span_starts + lengths


def _remove_word_spans(column: pa.Array, found: pa.Array) -> pa.Array:
    words = Words.of(column)
    removed_spans = merge_document_spans(found, words.counts)
    keep_mask = ~span_coverage_mask(
        *to_absolute_spans(removed_spans, words.offsets), len(words.starts)
    )
    word_offsets = counts_to_offsets(group_sums(keep_mask, words.offsets))
    starts = words.starts[keep_mask]
    lengths = (words.ends - words.starts)[keep_mask]
    # Copy one extra byte after each word except a text's last, then overwrite it with a space.
    needs_space = np.ones(len(starts) + 1, bool)
    needs_space[word_offsets] = False
    needs_space = needs_space[1:]
    data = words.texts.data[
        span_coverage_mask(
            starts, starts + lengths + needs_space, len(words.texts.data)
        )
    ]
    byte_offsets = counts_to_offsets(lengths + needs_space)
    data[byte_offsets[1:][needs_space] - 1] = ord(" ")
    kept_texts = Texts(data, byte_offsets[word_offsets]).to_arrow().view(pa.string())
    return pa.StructArray.from_arrays(
        [words.counts, removed_spans, kept_texts], ["n_words", "removed", "kept"]
    )


def remove_repeated_words(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    A window is earlier if it has a smaller ``doc_id``, or the same id and a smaller word offset.
    Adds ``n_words``, ``removed`` (the maximal spans of removed words) and ``kept`` (the remaining
    words, joined by single spaces).

    A null text has no words, and null ids sort last. Duplicate rows do not precede each other, so
    they get the same result. Empty input returns no rows. Other columns are preserved unless their
    names collide with an output column.
    """
    window_size = settings.window_words
    passes = [
        (
            SortSpec(partial(_extract_round_rules, round_index)),
            partial(_apply_round, round_index, settings),
        )
        for round_index in range(settings.rounds)
    ]
    passes.append(
        (
            SortSpec(
                partial(_build_occurrence_keys, window_size), _flag_later_occurrences
            ),
            partial(_find_duplicate_spans, window_size),
        )
    )
    state = make_blocks(select_keyed_texts(docs), partial(_build_word_blocks, settings))
    for sort_spec, finalize in passes:
        previous_state = state
        state = rank_keys_globally(
            previous_state.rows,
            sort_spec,
            previous_state.rows,
            finalize,
            settings.keys_per_task,
        )
        previous_state.drop()
    result_schema = f"n_words long, removed {SPAN_ARRAY_TYPE}, kept string"
    return remove_spans(
        docs, state, make_text_udf(lambda: _remove_word_spans, result_schema)
    )
