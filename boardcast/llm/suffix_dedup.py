"""Byte-level substring deduplication using a distributed suffix array.

Sorting suffixes is far more expensive than scanning them, and most text is unique, so a prefilter
excludes suffixes that cannot have a duplicate. It selects *anchors*, short content-defined
substrings; any string that contains a unique anchor must itself be unique. The prefilter only
narrows the search: a suffix array over the remaining text determines the exact byte matches. Only
one representative of each group of identical texts is added to the suffix array.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    span_coverage_mask,
    group_sums,
    counts_to_offsets,
    counts_to_group_ids,
)
from boardcast.llm.blocks import (
    Arrays,
    SortSpec,
    iter_blocks,
    make_blocks,
    rank_keys_globally,
    select_arrays,
)
from boardcast.llm.documents import DOC_KEY, select_keyed_texts
from boardcast.llm.spans import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    remove_spans,
    find_flagged_runs,
    encode_doc_keys,
    merge_document_spans,
    to_absolute_spans,
    build_span_batch,
)
from boardcast.llm.suffix_array import count_suffixes, sort_suffixes
from boardcast.llm.texts import Texts, rechunk_batches, make_text_udf
from boardcast.operators.joins import salted_join
from boardcast.sources.steps import MaterializedStep

# Anchors are sparse, so an anchor block covers this many times as much text as a byte block.
ANCHOR_BLOCK_FACTOR = 16


@dataclass(frozen=True)
class SuffixSettings:
    """``min_bytes`` (at least 8) is the minimum match length. Other settings only size tasks."""

    min_bytes: int = 400
    block_bytes: int = 2**19
    keys_per_task: int = 2**19

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: about a third of ``min_bytes``, so every match contains a full anchor."""
        return max(self.min_bytes // 24, 1) * 8


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _select_anchors(batch: pa.RecordBatch, size: int) -> Arrays:
    """Return document keys, lengths and anchor counts, followed by anchor starts and hashes.

    A substring is an anchor if its first or last 8-byte n-gram has the minimum hash within it.
    """
    texts = Texts.of(batch["text"])
    ngrams = texts.eight_bytes()
    ngram_hashes = ((ngrams * GOLDEN_RATIO_64) >> 32).astype(np.uint32)
    min_hashes = _sliding_minimum(ngram_hashes, size - 7)
    starts = np.flatnonzero(
        (min_hashes == ngram_hashes[: len(min_hashes)])
        | (min_hashes == ngram_hashes[size - 8 :])
    )
    rows = texts.holding(starts)
    in_bounds = starts + size <= texts.offsets[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchor_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        anchor_hashes = combine_hashes(anchor_hashes, ngrams[starts + offset])
    counts = np.bincount(rows, minlength=len(batch))
    return (
        *encode_doc_keys(batch),
        texts.lengths,
        counts,
        starts - texts.offsets[rows],
        anchor_hashes,
    )


def _build_anchor_blocks(settings: SuffixSettings, batches) -> Iterator[Arrays]:
    for batch in rechunk_batches(
        batches, size=ANCHOR_BLOCK_FACTOR * settings.block_bytes
    ):
        chunk_anchors = [
            _select_anchors(chunk, settings.anchor_bytes)
            for chunk in rechunk_batches([batch])
        ]
        yield [np.concatenate(arrays) for arrays in zip(*chunk_anchors)]


def _find_candidate_regions(
    settings: SuffixSettings,
    names,
    repeated,
    docs,
    variants,
    lengths,
    counts,
    starts,
    _,
) -> Arrays:
    """Return maximal regions with no complete unique anchor, each with its minimum anchor rank."""
    offsets = counts_to_offsets(lengths)
    rows = counts_to_group_ids(counts)
    positions = starts + offsets[rows]
    unique_indices = np.flatnonzero(~repeated)
    unique_offsets = np.searchsorted(rows[unique_indices], np.arange(len(offsets)))
    anchor_offsets = counts_to_offsets(counts)
    region_starts = np.insert(
        positions[unique_indices] + 1, unique_offsets[:-1], offsets[:-1]
    )
    region_ends = np.insert(
        positions[unique_indices] + settings.anchor_bytes - 1,
        unique_offsets[1:],
        offsets[1:],
    )
    is_long_enough = region_ends - region_starts >= settings.min_bytes
    anchor_ranges = [
        np.insert(unique_indices + 1, unique_offsets[:-1], anchor_offsets[:-1]),
        np.insert(unique_indices, unique_offsets[1:], anchor_offsets[1:]),
    ]
    min_anchors = np.minimum.reduceat(
        np.append(names, 0), np.stack(anchor_ranges, axis=1)[is_long_enough].ravel()
    )[::2]
    rows = counts_to_group_ids(np.diff(unique_offsets) + 1)[is_long_enough]
    region_starts = region_starts[is_long_enough] - offsets[rows]
    region_ends = region_ends[is_long_enough] - offsets[rows]
    return docs[rows], variants[rows], region_starts, region_ends, min_anchors


def _regions_to_batches(batches) -> Iterator[pa.RecordBatch]:
    for _, (*region, min_anchors) in iter_blocks(batches):
        yield build_span_batch(*region).append_column(
            "anchor", pa.array(min_anchors.astype(np.int64))
        )


def _find_exact_duplicates(texts: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Return each duplicated text's full span, flagging all but one document as ``spare``."""
    num_bytes = F.octet_length("text").cast("long")
    content_hash = F.sha2("text", 256).alias("content")
    digests = MaterializedStep(
        texts.filter(num_bytes >= settings.min_bytes).select(
            *DOC_KEY, num_bytes.alias("end"), content_hash
        )
    )
    groups = digests.rows.groupBy("content").agg(
        F.min("doc").alias("first"), F.count("*").alias("rows")
    )
    duplicates = salted_join(
        digests.rows, groups.filter(F.col("rows") > 1), "content", "inner"
    )
    start = F.lit(0).cast("long").alias("start")
    is_redundant = F.col("doc") != F.col("first")
    return MaterializedStep(
        duplicates.select(
            *DOC_KEY, start, "end", is_redundant.alias("spare")
        ).distinct()
    ).rows


def _extract_candidate_strings(
    texts: DataFrame, settings: SuffixSettings
) -> MaterializedStep:
    """Extract the candidate regions' bytes, splitting long ones into chunks sharing no suffix."""
    anchors = make_blocks(texts, partial(_build_anchor_blocks, settings))
    regions = rank_keys_globally(
        anchors.rows,
        SortSpec(lambda *arrays: arrays[-1:]),
        anchors.rows,
        partial(_find_candidate_regions, settings),
        settings.keys_per_task,
    )
    anchors.drop()
    stride = max(settings.block_bytes // 8, 1)
    chunk_starts = F.sequence("start", F.col("end") - settings.min_bytes, F.lit(stride))
    chunk_size = F.least(
        F.col("end") - F.col("start"), F.lit(stride + settings.min_bytes - 1)
    )
    chunks = (
        regions.rows.mapInArrow(_regions_to_batches, f"{SPAN_SCHEMA}, anchor long")
        .withColumn("start", F.explode(chunk_starts))
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_set(F.struct("anchor", "start", chunk_size.alias("size"))).alias(
                "pieces"
            )
        )
    )
    strings = MaterializedStep(
        texts.join(chunks.hint("shuffle_hash"), list(DOC_KEY))
        .select(*DOC_KEY, F.col("text").cast("binary"), "pieces")
        .select(*DOC_KEY, "text", F.inline("pieces"))
        .withColumn("text", F.substring("text", F.col("start") + 1, "size"))
    )
    regions.drop()
    return strings


def _build_string_blocks(settings: SuffixSettings, batches) -> Iterator[Arrays]:
    for batch in rechunk_batches(batches, size=settings.block_bytes):
        texts = Texts.of(batch["text"])
        yield texts.lengths, *encode_doc_keys(batch), batch[
            "start"
        ].to_numpy(), texts.data


def _find_repeated_spans(size: int, _, ties, lengths, docs, variants, starts) -> Arrays:
    rows, run_starts, run_lengths = find_flagged_runs(
        ties, count_suffixes(lengths, size)
    )
    run_starts = run_starts + starts[rows]
    return docs[rows], variants[rows], run_starts, run_starts + run_lengths + size - 1


def _remove_byte_spans(column: pa.Array, found: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    removed_spans = merge_document_spans(found, texts.lengths)
    keep_mask = ~span_coverage_mask(
        *to_absolute_spans(removed_spans, texts.offsets), len(texts.data)
    )
    kept_texts = Texts(
        texts.data[keep_mask], counts_to_offsets(group_sums(keep_mask, texts.offsets))
    )
    return pa.StructArray.from_arrays(
        [removed_spans, kept_texts.to_arrow()], ["removed", "kept"]
    )


def remove_repeated_bytes(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Adds ``removed`` (the maximal spans of removed UTF-8 bytes) and ``kept`` (the remaining bytes).
    ``kept`` is binary because a span may end inside a character. All occurrences are removed,
    including overlapping ones within a document. Matches never cross document boundaries.

    A null text is treated as empty. Duplicate rows match each other, ids may be null or non-unique,
    and empty input returns no rows. Other columns are preserved unless their names collide with an
    output column.
    """
    if settings.min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    exact_duplicates = _find_exact_duplicates(select_keyed_texts(docs), settings)
    redundant_docs = exact_duplicates.filter("spare").hint("shuffle_hash")
    candidates = _extract_candidate_strings(
        select_keyed_texts(docs).join(redundant_docs, list(DOC_KEY), "left_anti"),
        settings,
    )
    # Co-locate regions that share an anchor so that most equal keys land in the same block.
    sort_cols = ["anchor", *DOC_KEY, "start"]
    blocks = make_blocks(
        candidates.rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        partial(_build_string_blocks, settings),
    )
    candidates.drop()
    layout = select_arrays(blocks.rows, 0, 1, 2, 3)
    strings = select_arrays(blocks.rows, 0, 4)
    blocks.drop()
    repeated_spans = sort_suffixes(
        strings.rows,
        layout.rows,
        settings.min_bytes,
        partial(_find_repeated_spans, settings.min_bytes),
        settings.keys_per_task,
    )
    strings.drop()
    layout.drop()
    remove_spans_udf = make_text_udf(
        lambda: _remove_byte_spans, f"removed {SPAN_ARRAY_TYPE}, kept binary"
    )
    return remove_spans(
        docs, repeated_spans, remove_spans_udf, exact_duplicates.drop("spare")
    )
