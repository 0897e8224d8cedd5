"""Utilities for mapping byte or word spans from blocks back to their source documents."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import merge_spans, counts_to_offsets
from boardcast.llm.blocks import iter_blocks
from boardcast.llm.documents import DOC_KEY, with_struct_fields, join_doc_results
from boardcast.sources.steps import MaterializedStep

SPAN_SCHEMA = "doc long, variant long, start long, end long"
SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def encode_doc_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Encode document keys as order-preserving unsigned integers that blocks can store."""
    return [
        batch[name].to_numpy().view(np.uint64) ^ np.uint64(2**63) for name in DOC_KEY
    ]


def build_span_batch(docs, variants, starts, ends) -> pa.RecordBatch:
    """Build a ``SPAN_SCHEMA`` batch from span bounds and keys from :func:`encode_doc_keys`."""
    keys = [
        (key.astype(np.uint64) ^ np.uint64(2**63)).view(np.int64)
        for key in (docs, variants)
    ]
    bounds = [bound.astype(np.int64) for bound in (starts, ends)]
    return pa.record_batch([*keys, *bounds], [*DOC_KEY, "start", "end"])


def find_flagged_runs(flags: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the group index, offset within the group and length of each run of set flags.

    ``counts`` gives the sizes of consecutive groups. Runs are split at group boundaries.
    """
    offsets = counts_to_offsets(counts)
    padded = np.pad(flags.astype(bool), 1)
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & padded[1:])
    ends = np.flatnonzero(is_boundary & padded[:-1])
    groups = np.searchsorted(offsets, starts, side="right") - 1
    return groups, starts - offsets[groups], ends - starts


def blocks_to_spans(blocks: DataFrame) -> DataFrame:
    """Convert blocks of the four :func:`build_span_batch` arrays to ``SPAN_SCHEMA`` rows."""
    return blocks.mapInArrow(
        lambda batches: (
            build_span_batch(*arrays) for _, arrays in iter_blocks(batches)
        ),
        SPAN_SCHEMA,
    )


def merge_document_spans(spans: pa.Array, doc_lengths: np.ndarray) -> pa.Array:
    """Sort each document's spans and merge overlapping or adjacent ones. Null means no spans."""
    doc_offsets = counts_to_offsets(doc_lengths + 1)
    shifts = np.repeat(doc_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = merge_spans(
        *(bound.to_numpy() + shifts for bound in spans.flatten().flatten())
    )
    list_offsets = np.searchsorted(starts, doc_offsets)
    shifts = np.repeat(doc_offsets[:-1], np.diff(list_offsets))
    merged = pa.StructArray.from_arrays(
        [starts - shifts, ends - shifts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), merged)


def to_absolute_spans(spans: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
    """Return absolute span starts and ends, given that document ``i`` begins at ``offsets[i]``."""
    shifts = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    return [bound.to_numpy() + shifts for bound in spans.flatten().flatten()]


def remove_spans(
    docs: DataFrame,
    span_blocks: MaterializedStep,
    removal_udf: Callable[..., Column],
    *extra_spans: DataFrame
) -> DataFrame:
    """Add the struct fields returned by ``removal_udf(text, spans)`` to each document.

    ``span_blocks`` is dropped once its spans have been grouped by document.
    """
    spans = reduce(
        DataFrame.unionByName, extra_spans, blocks_to_spans(span_blocks.rows)
    )
    distinct_spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_doc = MaterializedStep(spans.groupBy(*DOC_KEY).agg(distinct_spans))
    span_blocks.drop()
    docs_with_spans = join_doc_results(
        docs, spans_by_doc.rows, lambda row: {"removed": row["spans"]}
    )
    return with_struct_fields(docs_with_spans, removal_udf("text", "removed"))
