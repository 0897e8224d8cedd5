"""Cheap estimates of what the encoders will meet, for corpora with very many different words."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.functions.text import full_text, terms
from boardcast.operators.lifecycle import with_assignee_id, filter_has_due_date
from boardcast.operators.ordering import get_top_n_rows
from boardcast.operators.vocabulary import VOCABULARY_SIZE
from boardcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# How many term occurrences a task counts at a time, which bounds its memory.
TERMS_PER_BLOCK = 8_000_000


def _estimate_cardinality(rows: DataFrame, encoder: str, value: Column) -> DataFrame:
    # The sketch would skip empty strings, so it is given their hashes.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
    return rows.select(value.alias("value")).agg(
        F.lit(encoder).alias("encoder"),
        F.count("*").alias("value_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def estimate_encoder_sizes(tasks: DataFrame) -> DataFrame:
    """About how many different assignees, priorities and terms the tasks with a due date hold."""
    rows = with_assignee_id(filter_has_due_date(tasks))
    return (
        _estimate_cardinality(rows, "assignee", F.col("assignee_id"))
        .unionByName(
            _estimate_cardinality(rows, "priority", F.coalesce("priority", F.lit("")))
        )
        .unionByName(_estimate_cardinality(rows, "term", F.explode(terms(full_text()))))
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.ChunkedArray]:
    """The term occurrences of a partition's documents, in blocks of about ``block_size``."""
    block, size = [], 0
    for batch in batches:
        block.append(batch.column(0).flatten())
        size += len(block[-1])
        if size >= block_size:
            yield pa.chunked_array(block)
            block, size = [], 0
    if size:
        yield pa.chunked_array(block)


def _count_frequent_terms_in_block(
    block: pa.ChunkedArray, error: float, at_least: int
) -> pa.RecordBatch:
    counted = pc.value_counts(block).sort("descending", by="counts")
    above_error = int((counted.field("counts").to_numpy() > error * len(block)).sum())
    kept = counted[: max(above_error, at_least)]
    return pa.record_batch(kept.flatten(), names=["term", "count"])


def estimate_frequent_terms(
    documents: DataFrame,
    size: int = VOCABULARY_SIZE,
    error: float = 1e-5,
    block_size: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """About the ``size`` most frequent terms, without shuffling the long tail of rare words.

    Every occurrence is counted, but a block of text reports only its ``size`` commonest terms and
    any others that make up more than ``error`` of it. A count is therefore never too high, and
    too low by at most ``error`` times all occurrences (lossy counting; Manku and Motwani, 2002).
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_frequent_terms_in_block(block, error, size)
            for block in _blocks(batches, block_size)
        )

    counts = (
        documents.select(terms(F.col("full_text")).alias("terms"))
        .mapInArrow(count_partition, "term string, count bigint")
        .groupBy("term")
        .agg(F.sum("count").alias("estimated_count"))
    )
    return get_top_n_rows(
        counts, size, [F.desc("estimated_count"), "term"], "term_rank"
    )
