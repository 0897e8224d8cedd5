"""DataFrames of packed integer array blocks, and a distributed sort over their keys.

One Spark row per byte or word would add too much overhead, so each row stores a *block*: a
``block`` ID and packed ``arrays`` of a few hundred thousand values. :func:`rank_keys_globally` runs
a sample sort over the keys of all blocks. Keys are deduplicated per block before the shuffle to
limit skew: even a key that makes up a third of the corpus is shuffled at most once per block.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import dense_ranks, counts_to_offsets
from boardcast.llm.texts import Texts, bind_group_function
from boardcast.sources.steps import MaterializedStep, shuffle_cleanup_enabled

Arrays = Sequence[np.ndarray]
RankFunction = Callable[[Arrays], tuple[np.ndarray, np.ndarray]]

SAMPLES_PER_RANGE = 16
# Sentinel range ID for block-local ranks and flags, which pass through a range's task unchanged.
UNIQUE_KEY_RANGE = -1
BLOCK_SCHEMA = "block long, arrays binary"
RANGE_SLICE_SCHEMA = "block long, range int, data binary"
FRAME_HEADER_FORMAT = "<BI"
# Values are large and already compressed, and readers load a whole row group into memory.
BLOCK_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**22),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def _encode_frame(width: int, content: np.ndarray) -> bytes:
    compressed = zstandard.compress(content.tobytes(), 1)
    return struct.pack(FRAME_HEADER_FORMAT, width, len(compressed)) + compressed


def pack(arrays: Arrays) -> bytes:
    """Compress arrays of booleans or non-negative integers. The outputs can be concatenated."""
    frames = []
    for values in arrays:
        values = values.astype(
            np.min_scalar_type(int(values.max(initial=0))), copy=False
        )
        if values.itemsize == 8:
            encoded = pa.array(values).dictionary_encode()
            frames += [
                pack([encoded.indices.to_numpy()]),
                _encode_frame(8, encoded.dictionary.to_numpy()),
            ]
        else:
            byte_planes = (
                np.ascontiguousarray(values)
                .view(np.uint8)
                .reshape(-1, values.itemsize)
                .T
            )
            frames.append(
                _encode_frame(values.itemsize, np.ascontiguousarray(byte_planes))
            )
    return b"".join(frames)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress packed arrays, each into the narrowest unsigned dtype that fits its values."""
    arrays, offset = [], 0
    while offset < len(packed):
        width, size = struct.unpack_from(FRAME_HEADER_FORMAT, packed, offset)
        offset += struct.calcsize(FRAME_HEADER_FORMAT) + size
        content = np.frombuffer(
            zstandard.decompress(packed[offset - size : offset]), np.uint8
        )
        if width == 8:
            arrays[-1] = content.view(np.uint64)[arrays[-1]]
        else:
            arrays.append(
                np.stack(np.split(content, width), axis=1).view(f"<u{width}").ravel()
            )
    return arrays


def _block_to_batch(number: int, arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch({"block": [number], "arrays": [pack(arrays)]})


def make_blocks(
    rows: DataFrame, build_fn: Callable[[Iterator], Iterator[Arrays]]
) -> MaterializedStep:
    """Build blocks from each partition's batches, assign block IDs and materialize the result."""
    blocks = rows.mapInArrow(
        lambda batches: map(partial(_block_to_batch, 0), build_fn(batches)),
        BLOCK_SCHEMA,
    )
    return MaterializedStep(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        BLOCK_PARQUET_OPTIONS,
    )


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield the ID and unpacked arrays of each block."""
    for batch in batches:
        for block_id, packed in zip(batch["block"], batch["arrays"]):
            yield block_id.as_py(), unpack(packed.as_py())


def select_arrays(blocks: DataFrame, *indices: int) -> MaterializedStep:
    """Materialize the blocks with only the arrays at the given indices."""

    def select(batches):
        for block_id, arrays in iter_blocks(batches):
            yield _block_to_batch(block_id, [arrays[index] for index in indices])

    return MaterializedStep(
        blocks.mapInArrow(select, BLOCK_SCHEMA), BLOCK_PARQUET_OPTIONS
    )


def zip_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on block ID and append the arrays of ``right`` to those of ``left``."""
    right_arrays = right.select("block", F.col("arrays").alias("more"))
    return left.join(right_arrays, "block").select(
        "block", F.concat("arrays", "more").alias("arrays")
    )


def flag_duplicates(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and a mask of those that occur more than once."""
    return ranks, (np.bincount(ranks) > 1)[ranks]


def compare_columns(keys: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' lexicographic dense ranks and a mask of duplicate keys."""
    return flag_duplicates(dense_ranks(keys))


def _deduplicate_keys(
    keys: Arrays, ranks: np.ndarray, flags: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct keys in sorted order, preferring an unflagged row for each key."""
    row_by_rank = np.empty(ranks.max(initial=-1) + 1, np.int64)
    row_by_rank[ranks] = np.arange(len(ranks))
    row_by_rank[ranks[~flags]] = np.flatnonzero(~flags)
    return [column[row_by_rank] for column in keys]


class SortSpec(NamedTuple):
    """Functions that extract key columns from a block's arrays, then rank and flag the keys."""

    keys_of: Callable[..., Arrays]
    compare: RankFunction = compare_columns


def _sample_keys(sorting: SortSpec, share: float, batches) -> Iterator[pa.RecordBatch]:
    """Sample a fraction ``share`` of the keys and append a row with each column's maximum."""
    samples, max_values = [], np.uint64(0)
    for block_id, arrays in iter_blocks(batches):
        keys, rng = sorting.keys_of(*arrays), np.random.default_rng(block_id)
        sample_indices = rng.choice(len(keys[0]), rng.binomial(len(keys[0]), share))
        samples.append(
            np.stack(
                [column[sample_indices].astype(np.uint64) for column in keys], axis=1
            )
        )
        max_values = np.maximum(
            max_values, np.uint64([int(column.max(initial=0)) for column in keys])
        )
    if samples:
        yield pa.record_batch({"keys": [pack(np.vstack([*samples, max_values]).T)]})


def _plan_range_partitions(
    blocks: DataFrame, sorting: SortSpec, keys_per_task: int
) -> tuple[list, list]:
    """Return the lower bound of every range but the first, and each key column's byte width."""
    sample_fn = partial(
        _sample_keys, sorting, min(SAMPLES_PER_RANGE / keys_per_task, 1)
    )
    with shuffle_cleanup_enabled(blocks.sparkSession):
        samples = [
            unpack(row["keys"])
            for row in blocks.mapInArrow(sample_fn, "keys binary").collect()
        ]
    if not samples:
        return [], []
    keys = [
        np.concatenate([sample[:-1] for sample in column]) for column in zip(*samples)
    ]
    bit_widths = [
        max(int(sample[-1]) for sample in column).bit_length()
        for column in zip(*samples)
    ]
    bound_indices = np.argsort(sorting.compare(keys)[0])[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]
    return [column[bound_indices] for column in keys], [
        max(-(-bits // 8), 1) for bits in bit_widths
    ]


def _count_keys_below(
    keys: Arrays, bounds: Arrays, compare: RankFunction
) -> np.ndarray:
    """Count the sorted keys below each bound using a vectorized binary search."""
    num_keys = len(keys[0])
    num_bounds = len(bounds[0])
    counts_below = np.zeros(num_bounds, np.int64)
    for bit in reversed(range(num_keys.bit_length() if num_bounds else 0)):
        probe = np.minimum(counts_below + 2**bit, num_keys)
        pairs = [
            np.concatenate([column[probe - 1].astype(np.uint64), bound])
            for column, bound in zip(keys, bounds)
        ]
        ranks = compare(pairs)[0]
        counts_below = np.where(
            ranks[:num_bounds] < ranks[num_bounds:], probe, counts_below
        )
    return counts_below


def _encode_keys(keys: Arrays, widths: list[int]) -> np.ndarray:
    column_bytes = (
        column.astype("<u8").view(np.uint8).reshape(-1, 8) for column in keys
    )
    return np.hstack(
        [column[:, :width] for column, width in zip(column_bytes, widths)]
    ).ravel()


def _decode_keys(records: Texts, widths: list[int]) -> list[np.ndarray]:
    uint64_windows = records.eight_bytes()
    return [
        (uint64_windows[start :: sum(widths)] & (256**width - 1)).astype(
            np.min_scalar_type(256**width - 1)
        )
        for start, width in zip(counts_to_offsets(widths), widths)
    ]


def _partition_keys_by_range(
    sorting: SortSpec, plan: Broadcast, batches
) -> Iterator[pa.RecordBatch]:
    """Sort and deduplicate each block's keys, then split them into one slice per range."""
    bounds, widths = plan.value
    for block_id, arrays in iter_blocks(batches):
        keys = sorting.keys_of(*arrays)
        ranks, flags = sorting.compare(keys)
        keys = _deduplicate_keys(keys, ranks, flags)
        range_offsets = np.concatenate(
            [[0], _count_keys_below(keys, bounds, sorting.compare), [len(keys[0])]]
        )
        nonempty_ranges = np.flatnonzero(np.diff(range_offsets))
        slices = Texts(
            _encode_keys(keys, widths), np.unique(range_offsets) * sum(widths)
        ).to_arrow()
        yield pa.record_batch(
            {
                "block": np.full(len(nonempty_ranges) + 1, block_id),
                "range": np.append(nonempty_ranges, UNIQUE_KEY_RANGE).astype(np.int32),
                "data": pa.concat_arrays([slices, pa.array([pack([ranks, flags])])]),
            }
        )


def _rank_range_keys(
    compare: RankFunction, widths: list[int], rows: pa.Table
) -> pa.Table:
    """Replace each key in a range with its delta-encoded rank within the range and its flag."""
    is_block_local = pc.field("range") == UNIQUE_KEY_RANGE
    passthrough = rows.filter(is_block_local).select(["block", "range", "data"])
    slices = rows.filter(~is_block_local)
    records = Texts.of(slices["data"].combine_chunks())
    ranks, flags = compare(_decode_keys(records, widths))
    offsets = records.offsets // sum(widths)
    deltas = np.diff(ranks, prepend=0)
    deltas[offsets[:-1]] = ranks[offsets[:-1]]
    encoded_ranks = Texts(
        (deltas << 1 | flags).astype("<u4").view(np.uint8), offsets * 4
    ).to_arrow()
    distinct_counts = np.full(len(slices), ranks.max(initial=-1) + 1)
    ranked_slices = pa.table(
        {
            "block": slices["block"],
            "range": slices["range"],
            "data": encoded_ranks,
            "names": distinct_counts,
        }
    )
    return pa.concat_tables([ranked_slices, passthrough], promote_options="default")


def _assemble_block_ranks(
    finish: Callable[..., Arrays], first_names: Broadcast, rows: pa.Table
) -> pa.Table:
    rows = rows.sort_by("range")
    local_data = rows["data"][0]
    slices = rows.slice(1, len(rows) - 2)
    payload = rows["data"][-1]
    local_ranks, flags = unpack(local_data.as_py())
    data, offsets = Texts.of(slices["data"].combine_chunks())
    encoded_ranks = data.view("<u4")
    counts = np.diff(offsets) // 4
    cumulative_deltas = counts_to_offsets(encoded_ranks >> 1)
    base_ranks = (
        first_names.value[slices["range"].to_numpy()]
        - cumulative_deltas[offsets[:-1] // 4]
    )
    global_ranks = cumulative_deltas[1:] + np.repeat(base_ranks, counts)
    flags = (flags | (encoded_ranks & 1).astype(np.uint8)[local_ranks]).astype(bool)
    arrays = finish(global_ranks[local_ranks], flags, *unpack(payload.as_py()))
    return pa.Table.from_batches([_block_to_batch(rows["block"][0].as_py(), arrays)])


def rank_keys_globally(
    blocks: DataFrame,
    sorting: SortSpec,
    payload_blocks: DataFrame,
    finish: Callable[..., Arrays],
    keys_per_task: int,
) -> MaterializedStep:
    """Rank keys across all blocks and materialize ``finish(ranks, flags, *payload_arrays)``.

    ``ranks`` are the zero-based global dense ranks of a block's keys. A key is flagged if the
    comparison flags it either within its block or across blocks. ``payload_blocks`` has the same
    block IDs and holds the arrays that ``finish`` needs. As in Spark's own sort, a few sampled keys
    per task are collected to the driver to choose the range bounds.
    """
    sc = blocks.sparkSession.sparkContext
    bounds, widths = _plan_range_partitions(blocks, sorting, keys_per_task)
    plan = sc.broadcast((bounds, widths))
    distinct_counts = np.zeros(len(bounds[0]) + 1 if bounds else 1, np.int64)
    passthrough_task_id = F.pmod(F.xxhash64("block"), F.lit(len(distinct_counts)))
    task_id = F.when(F.col("range") == UNIQUE_KEY_RANGE, passthrough_task_id).otherwise(
        F.col("range")
    )
    range_ranks = MaterializedStep(
        blocks.mapInArrow(
            partial(_partition_keys_by_range, sorting, plan), RANGE_SLICE_SCHEMA
        )
        .groupBy(task_id.alias("task"))
        .applyInArrow(
            bind_group_function(_rank_range_keys, sorting.compare, widths),
            f"{RANGE_SLICE_SCHEMA}, names long",
        ),
        BLOCK_PARQUET_OPTIONS | {"compression": "zstd"},
    )
    if len(distinct_counts) > 1:
        range_counts = (
            range_ranks.rows.filter(F.col("names") > 0).groupBy("range").max("names")
        )
        for range_id, count in range_counts.collect():
            distinct_counts[range_id] = count
    rank_offsets = sc.broadcast(counts_to_offsets(distinct_counts))
    result = MaterializedStep(
        range_ranks.rows.drop("names")
        .unionByName(
            payload_blocks.select("block", F.col("arrays").alias("data")),
            allowMissingColumns=True,
        )
        .groupBy("block")
        .applyInArrow(
            bind_group_function(_assemble_block_ranks, finish, rank_offsets),
            BLOCK_SCHEMA,
        ),
        BLOCK_PARQUET_OPTIONS,
    )
    range_ranks.drop()
    return result
