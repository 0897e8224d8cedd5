"""What the tasks of a pass of the effort network do with their packed rows and weights.

A *crew* is the few shards that one task trains. The weights are equally wide *parts*: a
flag's part is its ``user_index``, and the layers are cut into parts with negative numbers. Parts
are averaged in *buckets*. All that goes between one crew and one bucket is a single row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from boardcast.models.network import (
    Network,
    ExampleArrays,
    put_rows,
    iter_shuffled_batches,
    to_list_array,
    to_matrix,
)
from boardcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EXAMPLES_SCHEMA = "crew int, sizes binary, people binary, places binary, inputs binary, targets binary"
WEIGHT_UPDATES_SCHEMA = (
    "crew int, bucket int, parts binary, sums binary, rows binary, error double"
)
WEIGHTS_SCHEMA = "crew int, bucket int, parts binary, weights binary, error double"
AVERAGED_WEIGHTS_SCHEMA = "bucket int, parts binary, weights binary, error double"
# So many shards take their steps together. More take further memory and are hardly quicker.
SHARDS_PER_STEP = 8


def _decode_binary_column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [
        np.frombuffer(cell.as_buffer(), kind) for cell in table[name] if cell.is_valid
    ]


def _to_binary_array(array: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Consecutive runs of an array's rows as binary cells, without copying them."""
    offsets = pa.array(np.cumsum([0, *lengths]) * array[:1].nbytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(array)]
    )


@dataclass(frozen=True)
class WorkerGroups:
    """How ``count`` crews, and as many buckets, share the training of a network."""

    count: int
    network: Network
    batch_size: int
    seed: int

    @property
    def first_layers(self) -> np.ndarray:
        """The layers' weights before the first pass."""
        return self.network.initial_weights(0, self.seed)

    def pack(self, rows: pa.Table) -> pa.Table:
        """A crew's examples as one row, shard after shard."""
        order = [("shard", "ascending"), ("task_id", "ascending")]
        [rows] = rows.sort_by(order).combine_chunks().to_batches()
        people, places = np.unique_inverse(rows["user_index"].to_numpy())
        arrays = {
            "sizes": np.unique(rows["shard"].to_numpy(), return_counts=True)[1].astype(
                np.int64
            ),
            "people": people.astype(np.int32),
            "places": places.astype(np.int32),
            "inputs": to_matrix(rows["inputs"], self.network.widths[0]),
            "targets": rows["target"].to_numpy(),
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table({"crew": rows["crew"][:1], **packed})

    def _gathered(
        self, table: pa.Table, wanted: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` parts in rows of weights, or all ascending, and the weights of each."""
        listed = np.concatenate(_decode_binary_column(table, "parts", np.int32))
        weights = np.concatenate(_decode_binary_column(table, "weights", np.float32))
        parts, places = np.unique(listed, return_index=True)
        if wanted is not None:
            parts, places = wanted, places[parts.searchsorted(wanted)]
        return parts, weights.reshape(-1, self.network.widths[1]).take(places, axis=0)

    def _in_step(
        self,
        start: np.ndarray,
        shards: list[ExampleArrays],
        pass_number: int,
        rate: float,
    ) -> tuple[list[tuple[np.ndarray, ...]], float]:
        """What a few shards learn, as places in ``start``, weights and rows, and their error."""
        size = len(self.first_layers)
        width = self.network.widths[1]
        inputs, places, targets = zip(*shards)
        used, _, flags, counts = zip(*map(np.unique_all, places))
        firsts = np.cumsum([0, *map(len, used)])
        numbered = list(zip(inputs, map(np.add, flags, firsts), targets))
        batches = iter_shuffled_batches(
            numbered, self.batch_size, [self.seed, pass_number]
        )
        own_flags = (start.take(own, axis=0).ravel() for own in used)
        weights = np.concatenate(
            [np.tile(start.ravel()[:size], len(shards)), *own_flags]
        )
        weights, error = self.network.train(weights, batches, rate, len(shards))

        layers, flag_rows = self.network.parts(weights, len(shards))
        learned = list(zip(used, np.split(flag_rows, firsts[1:-1]), counts))
        for own, own_targets in zip(layers.reshape(len(shards), size), targets):
            cut = np.pad(own, (0, -size % width)).reshape(-1, width)
            learned.append(
                (np.arange(len(cut)), cut, np.full(len(cut), len(own_targets)))
            )
        return learned, error

    def train(self, given: pa.Table, pass_number: int, rate: float) -> pa.Table:
        """Train each shard from the given weights, and add up weights times rows for each part."""
        first_layers = self.first_layers
        width = self.network.widths[1]
        size = len(first_layers)
        layer_count = -(-size // width)
        [sizes], [people] = _decode_binary_column(
            given, "sizes", np.int64
        ), _decode_binary_column(given, "people", np.int32)
        [inputs], [targets] = (
            _decode_binary_column(given, name, np.float32)
            for name in ("inputs", "targets")
        )
        [places] = _decode_binary_column(given, "places", np.int32)
        parts = np.concatenate([np.arange(-layer_count, 0, dtype=np.int32), people])
        if pass_number:
            _, start = self._gathered(given, parts)
        else:
            start = np.pad(first_layers, (0, len(parts) * width - size)).reshape(
                -1, width
            )

        sums = np.zeros(start.shape)
        rows = np.zeros(len(parts), np.int64)
        error = 0.0
        columns = inputs.reshape(len(targets), -1), places + layer_count, targets
        shards = list(
            zip(*(np.split(column, sizes.cumsum()[:-1]) for column in columns))
        )
        for first in range(0, len(shards), SHARDS_PER_STEP):
            some = shards[first : first + SHARDS_PER_STEP]
            learned, squared_error = self._in_step(start, some, pass_number, rate)
            for used, weights, counts in learned:
                weighted = weights.astype(np.float64)
                repeated = np.flatnonzero(counts > 1)
                weighted[repeated] *= counts[repeated, None]
                weighted += sums.take(used, axis=0)
                put_rows(sums, used, weighted)
                rows[used] += counts
            error += squared_error

        buckets = parts % self.count
        order = buckets.argsort(kind="stable")
        lengths = np.bincount(buckets, minlength=self.count)
        arrays = {"parts": parts, "sums": sums, "rows": rows}
        return pa.table(
            {
                "crew": pa.repeat(given["crew"][0], self.count),
                "bucket": np.arange(self.count, dtype=np.int32),
                **{
                    name: _to_binary_array(all_.take(order, 0), lengths)
                    for name, all_ in arrays.items()
                },
                "error": np.pad([error], (0, self.count - 1)),
            }
        )

    def _means(
        self, proposals: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """A bucket's parts, their means, and the places among them of each crew's own."""
        width = self.network.widths[1]
        listed = _decode_binary_column(proposals, "parts", np.int32)
        sums = _decode_binary_column(proposals, "sums", np.float64)
        rows = _decode_binary_column(proposals, "rows", np.int64)
        parts = np.unique(np.concatenate(listed))
        places = [parts.searchsorted(own) for own in listed]
        total = np.zeros((len(parts), width))
        row_total = np.zeros(len(parts))
        for crew in proposals["crew"].to_numpy().argsort():
            so_far = total.take(places[crew], axis=0)
            so_far += sums[crew].reshape(-1, width)
            put_rows(total, places[crew], so_far)
            row_total[places[crew]] += rows[crew]
        total /= row_total[:, None]
        return parts, total.astype(np.float32), places

    def average_for_all(self, proposals: pa.Table) -> pa.Table:
        """The means of :meth:`average` as one row that holds each part once."""
        parts, means, _ = self._means(proposals)
        return pa.table(
            {
                "bucket": proposals["bucket"][:1],
                "parts": _to_binary_array(parts, [len(parts)]),
                "weights": _to_binary_array(means, [len(parts)]),
                "error": [math.fsum(proposals["error"].to_pylist())],
            }
        )

    def average(self, proposals: pa.Table) -> pa.Table:
        """For each crew its parts' means over all shards, weighted by the rows that taught them."""
        _, means, places = self._means(proposals)
        weights = _to_binary_array(
            means.take(np.concatenate(places), axis=0), list(map(len, places))
        )
        kept = proposals.select(["crew", "bucket", "parts", "error"])
        return kept.add_column(3, "weights", weights)

    def unpack(self, bucket: pa.Table) -> pa.Table:
        """A bucket's weights with one row per part."""
        parts, weights = self._gathered(bucket)
        return pa.table({"part": parts, "weights": to_list_array(weights)})
