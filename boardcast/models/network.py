"""Executor-side NumPy routines for the effort network: the forward pass and Adam training."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boardcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Adam's decay rates for its two moment estimates, and its guard against division by zero.
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

# The inputs, flags and targets of a shard.
ExampleArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


class Batch(NamedTuple):
    """A mini-batch for each network replica in ``copies``, all trained in the same step."""

    inputs: np.ndarray
    flags: np.ndarray
    targets: np.ndarray
    copies: slice = slice(None)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a NumPy matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array of numeric lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``matrix[indices] = rows`` for contiguous arrays, copying each row as one element."""
    row_dtype = f"V{matrix.shape[1] * matrix.itemsize}"
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))


def iter_shuffled_batches(
    shards: Sequence[ExampleArrays], batch_size: int, seed: list[int]
) -> Iterator[Batch]:
    """Yield one epoch of shuffled batches, stacked across shards while all can fill a batch."""
    permutations = [
        np.random.default_rng(seed).permutation(len(shard[0])) for shard in shards
    ]
    shards = [
        [array.take(order, axis=0) for array in shard]
        for shard, order in zip(shards, permutations)
    ]
    common_length = min(map(len, permutations)) // batch_size * batch_size
    stacked = [
        np.stack([array[:common_length] for array in column]) for column in zip(*shards)
    ]
    for start in range(0, common_length, batch_size):
        yield Batch(*(column[:, start : start + batch_size] for column in stacked))
    for replica, shard in enumerate(shards):
        for start in range(common_length, len(shard[0]), batch_size):
            yield Batch(
                *(array[start : start + batch_size] for array in shard),
                slice(replica, replica + 1),
            )


def _sum_gradients_by_flag(
    flags: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct flags and the sum of each flag's gradients, accumulated in row order."""
    rows = np.arange(len(flags))
    first_row_by_flag = np.empty(flags.max() + 1, np.int64)
    first_row_by_flag[flags] = len(flags)
    np.minimum.at(first_row_by_flag, flags, rows)
    first_occurrence = first_row_by_flag[flags]
    first_rows = rows[first_occurrence == rows]
    duplicate_rows = rows[first_occurrence != rows]
    sums = gradients.take(first_rows, axis=0)
    width = gradients.shape[1]
    flat_indices = first_rows.searchsorted(first_occurrence[duplicate_rows])[
        :, None
    ] * width + np.arange(width)
    np.add.at(
        sums.ravel(),
        flat_indices.ravel(),
        gradients.take(duplicate_rows, axis=0).ravel(),
    )
    return flags[first_rows], sums


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) for a weight matrix, with sparse row updates.

    Moments start at zero and only need storing if a row is updated again. If ``recurring`` is
    given, moments are stored for those rows only, and any other row may be updated at most once.
    """

    def __init__(
        self, weights: np.ndarray, rate: float, recurring: np.ndarray | None = None
    ):
        self.weights, self.rate = weights, rate
        recurring = np.arange(len(weights)) if recurring is None else recurring
        self.mean, self.square = np.zeros(
            (2, len(recurring), weights.shape[1]), weights.dtype
        )
        self._moment_rows = np.full(len(weights), -1)
        self._moment_rows[recurring] = np.arange(len(recurring))

    def _updated(
        self,
        moments: np.ndarray,
        decay: float,
        rows: np.ndarray | slice,
        increment: np.ndarray,
    ) -> np.ndarray:
        """Decay the rows' moments, add ``increment`` and return them. May overwrite ``increment``."""
        if isinstance(rows, slice):
            row_moments = moments[rows]
            row_moments *= decay
            row_moments += increment
            return row_moments
        moment_indices = self._moment_rows.take(rows)
        [tracked] = (moment_indices >= 0).nonzero()
        moment_indices = moment_indices.take(tracked)
        row_moments = moments.take(moment_indices, axis=0) * decay + increment.take(
            tracked, axis=0
        )
        put_rows(moments, moment_indices, row_moments)
        put_rows(increment, tracked, row_moments)
        return increment

    def step(
        self, timestep: int, rows: np.ndarray | slice, gradient: np.ndarray
    ) -> None:
        """Apply one Adam update to the given weight rows. Overwrites ``gradient``."""
        update = (1 - ADAM_BETA1) * gradient
        first_moment = self._updated(self.mean, ADAM_BETA1, rows, update)
        gradient *= gradient
        gradient *= 1 - ADAM_BETA2
        denominator = np.sqrt(
            self._updated(self.square, ADAM_BETA2, rows, gradient), out=gradient
        )
        denominator += ADAM_EPSILON
        bias_correction = math.sqrt(1 - ADAM_BETA2**timestep) / (
            1 - ADAM_BETA1**timestep
        )
        np.multiply(self.rate * bias_correction, first_moment, out=update)
        update /= denominator
        if isinstance(rows, slice):
            self.weights[rows] -= update
        else:
            new_weights = np.subtract(
                self.weights.take(rows, axis=0), update, out=update
            )
            put_rows(self.weights, rows, new_weights)


@dataclass(frozen=True)
class Network:
    """A ReLU network architecture, with layer ``widths`` from the numeric inputs to the output.

    Each row also has a one-hot flag. To avoid multiplying by zeros, the first layer looks up and
    adds that flag's embedding. Weights are stored in one flat array: the dense layers, then the
    embeddings of the flags being trained. A single step is too small to use NumPy efficiently, so
    several independent replicas can be trained at once. Their layers are then stored
    consecutively, and no two replicas share an embedding row.
    """

    widths: tuple[int, ...]

    @property
    def _layer_sizes(self) -> list[int]:
        return [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths)]

    def parts(
        self, weights: np.ndarray, num_replicas: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the flat dense-layer weights and the flag embedding matrix."""
        dense_size = num_replicas * sum(self._layer_sizes)
        return weights[:dense_size], weights[dense_size:].reshape(-1, self.widths[1])

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return a view of each layer's matrix, with the bias last, for each row of ``weights``."""
        flat_layers = zip(
            np.split(weights, np.cumsum(self._layer_sizes), axis=-1), self.widths[1:]
        )
        return [
            layer.reshape(*weights.shape[:-1], -1, width)
            for layer, width in flat_layers
        ]

    def initial_weights(self, flag_count: int, seed: int) -> np.ndarray:
        """Return Glorot uniform weights, with biases and flag embeddings initialized to zero."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(self._layer_sizes) + flag_count * self.widths[1], np.float32
        )
        for layer in self._layers(weights):
            bound = math.sqrt(6 / sum(layer[:-1].shape))
            layer[:-1] = rng.uniform(-bound, bound, layer[:-1].shape)
        return weights

    def predict(
        self, weights: np.ndarray, inputs: np.ndarray, flag_embeddings: np.ndarray
    ) -> np.ndarray:
        """Return the prediction for each row, given its inputs and its flag embedding.

        Rounding in a matrix product depends on the other rows in the batch. Accumulating the terms
        one by one gives identical rows identical outputs, which candidate ranking relies on.
        """
        activations = np.ascontiguousarray(inputs.T)
        for depth, layer in enumerate(self._layers(weights.astype(np.float64))):
            outputs = np.repeat(layer[-1][:, None], len(inputs), axis=1)
            if depth == 0:
                outputs += flag_embeddings.T
            for activation, unit_weights in zip(activations, layer):
                outputs += unit_weights[:, None] * activation
            activations = np.maximum(outputs, 0)
        return outputs[0]

    def train(
        self,
        weights: np.ndarray,
        batches: Iterable[Batch | ExampleArrays],
        rate: float,
        num_replicas: int = 1,
    ) -> tuple[np.ndarray, float]:
        """Run one Adam step per batch and return the new weights and the total squared error."""
        weights, batches = weights.copy(), list(starmap(Batch, batches))
        dense_weights, embeddings = self.parts(weights, num_replicas)
        flag_counts = np.bincount(
            np.concatenate([batch.flags for batch in batches], axis=None)
        )
        layer_optimizer = _Adam(dense_weights.reshape(num_replicas, -1), rate)
        embedding_optimizer = _Adam(
            embeddings, rate, recurring=np.flatnonzero(flag_counts > 1)
        )
        all_layers = self._layers(layer_optimizer.weights)
        steps = np.zeros(num_replicas, int)
        squared_errors = np.zeros(num_replicas)
        for inputs, flags, targets, replicas in batches:
            layers = [layer[replicas] for layer in all_layers]
            activations = [inputs]
            outputs = inputs @ layers[0][:, :-1]
            outputs += layers[0][:, -1:]
            outputs += embeddings.take(flags, axis=0)
            for layer in layers[1:]:
                activations.append(np.maximum(outputs, 0, out=outputs))
                outputs = outputs @ layer[:, :-1]
                outputs += layer[:, -1:]
            error = outputs - targets[..., None]
            squared_errors[replicas] += np.square(error).sum(axis=(1, 2))

            delta, gradients = error / targets.shape[-1], []
            for depth in reversed(range(len(layers))):
                weight_gradient = (activations[depth].mT @ delta).reshape(
                    len(delta), -1
                )
                gradients = [weight_gradient, delta.sum(axis=1), *gradients]
                if depth > 0:
                    weights_t = layers[depth][:, :-1].mT
                    delta = (
                        delta * weights_t
                        if weights_t.shape[1] == 1
                        else delta @ weights_t
                    )
                    delta *= activations[depth] > 0
            steps[replicas] += 1
            timestep = int(steps[replicas][0])
            layer_optimizer.step(timestep, replicas, np.concatenate(gradients, axis=1))
            embedding_optimizer.step(
                timestep,
                *_sum_gradients_by_flag(flags.ravel(), delta.reshape(flags.size, -1)),
            )
        return weights, float(squared_errors.sum())
