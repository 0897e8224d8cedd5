"""Executor-side residual histograms for gradient-boosted trees over sparse vectors."""

from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from boardcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Residuals are summed in chunks of roughly this many entries so that they stay in the CPU cache.
ENTRIES_PER_CHUNK = 2**15


@dataclass
class Node:
    """A tree node's row count, sums of residuals and squared residuals, and optional split.

    Rows in bins up to and including ``last_left_bin`` go to the child at index ``left``, and the
    rest go to the child at ``left + 1``.
    """

    count: float = 0.0
    total: float = 0.0
    squares: float = 0.0
    last_left_bin: int | None = None
    left: int | None = None
    gain: float = 0.0


def _subtree_mask(tree: list[Node], root_index: int) -> np.ndarray:
    """Return a boolean mask of the nodes in the subtree rooted at ``root_index``."""
    mask = np.arange(len(tree)) == root_index
    for node_index, node in enumerate(tree):
        if node.left and mask[node_index]:
            mask[node.left : node.left + 2] = True
    return mask


def group_indices_by_feature(
    features: np.ndarray, num_features: int
) -> list[np.ndarray]:
    """Return, for each feature, the indices at which it occurs in ``features``."""
    order = features.argsort(kind="stable")
    return np.split(order, features[order].searchsorted(np.arange(1, num_features)))


def _sum_segments(
    row_values: np.ndarray, row_indices: np.ndarray, starts: np.ndarray, dtype: type
):
    """Sum ``row_values`` over each segment of ``row_indices``, given the segments' start offsets."""
    sums = np.empty(len(starts), dtype)
    offsets = np.append(starts, len(row_indices))
    chunk_starts = np.flatnonzero(np.diff(starts // ENTRIES_PER_CHUNK, prepend=-1))
    for first, end in pairwise([*chunk_starts.tolist(), len(starts)]):
        chunk_values = row_values.take(row_indices[offsets[first] : offsets[end]])
        sums[first:end] = np.add.reduceat(
            chunk_values, starts[first:end] - offsets[first], dtype=dtype
        )
    return sums


@dataclass(frozen=True)
class Bins:
    """Histogram bins, indexed consecutively across all features.

    A row with no entry for a feature falls in that feature's ``zero`` bin.
    """

    first: np.ndarray
    zero: np.ndarray
    feature: np.ndarray
    upper_edge: np.ndarray

    @classmethod
    def between(cls, edges: list[np.ndarray]) -> "Bins":
        """Build the bins from each feature's bin edges."""
        bins_per_feature = [len(feature_edges) + 1 for feature_edges in edges]
        offsets = np.cumsum([0, *bins_per_feature])
        return cls(
            offsets,
            offsets[:-1] + [feature_edges.searchsorted(0) for feature_edges in edges],
            np.arange(len(edges)).repeat(bins_per_feature),
            np.concatenate(
                [np.append(feature_edges, np.inf) for feature_edges in edges]
            ),
        )

    def pack(self, table: pa.Table) -> SimpleNamespace:
        """Pack labelled sparse vectors into a block that indexes the rows with an entry in each bin."""
        feature_indices = table["indices"].combine_chunks()
        values = table["values"].combine_chunks().flatten().to_numpy()
        bins = np.empty(len(values), np.int32)
        entries_by_feature = group_indices_by_feature(
            feature_indices.flatten().to_numpy(), len(self.zero)
        )
        for entries, first_bin, end_bin in zip(
            entries_by_feature, self.first, self.first[1:]
        ):
            bins[entries] = first_bin + self.upper_edge[first_bin:end_bin].searchsorted(
                values[entries]
            )
        order = bins.argsort(kind="stable")
        row_indices = np.arange(len(table), dtype=np.int32).repeat(
            feature_indices.value_lengths().to_numpy()
        )
        return SimpleNamespace(
            signs=(2 * table["is_late"].to_numpy() - 1).astype(np.int8),
            margins=None,
            rows=row_indices[order],
            starts=bins[order].searchsorted(np.arange(len(self.feature) + 1)),
        )

    def _ends_at(self, tree: list[Node], block: SimpleNamespace) -> np.ndarray:
        leaf_indices = np.zeros(len(block.signs), np.min_scalar_type(len(tree)))
        for node_index, node in enumerate(tree):
            if node.left:
                feature = self.feature[node.last_left_bin]
                start, end = block.starts[self.first[feature : feature + 2]]
                split = block.starts[node.last_left_bin + 1]
                zero_is_right = bool(self.zero[feature] > node.last_left_bin)
                child_offsets = np.full_like(
                    leaf_indices, node.left + zero_is_right - node_index
                )
                non_default_rows = (
                    block.rows[start:split] if zero_is_right else block.rows[split:end]
                )
                child_offsets[non_default_rows] = (
                    node.left + (not zero_is_right) - node_index
                )
                leaf_indices += child_offsets * (leaf_indices == node_index)
        return leaf_indices

    def advanced(self, block: SimpleNamespace, trees: list[tuple[list[Node], float]]):
        """Return a copy of the block with the trees' weighted predictions added to its margins."""
        margins = block.margins
        for tree, weight in trees:
            node_values = np.array([weight * node.total / node.count for node in tree])
            margins = node_values.take(self._ends_at(tree, block)) + (
                0 if margins is None else margins
            )
        return SimpleNamespace(**{**vars(block), "margins": margins})

    def sums(
        self, block: SimpleNamespace, tree: list[Node], node_indices: list[int]
    ) -> np.ndarray:
        """Compute residual statistics and histograms for the given nodes.

        Each result row holds the node's count, residual sum and sum of squares, followed by the
        per-bin counts and residual sums of its entries. The first tree is fitted to the signed
        labels, and later trees to the negative gradient of the log loss.
        """
        residuals = block.signs.astype(float)
        if block.margins is not None:
            residuals *= 4 / (1 + np.exp(2 * residuals * block.margins))
        leaf_indices = self._ends_at(tree, block)
        nonempty_bins = np.flatnonzero(np.diff(block.starts))
        stats = np.zeros((len(node_indices), 3 + 2 * len(self.feature)))
        row_indices = block.rows
        starts = block.starts[nonempty_bins]
        for node_index, node_stats in zip(node_indices, stats):
            in_node = _subtree_mask(tree, node_index).take(leaf_indices)
            node_residuals = residuals * in_node
            node_stats[:3] = (
                in_node.sum(),
                node_residuals.sum(),
                np.square(node_residuals).sum(),
            )
            counts, totals = node_stats[3:].reshape(2, -1)
            totals[nonempty_bins] = _sum_segments(
                node_residuals, row_indices, starts, np.float64
            )
            if in_node.all():
                counts[:] = np.diff(block.starts)
            else:
                counts[nonempty_bins] = _sum_segments(
                    in_node.view(np.uint8), row_indices, starts, np.int32
                )
        return stats
