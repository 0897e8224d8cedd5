"""Executor-side training and scoring of trees over a few numeric features and one-hot flags.

A tree is a ``NODE_DTYPE`` array in level order. Numeric features are indexed before the flags.
A block's rows are sorted by the feature index of their flag, so each flag's rows are contiguous.
"""

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from boardcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel feature indices: a final leaf, and a node not yet evaluated for splitting.
LEAF, OPEN = -1, -2
# The right child is at ``left + 1``. ``on_time`` and ``late`` are bootstrap sample counts.
NODE_DTYPE = np.dtype(
    [(name, "i8") for name in ("feature", "left", "on_time", "late")]
    + [(name, "f8") for name in ("threshold", "gain", "vote")]
)
# Poisson(1) sampling: a row's count is the number of thresholds that its 16-bit hash exceeds.
POISSON_PMF = [1 / math.e / math.factorial(k) for k in range(9)]
BOOTSTRAP_THRESHOLDS = (2**16 * np.cumsum(POISSON_PMF)).astype(np.uint16)
# Approximate chunk size for counting rows, chosen to fit in the CPU cache.
ROWS_AT_ONCE = 2**15
MAX_BIN_INDEX = 255

# The constraints imposed by a node's ancestors: the lowest and highest bin of each numeric
# feature, and the required value of each flag already split on.
Region = tuple[bytearray, bytearray, dict[int, bool]]
# A tree's hash multiplier for row keys, and the holdout fold excluded from its sample.
Bootstrap = tuple[np.uint64, int]
# A tree's bootstrap and its open nodes, each with its region and candidate numeric and flag features.
SplitPlan = tuple[Bootstrap, list[tuple[int, Region, list[int], np.ndarray]]]


def _concat_ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges that start at ``firsts`` and have lengths ``sizes``."""
    return np.arange(sizes.sum()) + (firsts + sizes - sizes.cumsum()).repeat(sizes)


def predict_mean_votes(
    trees: list[np.ndarray], numbers: np.ndarray, flags: np.ndarray
) -> np.ndarray:
    """Return the mean tree vote for rows in any order. Identical rows get identical votes.

    Only a few rows match a flag that a given tree splits on, and all other rows skip its flag
    splits. The matched rows traverse all their trees in one vectorized pass, so a flag split needs
    no separate step.
    """
    nodes = np.frombuffer(b"".join(tree.tobytes() for tree in trees), NODE_DTYPE)
    features, thresholds, votes = (
        nodes[name].copy() for name in ("feature", "threshold", "vote")
    )
    roots = np.cumsum([0, *map(len, trees)])
    node_tree_ids = np.arange(len(trees)).repeat(np.diff(roots))
    left_children = nodes["left"] + roots[node_tree_ids]
    is_flag_split = features >= len(numbers)

    stride = max(features.max(), 0) + 1
    order = flags.argsort()
    tree_ids, split_flags = np.divmod(
        np.unique((node_tree_ids * stride + features)[is_flag_split]), stride
    )
    starts, ends = flags[order].searchsorted([split_flags, split_flags + 1])
    matched_rows = order[_concat_ranges(starts, ends - starts)]
    tree_ids = tree_ids.repeat(ends - starts)
    current_nodes = roots[tree_ids]
    active = np.arange(len(matched_rows))
    while len(active):
        node_ids = current_nodes[active]
        row_ids = matched_rows[active]
        feature = features[node_ids]
        above = (
            numbers[np.minimum(feature, len(numbers) - 1), row_ids]
            > thresholds[node_ids]
        )
        current_nodes[active] = node_ids = left_children[node_ids] + np.where(
            is_flag_split[node_ids], flags[row_ids] == feature, above
        )
        active = active[features[node_ids] >= 0]

    skip_to = np.where(is_flag_split, left_children, np.arange(len(nodes))).astype(
        np.int32
    )
    while is_flag_split[skip_to].any():
        skip_to = skip_to[skip_to]

    def find_default_leaves(node: int) -> np.ndarray:
        node = skip_to[node]
        if features[node] < 0:
            return node
        left = find_default_leaves(left_children[node])
        right = find_default_leaves(left_children[node] + 1)
        return left + (numbers[features[node]] > thresholds[node]) * (right - left)

    vote_sums = np.zeros(len(flags))
    offsets = tree_ids.searchsorted(np.arange(len(roots))).tolist()
    for root, start, end in zip(roots, offsets, offsets[1:]):
        matched_sums = (
            vote_sums[matched_rows[start:end]] + votes[current_nodes[start:end]]
        )
        vote_sums += votes.take(find_default_leaves(root))
        vote_sums[matched_rows[start:end]] = matched_sums
    return vote_sums / len(trees)


def _compute_node_regions(
    tree: np.ndarray, edges: list[np.ndarray]
) -> dict[int, Region]:
    regions = {0: (bytearray(len(edges)), bytearray([MAX_BIN_INDEX] * len(edges)), {})}
    splits = tree[["feature", "left", "threshold"]].tolist()
    for node, (feature, left, threshold) in enumerate(splits):
        lower, upper, required_flags = regions[node]
        if feature >= len(edges):
            for is_set in (False, True):
                regions[left + is_set] = (
                    lower,
                    upper,
                    {**required_flags, feature: is_set},
                )
        elif feature >= 0:
            left_upper = upper.copy()
            right_lower = lower.copy()
            last_left_bin = edges[feature].searchsorted(threshold)
            left_upper[feature], right_lower[feature] = last_left_bin, last_left_bin + 1
            regions[left], regions[left + 1] = (lower, left_upper, required_flags), (
                right_lower,
                upper,
                required_flags,
            )
    return regions


def _get_rows_in_region(region: Region, block: SimpleNamespace) -> np.ndarray:
    """Return the indices of the block's rows that fall in the region."""
    (lower, upper, required_flags), mask = region, np.ones(len(block.flags), bool)
    for flag, is_set in required_flags.items():
        start, end = block.flags.searchsorted([flag, flag + 1])
        if is_set:
            mask[:start] = mask[end:] = False
        else:
            mask[start:end] = False
    for bins, low, high in zip(block.bins, lower, upper):
        if high - low < MAX_BIN_INDEX:
            mask &= (low <= bins) & (bins <= high)
    return np.flatnonzero(mask)


def _compute_bootstrap_counts(
    block: SimpleNamespace, rows: np.ndarray | slice, bootstrap: Bootstrap
) -> np.ndarray:
    """Return how many times each row is sampled, given a shared bootstrap or one per row."""
    multiplier, holdout_fold = bootstrap
    hashes = block.keys[rows] * multiplier
    hashes >>= np.uint64(48)
    exceeded = hashes.astype(np.uint16) > BOOTSTRAP_THRESHOLDS[:, None]
    sample_counts = exceeded.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return sample_counts * (block.folds[rows] != holdout_fold)


def _build_label_histogram(
    bins: np.ndarray, bin_count: int, labels: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    return np.bincount(2 * bins + labels, sample_counts, 2 * bin_count).reshape(-1, 2)


@dataclass(frozen=True)
class Level:
    """Candidate splits for the open nodes of many trees, batched so a block counts them at once.

    Each split has one row of two label counts in the count matrix, and ``tree_lines`` holds each
    tree's starting offset in it. ``flags`` lists the candidate flags, grouped by node. The arrays
    after it have one entry per node.
    """

    bin_counts: list[int]
    tree_lines: np.ndarray
    roots: list[tuple[int, Bootstrap]]
    on_numbers: list[tuple[int, Bootstrap, Region, list[int]]]
    flags: np.ndarray
    first_flags: np.ndarray
    flag_lines: np.ndarray
    factors: np.ndarray
    left_out_folds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, plans: list[SplitPlan], edges: list[np.ndarray]) -> "Level":
        """Build a level from the trees' split plans."""
        tree_offsets = []
        roots = []
        numeric_candidates = []
        offset = 0
        flag_candidates = []
        flag_offsets = []
        bootstraps = []
        bounds = bytearray()
        for bootstrap, open_nodes in plans:
            tree_offsets.append(offset)
            for node, region, numeric_features, flags in open_nodes:
                if node == 0:
                    roots.append((offset, bootstrap))
                    offset += 1
                if numeric_features:
                    numeric_candidates.append(
                        (offset, bootstrap, region, numeric_features)
                    )
                    offset += sum(len(edges[feature]) for feature in numeric_features)
                if len(flags):
                    flag_candidates.append(flags)
                    flag_offsets.append(offset)
                    bootstraps.append(bootstrap)
                    bounds += region[0] + region[1]
                    offset += len(flags)
        return cls(
            [len(feature_edges) + 1 for feature_edges in edges],
            np.array([*tree_offsets, offset]),
            roots,
            numeric_candidates,
            np.concatenate([np.zeros(0, np.int32), *flag_candidates]),
            np.cumsum([0, *map(len, flag_candidates)])[:-1],
            np.array(flag_offsets, np.int64),
            np.array([multiplier for multiplier, _ in bootstraps], np.uint64),
            np.array([fold for _, fold in bootstraps], np.int8),
            np.array(bounds, np.uint8).reshape(-1, 2, len(edges)),
        )

    def count(self, block: SimpleNamespace) -> np.ndarray:
        """Count, by label, the block's bootstrap samples that go right at each candidate split.

        An unsplit root's label totals precede its split counts. Sampling is deterministic given
        the row key, so the sum over all blocks does not depend on how the rows are partitioned.
        """
        counts = np.zeros((self.tree_lines[-1], 2), np.int64)
        for start in range(0, len(block.keys), ROWS_AT_ONCE):
            rows = slice(start, start + ROWS_AT_ONCE)
            for offset, bootstrap in self.roots:
                sample_counts = _compute_bootstrap_counts(block, rows, bootstrap)
                late_count = (sample_counts * block.labels[rows]).sum(dtype=np.uint32)
                counts[offset] += (
                    sample_counts.sum(dtype=np.uint32) - late_count,
                    late_count,
                )
        for offset, bootstrap, region, numeric_features in self.on_numbers:
            if len(rows := _get_rows_in_region(region, block)):
                labels_and_counts = block.labels.take(rows), _compute_bootstrap_counts(
                    block, rows, bootstrap
                )
                for feature in numeric_features:
                    histogram = _build_label_histogram(
                        block.bins[feature].take(rows),
                        self.bin_counts[feature],
                        *labels_and_counts,
                    )
                    right_counts = histogram.sum(axis=0) - histogram.cumsum(axis=0)[:-1]
                    counts[offset : offset + len(right_counts)] = right_counts
                    offset += len(right_counts)
        self._count_flags(block, counts)
        return counts

    def _count_flags(self, block: SimpleNamespace, counts: np.ndarray) -> None:
        """Fill in ``counts`` for the candidate flags in the block, scanning only their rows."""
        in_range = np.flatnonzero(
            (block.flags[0] <= self.flags) & (self.flags <= block.flags[-1])
        )
        starts = block.flags.searchsorted(self.flags[in_range])
        lengths = block.flags.searchsorted(self.flags[in_range], "right") - starts
        chunk_bounds = np.flatnonzero(np.diff(lengths.cumsum() // ROWS_AT_ONCE)) + 1
        for candidates, chunk_starts, sizes in zip(
            *(np.split(array, chunk_bounds) for array in (in_range, starts, lengths))
        ):
            nodes = self.first_flags.searchsorted(candidates, "right") - 1
            rows = _concat_ranges(chunk_starts, sizes)
            bootstraps = self.factors[nodes].repeat(sizes), self.left_out_folds[
                nodes
            ].repeat(sizes)
            sample_counts = _compute_bootstrap_counts(block, rows, bootstraps)
            for bins, (low, high) in zip(block.bins, self.bounds[nodes].T):
                if (high - low < MAX_BIN_INDEX).any():
                    row_bins = bins.take(rows)
                    sample_counts *= (low.repeat(sizes) <= row_bins) & (
                        row_bins <= high.repeat(sizes)
                    )
            offsets = self.flag_lines[nodes] + candidates - self.first_flags[nodes]
            group_ids = np.arange(len(candidates)).repeat(sizes)
            counts[offsets] = _build_label_histogram(
                group_ids, len(candidates), block.labels.take(rows), sample_counts
            )


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Training configuration for one forest's trees: features, holdout fold and class weights."""

    edges: list[np.ndarray]
    width: int
    left_out_fold: int
    label_weights: np.ndarray
    seed: int

    def _random(self, *place: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed % 2**64, self.left_out_fold + 1, *place]
        )

    def plan(self, tree_index: int, tree: np.ndarray) -> SplitPlan:
        """Return the split plan for the tree's next level, identical on the driver and executors.

        Sampled flags whose value is fixed by a node's ancestors are dropped: they cannot split it.
        """
        rng = self._random(tree_index, len(tree))
        regions = _compute_node_regions(tree, self.edges)
        open_nodes = []
        for node in np.flatnonzero(tree["feature"] == OPEN).tolist():
            sampled_features = np.sort(
                rng.choice(self.width, math.ceil(self.width**0.5), replace=False)
            )
            first_flag = sampled_features.searchsorted(len(self.edges))
            flags = sampled_features[first_flag:].astype(np.int32)
            for flag, is_set in regions[node][2].items():
                flags = flags[:0] if is_set else flags[flags != flag]
            open_nodes.append(
                (node, regions[node], sampled_features[:first_flag].tolist(), flags)
            )
        multiplier = self._random(tree_index, 0).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return (multiplier, self.left_out_fold), open_nodes

    def count(
        self, tree_index: int, tree: np.ndarray, block: SimpleNamespace
    ) -> np.ndarray:
        """Run :meth:`Level.count` for the next level of a single tree."""
        return Level.of([self.plan(tree_index, tree)], self.edges).count(block)

    def _node(self, counts: np.ndarray) -> tuple:
        on_time, late = counts * self.label_weights
        vote = late / (on_time + late) if late else 0.0
        return (OPEN if counts.all() else LEAF, 0, *counts, 0.0, 0.0, vote)

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return the Gini impurity scaled by the total sample weight."""
        on_time, late = (counts * self.label_weights).T
        return 2 * on_time * late / np.maximum(on_time + late, 1e-300)

    def deepen(
        self, tree_index: int, tree: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the tree grown by one level, given :meth:`count` summed over all blocks."""
        (_, open_nodes), tree, children = self.plan(tree_index, tree), tree.copy(), []
        if len(tree) == 1:
            tree[0], counts = self._node(counts[0]), counts[1:]
        for node_index, _, numeric_features, flags in open_nodes:
            node = tree[node_index]
            edges = [self.edges[feature] for feature in numeric_features]
            node["feature"] = LEAF
            features = np.concatenate(
                [*map(np.full, map(len, edges), numeric_features), flags]
            )
            if not len(features):
                continue
            thresholds = np.concatenate([*edges, np.full(len(flags), 0.5)])
            parent = np.array([node["on_time"], node["late"]])
            right = counts[: len(features)]
            counts = counts[len(features) :]
            gains = (
                self._impurity(parent)
                - self._impurity(parent - right)
                - self._impurity(right)
            )
            best = gains.argmax()
            if gains[best] > 1e-12 * parent.sum():
                node["feature"], node["threshold"] = features[best], thresholds[best]
                node["left"], node["gain"] = len(tree) + len(children), gains[best]
                children += [self._node(parent - right[best]), self._node(right[best])]
        return np.concatenate([tree, np.array(children, NODE_DTYPE)])
