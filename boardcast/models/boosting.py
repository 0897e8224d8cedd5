"""Gradient-boosted trees whose cost follows the entries that sparse vectors really have.

MLlib's trainer visits every feature of every row at every level of every tree, although a text has
only a few of the vocabulary's terms. This one grows the same trees, with the same bins, loss and
impurity. A level takes at most one job, which adds up the entries by bin; what is left of a node is
its zeros.
"""

from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.functions.vectors import get_feature_count
from boardcast.models.binning import BIN_SAMPLE_ROWS, to_block_rdd, compute_bin_edges
from boardcast.models.ensembles import (
    BoostedTrees,
    to_mllib_gbt_model,
    sample_rows_for_binning,
)
from boardcast.models.sparse_trees import Bins, Node, group_indices_by_feature
from boardcast.operators.partitioning import block_count

# The blocks' margins are brought up to date after this many trees.
TREES_PER_UPDATE = 10
# Smaller gains, and smaller relative differences between two gains, are rounding errors.
MIN_SPLIT_GAIN = 1e-16
TIE_TOLERANCE = 1e-9


def _select_sparse_entries(rows: DataFrame) -> DataFrame:
    vector = F.unwrap_udt("features")
    return rows.select(
        "is_late", *(vector[name].alias(name) for name in ("indices", "values"))
    )


def _fit_bins(rows: DataFrame, row_count: int, seed: int) -> Bins:
    share = min(BIN_SAMPLE_ROWS / row_count, 1.0)
    drawn = _select_sparse_entries(sample_rows_for_binning(rows, share, seed)).toArrow()
    features, values = (
        drawn[name].combine_chunks().flatten().to_numpy()
        for name in ("indices", "values")
    )
    entries = group_indices_by_feature(features, get_feature_count(rows))
    return Bins.between(
        [compute_bin_edges(values[own], share * row_count) for own in entries]
    )


def _split_node(tree: list[Node], place: int, sums: np.ndarray, bins: Bins) -> None:
    """Give a node the two children that lower its variance most, if any do."""
    node, whole = tree[place], sums[:2, None]
    node.count, node.total, node.squares = sums[:3].tolist()
    running = np.pad(sums[3:].reshape(2, -1).cumsum(axis=1), [(0, 0), (1, 0)])
    at_feature = running[:, bins.first]
    sizes = np.diff(bins.first)
    up_to = running[:, 1:] - at_feature[:, :-1].repeat(sizes, axis=1)
    beyond = at_feature[:, 1:].repeat(sizes, axis=1) - running[:, 1:]
    zero_is_left = np.arange(len(bins.feature)) >= bins.zero.repeat(sizes)
    left = np.where(zero_is_left, whole - beyond, up_to)
    right = np.where(zero_is_left, beyond, whole - up_to)
    gap = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (gap / node.count) ** 2
    if gains.max() > MIN_SPLIT_GAIN:
        best = int(np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE)))
        node.last_left_bin, node.left, node.gain = best, len(tree), float(gains[best])
        for count, total in (left[:, best].tolist(), right[:, best].tolist()):
            tree.append(Node(count, total, total**2 / count))


def _get_node_paths(tree: list[Node]) -> dict[int, tuple]:
    """The turns that lead to each node. Nodes with equal routes hold the same rows in any tree."""
    routes = {0: ()}
    for place, node in enumerate(tree):
        if node.left:
            for right in (False, True):
                routes[node.left + right] = (
                    *routes[place],
                    (node.last_left_bin, right),
                )
    return routes


def _get_recurring_nodes(before: list[Node], last: list[Node], depth: int) -> list[int]:
    """The nodes that had to be added up for the last tree, and for the one before it too."""
    earlier = set(_get_node_paths(before).values())
    summed = {0, *(node.left for node in last)}
    return [
        place
        for place, route in _get_node_paths(last).items()
        if place in summed and len(route) < depth and route in earlier
    ]


def _grow(
    blocks: RDD, shared: Broadcast, trees: list, recent: list, depth: int
) -> list[Node]:
    """The tree that follows ``trees``, whose ``recent`` ones the margins do not hold yet.

    Trees often begin alike. The root's job therefore also adds up the nodes that the last two
    trees share, and a level that turns out to consist of those needs no job of its own.
    """
    tree, known = [Node()], {}

    def add_up(shape: list[Node], nodes: list[int]) -> None:
        def of_block(block) -> np.ndarray:
            bins = Bins(**shared.value)
            return bins.sums(bins.advanced(block, recent), shape, nodes)

        known.update(
            zip(
                map(_get_node_paths(shape).get, nodes), blocks.map(of_block).reduce(add)
            )
        )

    def summed(nodes: list[int]) -> dict[int, np.ndarray]:
        routes = _get_node_paths(tree)
        if missing := [node for node in nodes if routes[node] not in known]:
            add_up(tree, missing)
        return {node: known[routes[node]] for node in nodes}

    if len(trees) >= 2:
        (before, _), (last, _) = trees[-2:]
        add_up(last, _get_recurring_nodes(before, last, depth))
    level = summed([0])
    for levels_left in reversed(range(depth)):
        for place, sums in level.items():
            _split_node(tree, place, sums, Bins(**shared.value))
        parents = {
            tree[place].left: sums for place, sums in level.items() if tree[place].left
        }
        lefts = summed(list(parents) if levels_left else [])
        level = lefts | {left + 1: parents[left] - sums for left, sums in lefts.items()}
    for place, sums in level.items():
        tree[place] = Node(*sums[:3].tolist())
    return tree


def fit_boosted_trees(
    rows: DataFrame,
    row_count: int,
    tree_count: int,
    depth: int,
    learning_rate: float,
    seed: int,
) -> BoostedTrees:
    """Learn ``is_late`` from the sparse ``features`` of rows that are laid out for training."""
    bins = _fit_bins(rows, row_count, seed)
    # Only the arrays are broadcast, since executors need not have this package.
    shared = rows.sparkSession.sparkContext.broadcast(vars(bins))
    blocks = to_block_rdd(
        _select_sparse_entries(rows).coalesce(block_count(row_count)), bins.pack
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    trees, recent = [], []
    try:
        while len(trees) < tree_count:
            if len(recent) == TREES_PER_UPDATE:
                stale = blocks
                blocks = stale.map(
                    lambda block, added=recent: Bins(**shared.value).advanced(
                        block, added
                    )
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
                stale.unpersist()
                recent = []
            tree = _grow(blocks, shared, trees, recent, depth)
            trees.append((tree, learning_rate if trees else 1.0))
            recent.append(trees[-1])
    finally:
        blocks.unpersist()
    return to_mllib_gbt_model(rows.sparkSession, trees, bins)
