"""NumPy routines that a task runs on one block of rows or one part of a decision tree.

Rows form a matrix of bin indices with a column per feature. A node routes a row to child `next`
if the row's `feature` is at most `bin`, and otherwise to `next + 1`. A leaf's `next` is its class.
"""

import sys
from collections.abc import Iterator
from math import ceil, exp, factorial, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

BIN_COUNT = 32
NODE = np.dtype([("feature", "<i2"), ("bin", "u1"), ("next", "<i4")])
# Sentinel `feature` values: the node is a leaf, or the root of a subtree stored in another part.
LEAF, BRANCH = -1, -2

# Arrays of about these lengths fit in the CPU cache.
_ROWS_PER_STEP = 2**14
_CELLS_PER_STEP = 2**18
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([exp(-1) / factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Pickle this module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Split(NamedTuple):
    """Updated parents and their child leaves, with each child's RNG key, weight and impure flag."""

    parents: np.ndarray
    children: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    mixed: np.ndarray


def bin_edges(values: np.ndarray) -> list[float]:
    """Return thresholds between distinct values that form up to `BIN_COUNT` quantile bins."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > BIN_COUNT:
        cuts = np.searchsorted(
            counts.cumsum(), np.arange(1, BIN_COUNT) * len(values) / BIN_COUNT
        )
        edges = np.unique(edges.take(cuts, mode="clip"))
    return edges.tolist()


def bootstrap_weights(seed: int, tree: int, block: int, row_count: int) -> np.ndarray:
    """Draw a tree's Poisson(1) bootstrap weight for each row in a block."""
    rng = np.random.default_rng([seed % 2**64, tree, block])
    return _POISSON_QUANTILES.take(rng.integers(2**16, size=row_count, dtype=np.uint16))


def root_keys(seed: int, tree_count: int) -> np.ndarray:
    """Derive the RNG key of each tree's root.

    A node's key determines its sampled features and child keys, regardless of which task grows it.
    """
    return _derive_keys(np.array([seed % 2**64], np.uint64), range(tree_count))[0]


def sample_features(keys: np.ndarray, feature_count: int) -> np.ndarray:
    """Sample `ceil(sqrt(feature_count))` candidate features for each node, one column per node."""
    order = np.argsort(_derive_keys(keys, range(2, 2 + feature_count)), axis=1)
    return np.ascontiguousarray(order[:, : ceil(sqrt(feature_count))].T)


def histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    row_nodes: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
    sampled_features: np.ndarray,
    class_count: int,
) -> np.ndarray:
    """Sum the weights of `rows` by sampled feature, bin, class and node (given by `row_nodes`)."""
    node_count = np.intp(sampled_features.shape[1])
    stride = class_count * node_count
    offsets = rows * bins.shape[1]
    cells = classes.take(rows) * node_count + row_nodes
    row_weights = weights.take(rows).astype(float)
    counts = np.empty((len(sampled_features), BIN_COUNT * stride))
    for i, features in enumerate(sampled_features):
        values = bins.take(offsets + features.take(row_nodes))
        counts[i] = np.bincount(
            values * stride + cells, row_weights, BIN_COUNT * stride
        )
    return counts.reshape(len(sampled_features), BIN_COUNT, class_count, node_count)


def split_nodes(
    counts: np.ndarray, sampled_features: np.ndarray, keys: np.ndarray, first_child: int
) -> Split:
    """Split each node on the feature and bin with the lowest Gini impurity, if there is a gain."""
    left = counts.cumsum(axis=1)
    total = left[0, -1]
    right = total - left
    purity = sum(
        np.einsum("fbcn,fbcn->fbn", side, side) / np.maximum(side.sum(axis=2), 1)
        for side in (left, right)
    ).reshape(-1, len(keys))
    split_ids = np.flatnonzero(purity.max(axis=0) > purity[-1] * (1 + 1e-14))
    feature_idx, bin_idx = np.divmod(purity.argmax(axis=0)[split_ids], BIN_COUNT)

    parents = _make_leaves(total.argmax(axis=0))
    parents["feature"][split_ids] = sampled_features[feature_idx, split_ids]
    parents["bin"][split_ids] = bin_idx
    parents["next"][split_ids] = first_child + 2 * np.arange(len(split_ids))
    child_counts = np.hstack(
        [
            left[feature_idx, bin_idx, :, split_ids],
            right[feature_idx, bin_idx, :, split_ids],
        ]
    )
    child_counts = child_counts.reshape(-1, len(total))
    weights = child_counts.sum(axis=1)
    child_keys = _derive_keys(keys[split_ids], range(2)).ravel()
    is_impure = child_counts.max(axis=1) < weights
    return Split(
        parents,
        _make_leaves(child_counts.argmax(axis=1)),
        child_keys,
        weights,
        is_impure,
    )


def grow_branch(
    bins: np.ndarray, classes: np.ndarray, weights: np.ndarray, key: int, max_depth: int
) -> np.ndarray:
    """Fit a subtree of at most `max_depth` (>= 1) levels to the rows and return its nodes."""
    class_count = int(classes.max()) + 1
    feature_count = bins.shape[1]
    nodes = np.zeros(2 * len(bins), NODE)
    node_count = 1
    root_assignments = np.arange(len(bins)), np.zeros(len(bins), np.intp)
    stack = [(1, np.array([0]), np.array([key], np.uint64), *root_assignments)]
    while stack:
        depth, node_ids, keys, rows, row_nodes = stack.pop()
        sampled_features = sample_features(keys, feature_count)
        counts = histograms(
            bins, rows, row_nodes, classes, weights, sampled_features, class_count
        )
        split = split_nodes(counts, sampled_features, keys, node_count)
        child_ids = node_count + np.arange(len(split.children))
        nodes[node_ids], nodes[child_ids] = split.parents, split.children
        node_count += len(child_ids)
        impure = np.flatnonzero(split.mixed)
        if depth == max_depth or not len(impure):
            continue

        features = split.parents["feature"].astype(np.intp)
        child_map = np.full((len(node_ids), 2), -1)
        child_map[features >= 0] = np.where(
            split.mixed, split.mixed.cumsum() - 1, -1
        ).reshape(-1, 2)
        values = bins.take(rows * feature_count + features.take(row_nodes))
        row_nodes = child_map.take(
            2 * row_nodes + (values > split.parents["bin"].take(row_nodes))
        )
        for start, stop in _batch_nodes_by_cost(
            split.weights[impure] + counts[..., 0].size
        ):
            selected = np.flatnonzero((row_nodes >= start) & (row_nodes < stop))
            batch = impure[start:stop]
            assignments = rows.take(selected), row_nodes.take(selected) - start
            stack.append((depth + 1, child_ids[batch], split.keys[batch], *assignments))
    return nodes[:node_count]


def traverse_tree(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the terminal node that each row reaches in this part of a tree."""
    is_internal = nodes["feature"] >= 0
    # Terminal nodes point to themselves, so finished rows only need filtering out periodically.
    features = np.where(is_internal, nodes["feature"], 0).astype(np.intp)
    thresholds = np.where(is_internal, nodes["bin"], BIN_COUNT)
    left_ids = np.where(is_internal, nodes["next"], np.arange(len(nodes)))
    row_nodes = np.zeros(len(bins), np.intp)
    for start in range(0, len(bins) if is_internal[0] else 0, _ROWS_PER_STEP):
        rows = np.arange(start, min(start + _ROWS_PER_STEP, len(bins)))
        while len(rows):
            current = row_nodes.take(rows)
            offsets = rows * bins.shape[1]
            for _ in range(4):
                current = left_ids.take(current) + (
                    bins.take(offsets + features.take(current))
                    > thresholds.take(current)
                )
            row_nodes[rows] = current
            rows = rows.compress(is_internal.take(current))
    return row_nodes


def leaf_votes(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf class plus 1, or 0 if the tree's bootstrap sample was empty."""
    return np.where(nodes["feature"] == LEAF, nodes["next"] + 1, 0).take(
        traverse_tree(nodes, bins)
    )


def rows_by_node(
    nodes: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each terminal node reached in this part of a tree, with the indices of its rows."""
    row_nodes = traverse_tree(nodes, bins)
    order = np.argsort(row_nodes.astype(np.min_scalar_type(len(nodes))), kind="stable")
    sizes = np.bincount(row_nodes)
    ends = sizes.cumsum()
    for node in np.flatnonzero(sizes).tolist():
        yield node, order[ends[node] - sizes[node] : ends[node]]


def _make_leaves(classes: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(classes), NODE)
    leaves["feature"], leaves["next"] = LEAF, classes
    return leaves


def _batch_nodes_by_cost(costs: np.ndarray) -> list[tuple[int, int]]:
    """Return one range of nodes, or two of similar cost if the total exceeds `_CELLS_PER_STEP`."""
    cumulative_costs = costs.cumsum()
    if len(costs) == 1 or cumulative_costs[-1] <= _CELLS_PER_STEP:
        return [(0, len(costs))]
    middle = 1 + int(np.abs(cumulative_costs[:-1] - cumulative_costs[-1] / 2).argmin())
    return [(0, middle), (middle, len(costs))]


def _derive_keys(keys: np.ndarray, indices: range) -> np.ndarray:
    """Return one row per key: the values at `indices` in the SplitMix64 sequence it seeds."""
    state = keys[:, None] + (np.array(indices, np.uint64) + 1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)
