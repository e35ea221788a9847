"""A NumPy random forest regressor for per-symbol datasets of a few dozen rows.

MLlib runs several cluster-wide jobs for each model, which rules out a model per symbol. This module
grows all trees of one or more forests level by level, using vectorized operations.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class TreeLevel(NamedTuple):
    """The nodes of all trees at one depth."""

    tree: np.ndarray
    mean: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left_child: (
        np.ndarray
    )  # Index in the next level (right child is at +1); -1 for a leaf.


Forest = list[TreeLevel]


class TrainingSet(NamedTuple):
    """The features, labels and random number generator for one forest."""

    x: np.ndarray
    y: np.ndarray
    random: np.random.Generator


def fit_forest(
    x: np.ndarray, y: np.ndarray, trees: int, rng: np.random.Generator
) -> Forest:
    """Grow each tree on a bootstrap sample until no node can be split, trying all features."""
    return grow_together([TrainingSet(x, y, rng)], trees)


def grow_together(forests: Sequence[TrainingSet], trees: int) -> Forest:
    """Fit a batch of forests, each exactly as if fitted alone, and return their trees in order.

    Batching amortizes NumPy call overhead, which rivals compute time on one forest's small arrays.
    """
    xs, ys, rngs = zip(*forests)
    x = np.concatenate(xs)
    y = np.concatenate(ys)
    row_counts = np.array([len(forest_y) for forest_y in ys])
    sample_specs = zip(rngs, row_counts, row_counts.cumsum() - row_counts)
    sample_idx = np.concatenate(
        [offset + rng.integers(n, size=trees * n) for rng, n, offset in sample_specs]
    )
    finder = _SplitFinder(x, y, len(sample_idx))

    tree = np.arange(len(forests) * trees)
    size = row_counts.repeat(trees)
    tree_offsets = np.arange(len(forests) + 1) * trees
    levels = []
    while len(tree):
        forest_bounds = tree.searchsorted(tree_offsets)
        node_counts = (forest_bounds[1:] - forest_bounds[:-1]).tolist()
        jitter = np.hstack(
            [rng.random((x.shape[1], n)) for rng, n in zip(rngs, node_counts) if n]
        )

        labels, end = y.take(sample_idx), size.cumsum()
        start = end - size
        mean = np.add.reduceat(labels, start) / size
        label_changes = np.zeros(len(labels), np.intp)
        (labels[1:] != labels[:-1]).cumsum(out=label_changes[1:])
        is_impure = label_changes.take(start) < label_changes.take(end - 1)
        feature = np.zeros_like(tree)
        threshold = np.zeros(len(tree))
        gain = np.zeros(len(tree))
        left_child = np.full(len(tree), -1)
        levels.append(TreeLevel(tree, mean, feature, threshold, gain, left_child))

        # In half of all nodes every label equals the mean. These leaves skip the split search.
        needs_search = is_impure | (labels.take(start) != mean)
        (node,) = needs_search.nonzero()
        if not len(node):
            break
        sample_idx = sample_idx.compress(needs_search.repeat(size))
        size = size.take(node)
        splits = finder.best_cuts(
            sample_idx,
            size,
            node.searchsorted(forest_bounds),
            jitter.take(node, axis=1),
        )
        should_split = (splits.gain >= 0) & is_impure.take(node)
        mean[node], feature[node], threshold[node] = (
            splits.mean,
            splits.feature,
            splits.threshold,
        )
        gain[node] = np.where(should_split, splits.gain, 0.0)

        sample_idx, n_left = splits.drawn, splits.left
        if not should_split.all():
            sample_idx = sample_idx[should_split.repeat(size)]
            node = node[should_split]
            size = size[should_split]
            n_left = n_left[should_split]
        left_child[node] = np.arange(0, 2 * len(node), 2)
        tree = tree.take(node).repeat(2)
        size = (size - n_left).repeat(2)
        size[::2] = n_left
    return levels


class _Splits(NamedTuple):
    """The best split per node. Its first `left` samples in `drawn` go to the left child."""

    mean: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    drawn: np.ndarray


class _SplitFinder:
    """Finds the best splits over the rows of `x`.

    Sort keys pack the node, value rank and row index into the narrowest integer type that fits.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, n_samples: int):
        self.x = x
        self.y = y
        self.bits = (len(y) - 1).bit_length()
        row = x.T.argsort(axis=1)
        feature = np.arange(x.shape[1])[:, None]
        values = x[row, feature]
        rank = np.zeros(row.shape, np.int64)
        rank[:, 1:] = (values[:, :-1] < values[:, 1:]).cumsum(axis=1)
        self.keys = np.empty(
            row.shape, np.int32 if n_samples << 2 * self.bits < 2**31 else np.int64
        )
        self.keys[feature, row] = rank << self.bits | row

    def best_cuts(
        self,
        sample_idx: np.ndarray,
        size: np.ndarray,
        forest_bounds: np.ndarray,
        jitter: np.ndarray,
    ) -> _Splits:
        """Find the split that most reduces each node's squared error.

        `sample_idx` has `size` consecutive rows per node. `forest_bounds` groups nodes by forest.
        """
        nodes = np.arange(len(size))
        positions = np.arange(len(sample_idx))
        end = size.cumsum()
        node, start = nodes.repeat(size), end - size
        sorted_rows, equals_next = self._sorted(sample_idx, node)
        gains = self.y.take(sorted_rows, mode="wrap")
        mean = np.add.reduceat(gains[0], start) / size

        # Deviations from a node's mean sum to zero, so one cumulative sum covers all nodes. It
        # restarts per forest so that rounding errors cannot affect tie-breaking in the next one.
        gains -= mean.take(node)
        for lo, hi in pairwise(np.append(0, end).take(forest_bounds).tolist()):
            forest_gains = gains[:, lo:hi]
            forest_gains.cumsum(axis=1, out=forest_gains)
        n_left = positions - (start - 1.0).take(node)
        n_total = size.astype(float).take(node)
        size_product = n_left * (n_total - n_left)
        size_product[end - 1] = 1
        gains *= gains
        gains *= n_total / size_product

        # Gains sort the same as their int64 bit patterns. Invalid split positions are set to -1.
        gain_bits = gains.view(np.int64)
        gain_bits |= -(equals_next | (n_left == n_total)).view(np.int8)
        max_bits = np.full(jitter.shape, -1, np.int64)
        for feature_max, feature_bits in zip(max_bits, gain_bits):
            np.maximum.at(feature_max, node, feature_bits)
        best_gains = np.where(max_bits == -1, -1.0, max_bits.view(float))
        # Small nodes often split equally well on several features; break those ties randomly.
        feature = (best_gains * (1 + 1e-6 * jitter)).argmax(axis=0)
        gain = best_gains.take(feature * len(nodes) + nodes)
        flat_idx = (feature * len(positions)).take(node) + positions
        (best_positions,) = (gains.take(flat_idx) == gain.take(node)).nonzero()
        split_pos = start.copy()
        np.maximum.at(split_pos, node.take(best_positions), best_positions)

        sample_idx = sorted_rows.take(flat_idx)
        lower = self.x[sample_idx.take(split_pos), feature]
        upper = self.x[sample_idx.take(split_pos + 1), feature]
        threshold = lower / 2 + upper / 2
        np.nextafter(upper, -np.inf, out=threshold, where=threshold >= upper)
        return _Splits(
            mean, feature, threshold, gain, split_pos + 1 - start, sample_idx
        )

    def _sorted(
        self, sample_idx: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort sampled rows by node and value per feature, and flag ties with the next row."""
        keys = self.keys.take(sample_idx, axis=1, mode="wrap")
        keys |= node.astype(keys.dtype) << 2 * self.bits
        keys.sort(axis=1)
        flat_keys = keys.ravel()
        equals_next = np.zeros(keys.size, bool)
        np.less(flat_keys[:-1] ^ flat_keys[1:], 1 << self.bits, out=equals_next[:-1])
        keys &= (1 << self.bits) - 1
        return keys.astype(np.intp), equals_next.reshape(keys.shape)


def predict_per_tree(
    forest: Forest, x: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return each tree's prediction for each row of `x`, optionally truncating trees at `depth`."""
    tree_idx = forest[0].tree[:, None].repeat(len(x), axis=1)
    return predict_by_depth(
        forest, x, tree_idx, [len(forest) if depth is None else depth]
    )[0]


def predict_by_depth(
    forest: Forest, x: np.ndarray, tree_idx: np.ndarray, depths: Sequence[int]
) -> np.ndarray:
    """Predict at each depth with the trees in `tree_idx`, which has one column per row of `x`."""
    node = tree_idx.ravel()
    output_idx = np.arange(tree_idx.size)
    row_offsets = np.tile(np.arange(len(x)) * x.shape[1], len(tree_idx))
    x_flat = x.ravel()
    predictions = np.empty(tree_idx.size)
    by_depth = []
    for level in forest[: max(depths) + 1]:
        predictions[output_idx] = level.mean.take(node)
        by_depth.append(predictions.reshape(tree_idx.shape).copy())
        (non_leaf_idx,) = (level.left_child.take(node) >= 0).nonzero()
        node = node.take(non_leaf_idx)
        output_idx = output_idx.take(non_leaf_idx)
        value = x_flat.take(row_offsets.take(output_idx) + level.feature.take(node))
        node = level.left_child.take(node) + (value > level.threshold.take(node))
    return np.array([by_depth[min(depth, len(by_depth) - 1)] for depth in depths])


def compute_feature_importances(forest: Forest, n_features: int) -> np.ndarray:
    """Return each feature's normalized error reduction, averaged over trees with positive gain."""
    gains = np.zeros((len(forest[0].tree), n_features))
    for level in forest:
        np.add.at(gains, (level.tree, level.feature), level.gain)
    gains = gains[gains.sum(axis=1) > 0]
    return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gains), 1)
