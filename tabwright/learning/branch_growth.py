"""Local training of classification subtrees, within the task that receives the rows of their root nodes."""

from __future__ import annotations

import numpy as np

from tabwright.learning.bins import pick
from tabwright.learning.routing import SPLIT_DTYPE
from tabwright.learning.tree_growth import (
    HistogramLayout,
    TreeGrower,
    Tree,
    build_histograms_by_feature,
)

# A packed total stores the positive count in this many low bits, and the row count in the bits above.
POSITIVE_BITS = 28
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def _unpack_counts(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return totals >> POSITIVE_BITS, totals & (1 << POSITIVE_BITS) - 1


def _draws(seeds: np.ndarray, positions: range) -> np.ndarray:
    """Return the values at ``positions`` in each seed's SplitMix64 sequence, one column per seed."""
    state = seeds + np.array(positions, np.uint64)[:, None] * _GOLDEN_GAMMA
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return state ^ state >> 31


def sample_features(seeds: np.ndarray, n_features: int, sample_size: int) -> np.ndarray:
    """Sample features uniformly without replacement (Floyd's algorithm), returning one row per seed."""
    sampled = _draws(seeds, range(3, 3 + sample_size)) >> 32
    for i, upper_bound in enumerate(range(n_features - sample_size, n_features)):
        feature = sampled[i] * (upper_bound + 1) >> 32
        sampled[i] = np.where(
            (sampled[:i] == feature).any(axis=0), upper_bound, feature
        )
    return sampled.T.astype(np.intp, "C")


def _find_best_splits(
    hist: np.ndarray, layout: HistogramLayout, totals: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Find the best split for each node that has one with positive gain.

    Returns each split's flat index into ``layout.features``, its last left bin and its left child's packed total.
    """
    features_per_node = layout.features.shape[1]
    nonempty_bins = np.flatnonzero(hist != 0)
    candidate = pick(layout.trials(), nonempty_bins)
    candidate_totals = totals.repeat(features_per_node)
    left = pick(hist, nonempty_bins).cumsum() - pick(
        candidate_totals.cumsum() - candidate_totals, candidate
    )
    right = pick(candidate_totals, candidate) - left
    valid_splits = np.flatnonzero(
        np.minimum(left, right) >= max(min_leaf_rows, 1) << POSITIVE_BITS
    )
    n_left, positive_left = (
        counts.astype(float) for counts in _unpack_counts(pick(left, valid_splits))
    )
    n_right, positive_right = (
        counts.astype(float) for counts in _unpack_counts(pick(right, valid_splits))
    )
    gain = (positive_left * n_right - positive_right * n_left) ** 2 / (n_left * n_right)
    node = pick(candidate, valid_splits) // features_per_node
    max_gain = np.zeros(len(totals))
    np.maximum.at(max_gain, node, gain)
    best = np.flatnonzero((gain == pick(max_gain, node)) & (gain > 0))
    best = valid_splits[best[np.diff(node[best], prepend=-1) > 0]]
    return (
        candidate[best],
        nonempty_bins[best] - layout.starts[candidate[best]],
        left[best],
    )


def grow_subtrees(
    grower: TreeGrower,
    seeds: np.ndarray,
    depths: np.ndarray,
    binned_rows: np.ndarray,
    samples: np.ndarray,
) -> Tree:
    """Grow subtrees from roots at the given ``depths`` and return them as one ``Tree``, with all roots stored first.

    ``samples`` holds each row's ``root``, ``label`` and sample count (``times``). Each node samples features with a seed
    derived from its parent's, so a subtree's splits are independent of the other subtrees and of the depth limit.
    """
    node = samples["root"].astype(np.intp)
    rows = np.arange(len(samples))
    counts = samples["times"].astype(np.int64)
    weights = counts << POSITIVE_BITS | counts * samples["label"]
    totals = np.zeros(len(seeds), np.int64)
    np.add.at(totals, node, weights)
    levels = []
    n_nodes = 0
    n_features = binned_rows.shape[1]
    while len(totals):
        splits = np.zeros(len(totals), SPLIT_DTYPE)
        splits["left"], n_nodes = n_nodes + np.arange(len(totals)), n_nodes + len(
            totals
        )
        levels.append((splits, totals))
        n_rows, n_positive = _unpack_counts(totals)
        active_nodes = np.flatnonzero(
            grower.can_split(n_rows, n_positive - n_rows / 2, depths)
        )
        active_index = np.full(len(totals) + 1, -1)
        active_index[active_nodes] = np.arange(len(active_nodes))
        node = pick(active_index, node)
        active_rows = np.flatnonzero(node >= 0)
        node = pick(node, active_rows)
        rows = pick(rows, active_rows)
        weights = pick(weights, active_rows)

        layout = HistogramLayout.of(
            grower.binning,
            sample_features(seeds[active_nodes], n_features, grower.n_tried),
        )
        hist = build_histograms_by_feature(binned_rows, rows, node, weights, layout)
        candidate, last_left_bin, left_totals = _find_best_splits(
            hist, layout, totals[active_nodes], grower.min_leaf_rows
        )
        split_nodes = candidate // grower.n_tried
        feature = pick(layout.features, candidate)
        parents = active_nodes[split_nodes]
        splits["feature"][parents], splits["left"][parents] = (
            feature,
            n_nodes + 2 * np.arange(len(split_nodes)),
        )
        splits["right_bins"][parents] = (1 << layout.sizes[candidate]) - (
            2 << last_left_bin
        )

        # Rows of unsplit nodes get a sentinel index past the last child and are dropped at the next level.
        left_child = np.full(len(active_nodes), 2 * len(split_nodes))
        left_child[split_nodes] = 2 * np.arange(len(split_nodes))
        row_bin = pick(
            binned_rows,
            rows * n_features
            + pick(splits["feature"][active_nodes].astype(np.intp), node),
        )
        node = pick(left_child, node) + (
            pick(splits["right_bins"][active_nodes], node) >> row_bin & 1
        )
        totals = np.column_stack([left_totals, totals[parents] - left_totals]).ravel()
        seeds = _draws(seeds[parents], range(1, 3)).T.ravel()
        depths = (depths[parents] + 1).repeat(2)
    splits, totals = map(np.concatenate, zip(*levels))
    n_rows, n_positive = _unpack_counts(totals)
    return Tree(splits, n_rows, n_positive - n_rows / 2, len(levels) - 1)
