"""Route blocks of binned rows through decision trees.

Levels near the root have few nodes, so each node tracks its rows in a bitmask and applies a split with a bitwise AND.
Trees with an identical split share its mask. Only deeper levels use per-row node lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tabwright.learning.bins import MAX_BINS, pick

SPLIT_DTYPE = np.dtype(
    [("feature", np.int32), ("right_bins", np.uint32), ("left", np.int32)]
)
MASKED_LEVELS = 7
# Sized so that a batch stays in the CPU cache from one level to the next.
TRAVERSAL_BATCH_SIZE = 1 << 13


def traverse_tree(
    splits: np.ndarray,
    depth: int,
    bins: np.ndarray,
    rows: np.ndarray | None = None,
    node: np.ndarray | None = None,
) -> np.ndarray:
    """Return the final node index for each of ``rows``, starting from the root or from its entry in ``node``."""
    feature_stride, row_stride = (
        (1, len(bins)) if np.isfortran(bins) else (bins.shape[1], 1)
    )
    offsets = (np.arange(bins.shape[1]) if rows is None else rows) * row_stride
    flat_bins = bins.ravel("A")
    feature_offsets = splits["feature"].astype(np.intp) * feature_stride
    left = splits["left"].astype(np.intp)
    right_bins = splits["right_bins"].copy()
    leaves = np.zeros(len(offsets), np.intp) if node is None else node.astype(np.intp)
    for start in range(0, len(leaves), TRAVERSAL_BATCH_SIZE):
        node = leaves[start : start + TRAVERSAL_BATCH_SIZE]
        batch_offsets = offsets[start : start + TRAVERSAL_BATCH_SIZE]
        for _ in range(depth):
            row_bins = pick(flat_bins, pick(feature_offsets, node) + batch_offsets)
            np.add(pick(left, node), (pick(right_bins, node) >> row_bins) & 1, out=node)
    return leaves


class Route(NamedTuple):
    """Partial traversal of one tree. ``turns`` encodes each row's path, one bit per level, and indexes ``reached``."""

    forks: np.ndarray
    levels_left: int
    bins: np.ndarray
    reached: np.ndarray
    turns: np.ndarray

    def lookup(self, values: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf value for each of ``rows``, given per-node ``values``."""
        paths = self.turns if rows is None else pick(self.turns, rows)
        if not self.levels_left:
            return pick(values[self.reached], paths, 0)
        return pick(
            values,
            traverse_tree(
                self.forks, self.levels_left, self.bins, rows, pick(self.reached, paths)
            ),
            0,
        )


class Router:
    """Routes any number of blocks through a fixed set of trees, each given as a ``(splits, depth)`` pair."""

    def __init__(self, trees: Iterable[tuple[np.ndarray, int]]):
        self._trees = list(trees)
        self._reached = []
        split_keys = []
        for splits, depth in self._trees:
            visited = np.zeros(0, np.intp)
            nodes = np.zeros(1, np.intp)
            for _ in range(min(depth, MASKED_LEVELS)):
                left = splits["left"][nodes].astype(np.intp)
                is_internal = splits["right_bins"][nodes] > 0
                visited = np.concatenate([visited, nodes])
                nodes = np.concatenate([left, left + is_internal])
            self._reached.append(nodes)
            split_keys.append(
                splits["feature"][visited].astype(np.int64) << MAX_BINS
                | splits["right_bins"][visited]
            )
        unique_keys, inverse = np.unique(
            np.concatenate(split_keys), return_inverse=True
        )
        self._n_splits = len(unique_keys)
        self._splits = np.split(inverse, np.cumsum(list(map(len, split_keys)))[:-1])

        # A row goes right if its bin is at or above an odd number of the edges where the split changes direction.
        split_ids, edge = np.nonzero(
            (unique_keys ^ unique_keys << 1)[:, None] >> np.arange(MAX_BINS) & 1
        )
        edge_keys = (unique_keys[split_ids] >> MAX_BINS) * MAX_BINS + edge
        self._edges = [
            (*divmod(key, MAX_BINS), split_ids[edge_keys == key])
            for key in np.unique(edge_keys).tolist()
        ]
        self.features = set(
            np.unique(
                np.concatenate([splits["feature"] for splits, _ in self._trees])
            ).tolist()
        )

    def routes(self, bins: np.ndarray) -> Iterator[Route]:
        """Yield one ``Route`` per tree, reading ``bins`` only for the features in ``self.features``."""
        masks = np.zeros((self._n_splits, (bins.shape[1] + 7) // 8), np.uint8)
        for feature, edge, split_ids in self._edges:
            if (edge_mask := np.packbits(bins[feature] >= edge)).any():
                masks[split_ids] ^= edge_mask
        node_masks = np.empty((1 << (MASKED_LEVELS - 1), masks.shape[1]), np.uint8)
        for (splits, depth), reached, split_ids in zip(
            self._trees, self._reached, self._splits
        ):
            n_levels, paths, node_masks[0] = (
                min(depth, MASKED_LEVELS),
                np.zeros(masks.shape[1], np.uint64),
                255,
            )
            for level in range(n_levels):
                width = 1 << level
                right = pick(masks, split_ids[width - 1 : 2 * width - 1], 0)
                right &= node_masks[:width]
                paths |= (
                    np.unpackbits(np.bitwise_or.reduce(right)).view(np.uint64) << level
                )
                if level + 1 < n_levels:
                    node_masks[:width] ^= right
                    node_masks[width : 2 * width] = right
            yield Route(
                splits,
                depth - n_levels,
                bins,
                reached,
                paths.view(np.uint8)[: bins.shape[1]],
            )
