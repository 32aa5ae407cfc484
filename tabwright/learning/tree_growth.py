"""Grow trees level-wise on blocks of binned rows, adding one level to many trees per Spark job.

Each task builds histograms of row counts and residual sums per open node, feature and bin. These are merged per tree,
and each node takes the split with the largest variance reduction, which for two classes is also the best by Gini
impurity. This is Spark ML's algorithm. Histograms hold integers, so trees do not depend on how blocks are partitioned.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabwright.learning.bins import (
    CODES_PER_BUNDLE,
    Binning,
    BinnedBlock,
    pick,
    probability,
)
from tabwright.learning.leaves import EnsembleNodes
from tabwright.learning.matrices import batch_by_size
from tabwright.learning.routing import SPLIT_DTYPE, Route, Router, traverse_tree

# Each row adds ONE_ROW plus its fixed-point residual, packing both totals in a double. Exact for COUNTED_AT_ONCE rows.
RESIDUAL_UNITS = 1 << 18
ONE_ROW = 1 << 36
COUNTED_AT_ONCE = 120_000
# Up to this depth, aggregate all features by bundle for each split's smaller child and get its sibling by subtraction.
# Any deeper, (node, code) pairs would outnumber a block's rows, so each node aggregates only its candidate features.
MAX_BUNDLED_DEPTH = 6
# Up to this many nodes across all tasks, merging histograms on the driver is faster than a shuffle.
MAX_COLLECTED_NODES = 8192
# Up to this depth a tree stays small regardless of the row count.
TOP_TREE_DEPTH = 10
SAMPLING_TABLE_SIZE = 1 << 16
LOOKUP_BATCH_SIZE = 1 << 11


class Tree(NamedTuple):
    """Tree nodes in level order, with each node's sampled row count and residual sum.

    A right child is stored directly after its left sibling. A leaf is its own left child and has no ``right_bins``.
    """

    forks: np.ndarray
    n_rows: np.ndarray
    residual: np.ndarray
    depth: int

    def place(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row reaches."""
        return traverse_tree(self.forks, self.depth, bins)

    def means(self) -> np.ndarray:
        """Return each node's mean residual."""
        return self.residual / np.maximum(self.n_rows, 1)

    def gains(self) -> np.ndarray:
        """Return the variance reduction of each node's split, or zero for a leaf."""
        left, means = self.forks["left"], self.means()
        return (pick(means, left) - means) * (
            means - pick(means, left + (self.forks["right_bins"] > 0))
        )

    def nodes(self) -> EnsembleNodes:
        """Convert to ``EnsembleNodes``. ``stats`` holds class counts if the tree was grown from zero margins."""
        first_child = self.forks["left"].astype(np.intp)
        is_internal = self.forks["right_bins"] > 0
        left = is_internal * (first_child + 1) - 1
        right = is_internal * (first_child + 2) - 1
        stats = (self.n_rows / 2 + self.residual * [[-1], [1]]).T
        return EnsembleNodes(
            np.zeros(len(left), int),
            left,
            right,
            self.n_rows,
            self.gains(),
            self.residual > 0,
            stats,
        )


class _Frontier(NamedTuple):
    """Growth state sent to tasks for one tree. ``parents`` holds the parent histograms of the ``counted`` nodes."""

    forks: np.ndarray
    depth: int
    open_nodes: np.ndarray
    counted: np.ndarray
    parents: np.ndarray | None = None


class _Splits(NamedTuple):
    """Selected splits. ``totals`` holds row counts and fixed-point residual sums, alternating left and right child."""

    node: np.ndarray
    feature: np.ndarray
    right_bins: np.ndarray
    totals: np.ndarray
    parents: np.ndarray | None


class HistogramLayout(NamedTuple):
    """Each open node's candidate features and the offsets of their bins in the flattened histogram."""

    features: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, binning: Binning, features: np.ndarray) -> HistogramLayout:
        """Build the layout from a matrix with one row of candidate features per node."""
        sizes = pick(binning.n_bins, features.ravel())
        return cls(features, sizes.cumsum() - sizes, sizes)

    def trials(self) -> np.ndarray:
        """Return each histogram cell's index into the flattened ``features``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def bins(self) -> np.ndarray:
        """Return each histogram cell's bin index."""
        return np.arange(self.sizes.sum()) - np.repeat(self.starts, self.sizes)


@cache
def _build_sample_count_table(share: float, with_replacement: bool) -> np.ndarray:
    """Map each of ``SAMPLING_TABLE_SIZE`` equally likely draws to the number of times a row is sampled."""
    pmf = (
        np.exp(-share) * np.cumprod([1, *(share / np.arange(1, 16))])
        if with_replacement
        else [1 - share]
    )
    return (
        np.cumsum(pmf)
        .searchsorted((np.arange(SAMPLING_TABLE_SIZE) + 0.5) / SAMPLING_TABLE_SIZE)
        .astype(np.uint8)
    )


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees, sampling a ``row_share`` fraction of the rows per tree and ``n_tried`` features per node.

    From ``TOP_TREE_DEPTH`` on, nodes with at most ``max_branch_rows`` rows are deferred to ``branches``.
    """

    binning: Binning
    max_depth: int
    min_leaf_rows: int
    n_tried: int
    row_share: float = 1.0
    with_replacement: bool = False
    stops_when_pure: bool = False
    max_branch_rows: int = 0

    def can_split(
        self, n_rows: np.ndarray, residual: np.ndarray, depth: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each node is eligible for splitting, given its totals and depth."""
        is_allowed = (n_rows >= 2 * self.min_leaf_rows) & (depth < self.max_depth)
        return (
            is_allowed & (2 * np.abs(residual) < n_rows)
            if self.stops_when_pure
            else is_allowed
        )

    def leaves_for_later(
        self, n_rows: np.ndarray, depth: np.ndarray | int
    ) -> np.ndarray:
        """Return whether ``grow`` defers each node, even if it could be split."""
        return (n_rows <= self.max_branch_rows) & (depth >= TOP_TREE_DEPTH)

    def grow(self, blocks: RDD, seeds: Sequence[int]) -> list[Tree]:
        """Fit one tree per seed to the residuals of the blocks' current margins."""
        trees = dict.fromkeys(
            seeds, Tree(np.zeros(1, SPLIT_DTYPE), np.zeros(1, int), np.zeros(1), 0)
        )
        frontiers = {
            seed: _Frontier(tree.forks, 0, np.zeros(1, int), np.zeros(1, int))
            for seed, tree in trees.items()
        }
        while frontiers:
            for seed, (root_totals, splits) in self._next_level(blocks, frontiers):
                if not trees[seed].depth:
                    trees[seed] = trees[seed]._replace(
                        n_rows=root_totals[:1],
                        residual=root_totals[1:] / RESIDUAL_UNITS,
                    )
                trees[seed], frontiers[seed] = self._extended(trees[seed], splits)
            frontiers = {
                seed: frontier
                for seed, frontier in frontiers.items()
                if len(frontier.open_nodes)
            }
        return [trees[seed] for seed in seeds]

    def _next_level(
        self, blocks: RDD, frontiers: Mapping[int, _Frontier]
    ) -> list[tuple[int, tuple[np.ndarray, _Splits]]]:
        n_tasks = blocks.getNumPartitions()
        n_nodes = sum(len(frontier.forks) for frontier in frontiers.values())
        if n_tasks * n_nodes <= MAX_COLLECTED_NODES:
            histograms = blocks.mapPartitions(
                lambda part: self._totals(part, frontiers)
            ).reduceByKeyLocally(operator.add)
            return [
                (seed, self._best_splits(seed, frontiers[seed], totals))
                for seed, totals in histograms.items()
            ]
        broadcast = blocks.context.broadcast(frontiers)
        try:
            histograms = blocks.mapPartitions(
                lambda part: self._totals(part, broadcast.value)
            )
            if n_tasks > 1:
                histograms = histograms.reduceByKey(
                    operator.add, min(n_tasks, len(frontiers)), int
                )
            return histograms.map(
                lambda kv: (
                    kv[0],
                    self._best_splits(kv[0], broadcast.value[kv[0]], kv[1]),
                )
            ).collect()
        finally:
            broadcast.destroy()

    def _extended(self, tree: Tree, splits: _Splits) -> tuple[Tree, _Frontier]:
        n_rows = splits.totals[0]
        residual = splits.totals[1] / RESIDUAL_UNITS
        children = len(tree.forks) + np.arange(len(n_rows))
        nodes = np.concatenate([tree.forks, np.zeros(len(children), SPLIT_DTYPE)])
        depth = tree.depth + 1
        nodes["left"][children], nodes["left"][splits.node] = children, children[::2]
        nodes["feature"][splits.node], nodes["right_bins"][splits.node] = (
            splits.feature,
            splits.right_bins,
        )
        is_open = self.can_split(n_rows, residual, depth) & ~self.leaves_for_later(
            n_rows, depth
        )
        new_tree = Tree(
            nodes,
            np.append(tree.n_rows, n_rows),
            np.append(tree.residual, residual),
            depth,
        )
        counted = (
            children[::2] + (n_rows[1::2] < n_rows[::2])
            if depth <= MAX_BUNDLED_DEPTH
            else children[is_open]
        )
        return new_tree, _Frontier(
            nodes, depth, children[is_open], counted, splits.parents
        )

    def _cells(self, seed: int, frontier: _Frontier) -> HistogramLayout:
        draws = np.random.default_rng([seed, frontier.depth]).random(
            (len(frontier.open_nodes), len(self.binning.edges))
        )
        return HistogramLayout.of(
            self.binning, np.sort(draws.argsort(axis=1)[:, : self.n_tried], axis=1)
        )

    def _totals(
        self, blocks: Iterable[BinnedBlock], frontiers: Mapping[int, _Frontier]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Build each tree's histograms of sampled row counts and fixed-point residual sums."""
        depth = next(iter(frontiers.values())).depth
        totals = {}
        router = Router((frontier.forks, depth) for frontier in frontiers.values())
        unbundlers = self.binning.unbundlers() if depth <= MAX_BUNDLED_DEPTH else None
        layouts = (
            None
            if unbundlers
            else {
                seed: self._cells(seed, frontier)
                for seed, frontier in frontiers.items()
            }
        )
        # Roots that sample most rows share one histogram of all rows, and each subtracts its out-of-bag rows.
        is_shared = (
            not depth
            and not self.with_replacement
            and len(frontiers) * (2 * self.row_share - 1) >= 1
        )
        for batch in batch_by_size(
            blocks, lambda block: len(block.label), COUNTED_AT_ONCE
        ):
            residuals = np.concatenate(
                [block.label - probability(block.margin) for block in batch]
            )
            packed_stats = ONE_ROW + np.rint(residuals * RESIDUAL_UNITS)
            bundles = np.concatenate([block.bundles for block in batch])
            bins = self.binning.unbundled(
                bundles, router.features if unbundlers else None
            )
            # Row-major order is fastest when each node reads different features.
            row_major = None if unbundlers else bins.T.copy()
            full_sums = (
                _build_root_histogram(bundles, packed_stats, unbundlers)
                if is_shared
                else None
            )
            for (seed, frontier), route in zip(frontiers.items(), router.routes(bins)):
                if is_shared:
                    rows = np.flatnonzero(~self._draws(batch, seed)[0])
                    sums = full_sums - _build_root_histogram(
                        pick(bundles, rows, 0), pick(packed_stats, rows), unbundlers
                    )
                elif unbundlers:
                    rows, node, weights = self._counted_rows(
                        batch, seed, frontier, route, packed_stats
                    )
                    sums = _build_histograms_by_bundle(
                        pick(bundles, rows, 0),
                        node,
                        weights,
                        len(frontier.counted),
                        unbundlers,
                    )
                else:
                    rows, node, weights = self._counted_rows(
                        batch,
                        seed,
                        frontier,
                        route._replace(bins=row_major.T),
                        packed_stats,
                    )
                    sums = build_histograms_by_feature(
                        row_major, rows, node, weights, layouts[seed]
                    )
                n_rows = np.rint(sums / ONE_ROW)
                totals[seed] = totals.get(seed, 0) + np.array(
                    [n_rows, sums - n_rows * ONE_ROW], np.int64
                )
        return iter(totals.items())

    def _draws(
        self, blocks: Sequence[BinnedBlock], seed: int
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return a tree's mask of sampled rows and the random draws that determine their sample counts."""
        if not self.with_replacement and self.row_share >= 1:
            return np.ones(sum(len(block.label) for block in blocks), bool), None
        raw = (
            np.random.SFC64([seed, *block.place]).random_raw(len(block.label) // 4 + 1)
            for block in blocks
        )
        draws = np.concatenate(
            [bits.view("<u2")[: len(block.label)] for bits, block in zip(raw, blocks)]
        )
        return (
            draws
            >= int(
                _build_sample_count_table(
                    self.row_share, self.with_replacement
                ).searchsorted(np.uint8(1))
            ),
            draws,
        )

    def _counted_rows(
        self,
        blocks: Sequence[BinnedBlock],
        seed: int,
        frontier: _Frontier,
        route: Route,
        packed_stats: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the sampled rows that reach a counted node, their indices into ``counted`` and histogram weights."""
        rows, node, sample_counts = self.drawn_rows(
            blocks, seed, route, frontier.counted
        )
        return rows, node, pick(packed_stats, rows) * sample_counts

    def drawn_rows(
        self, blocks: Sequence[BinnedBlock], seed: int, route: Route, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        """Return the sampled rows that reach one of ``nodes``, their indices into ``nodes`` and sample counts."""
        node_indices, (is_sampled, draws) = np.full(len(route.forks), -1), self._draws(
            blocks, seed
        )
        node_indices[nodes] = np.arange(len(nodes))
        if route.levels_left:
            rows = np.flatnonzero(is_sampled)
            node = route.lookup(node_indices, rows)
            rows, node = rows[node >= 0], node[node >= 0]
        else:
            rows = np.flatnonzero(is_sampled & route.lookup(node_indices >= 0))
            node = route.lookup(node_indices, rows)
        return (
            rows,
            node,
            (
                pick(_build_sample_count_table(self.row_share, True), pick(draws, rows))
                if self.with_replacement
                else 1
            ),
        )

    def _best_splits(
        self, seed: int, frontier: _Frontier, totals: np.ndarray
    ) -> tuple[np.ndarray, _Splits]:
        """Return the first open node's totals and the best split for each open node with a positive gain."""
        layout = self._cells(seed, frontier)
        is_categorical = np.array(self.binning.run_lengths) > 1
        candidate = layout.trials()
        bins = layout.bins()
        n_bins = self.binning.n_bins
        if frontier.depth <= MAX_BUNDLED_DEPTH:
            by_node = _derive_sibling_histograms(
                frontier, totals.reshape(2, len(frontier.counted), -1)
            )
            starts = (n_bins.cumsum() - n_bins)[layout.features.ravel()]
            starts += np.arange(len(starts)) // layout.features.shape[1] * n_bins.sum()
            totals = by_node.reshape(2, -1).take(starts[candidate] + bins, axis=1)
        if is_categorical.any():
            # The optimal categorical split is a threshold on the categories sorted by mean residual.
            cat_cells = np.flatnonzero(
                np.repeat(is_categorical[layout.features.ravel()], layout.sizes)
            )
            n_rows, residual = totals.take(cat_cells, axis=1)
            means = np.where(n_rows > 0, residual / np.maximum(n_rows, 1), np.inf)
            order = np.arange(len(bins))
            order[cat_cells] = cat_cells[
                np.lexsort(
                    (
                        means,
                        candidate[cat_cells].astype(
                            np.min_scalar_type(len(layout.sizes))
                        ),
                    )
                )
            ]
            totals = totals.take(order, axis=1)
            bins = bins[order]
        bits = (1 << bins).cumsum()
        end_bits = bits[layout.starts + layout.sizes - 1]
        feature_totals = np.add.reduceat(totals, layout.starts, axis=1)

        nonempty = np.flatnonzero(totals[0])
        candidate = candidate[nonempty]
        prefix_sums = feature_totals.cumsum(axis=1) - feature_totals
        left = totals.take(nonempty, axis=1).cumsum(axis=1) - prefix_sums.take(
            candidate, axis=1
        )
        right = feature_totals.take(candidate, axis=1) - left
        node = candidate // layout.features.shape[1]
        gain = (left[1] / left[0] - right[1] / np.maximum(right[0], 1)) ** 2 * (
            left[0] * right[0].astype(float)
        )
        gain *= (np.minimum(left[0], right[0]) >= self.min_leaf_rows) & (
            frontier.depth < self.max_depth
        )
        max_gain = np.zeros(len(frontier.open_nodes))
        np.maximum.at(max_gain, node, gain)
        best = np.flatnonzero((gain == max_gain[node]) & (gain > 0))
        best = best[np.diff(node[best], prepend=-1) > 0]

        child_totals = np.stack([left[:, best], right[:, best]], axis=2).reshape(
            2, 2 * len(best)
        )
        feature = layout.features.ravel()[candidate[best]]
        right_bins = end_bits[candidate[best]] - bits[nonempty[best]]
        parents = (
            by_node[:, node[best]]
            if frontier.depth < min(MAX_BUNDLED_DEPTH, self.max_depth - 1)
            else None
        )
        return feature_totals[:, 0].copy(), _Splits(
            frontier.open_nodes[node[best]], feature, right_bins, child_totals, parents
        )


def _derive_sibling_histograms(frontier: _Frontier, totals: np.ndarray) -> np.ndarray:
    """Return the open nodes' histograms, deriving uncounted ones as the parent minus the counted sibling."""
    if frontier.parents is None:
        return totals
    parent_index = (frontier.open_nodes - len(frontier.forks)) // 2 + len(
        frontier.counted
    )
    is_counted = frontier.counted[parent_index] == frontier.open_nodes
    child_histograms = np.concatenate([frontier.parents - totals, totals], axis=1)
    return child_histograms.take(
        parent_index + is_counted * len(frontier.counted), axis=1
    )


def _build_root_histogram(
    bundles: np.ndarray, weights: np.ndarray, unbundlers: Sequence[tuple]
) -> np.ndarray:
    return _build_histograms_by_bundle(
        bundles, np.zeros(len(weights), np.intp), weights, 1, unbundlers
    )


def _build_histograms_by_bundle(
    bundles: np.ndarray,
    node: np.ndarray,
    weights: np.ndarray,
    n_nodes: int,
    unbundlers: Sequence[tuple],
) -> np.ndarray:
    sums = np.zeros((n_nodes, sum(len(cells) for cells, _ in unbundlers)))
    indices = (node * CODES_PER_BUNDLE).astype("<i8", copy=False)
    lowest_bytes = indices.view(np.uint8)[:: indices.itemsize]
    for codes, (cells, code_to_cells) in zip(bundles.T, unbundlers):
        lowest_bytes[:] = codes
        by_code = np.bincount(indices, weights, n_nodes * CODES_PER_BUNDLE)
        sums[:, cells] = (
            by_code.reshape(n_nodes, CODES_PER_BUNDLE)[:, : len(code_to_cells)]
            @ code_to_cells
        )
    return sums.ravel()


def build_histograms_by_feature(
    row_major_bins: np.ndarray,
    rows: np.ndarray,
    node: np.ndarray,
    weights: np.ndarray,
    layout: HistogramLayout,
) -> np.ndarray:
    """Sum the ``weights`` of ``rows`` by node, candidate feature and bin."""
    sums = np.zeros(layout.sizes.sum(), weights.dtype)
    n_candidates = layout.features.shape[1]
    for start in range(0, len(rows), LOOKUP_BATCH_SIZE):
        batch = slice(start, start + LOOKUP_BATCH_SIZE)
        offsets = pick(layout.features, node[batch], 0).ravel()
        offsets += (rows[batch] * row_major_bins.shape[1]).repeat(n_candidates)
        cell_indices = pick(
            layout.starts.reshape(-1, n_candidates), node[batch], 0
        ).ravel()
        cell_indices += pick(row_major_bins, offsets)
        np.add.at(sums, cell_indices, weights[batch].repeat(n_candidates))
    return sums
