"""Newton boosting with regularized leaf values, designed for runs with many rounds.

Spark ML's booster has no regularization or leaf limit, and runs one Spark job per level of every tree: 6,000 jobs for
1,000 trees of depth 6. Its forests, however, grow a level of many trees in one job. This module therefore has Spark ML
train the trees for the next rounds as one regression sub-forest (``grove``) on the current residuals. Each round then
sets its leaf values with one Newton step on all rows, from the previous round's margins (Chen and Guestrin 2016).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabwright.learning.base import Model
from tabwright.learning.bins import (
    Binning,
    BinnedBlock,
    get_binned_blocks,
    pick,
    probability,
)
from tabwright.learning.boosting import BoostedTrees, with_staged_scores
from tabwright.learning.categories import (
    get_category_encoded_rows,
    get_one_hot_run_lengths,
    run_lengths,
    with_categories,
)
from tabwright.learning.examples import Examples, to_matrix
from tabwright.learning.leaves import LEAVES_COLUMN, EnsembleNodes, with_leaf_indices
from tabwright.learning.matrices import sum_fixed_point
from tabwright.learning.routing import Router
from tabwright.learning.spark_ml import VECTOR
from tabwright.learning.tree_growth import TreeGrower, Tree
from tabwright.learning.tree_sums import BinnedBoostedModel
from tabwright.runtime import ScratchTables, distribute_library

MIN_HESSIAN = 1e-3
# Larger log-odds would overflow a double when exponentiated.
MAX_LOG_ODDS = 700


@dataclass(eq=False)
class NewtonModel(Model):
    """A boosted model. ``groves`` holds the sub-forests and ``log_odds`` each leaf's contribution, one row per tree."""

    run_lengths: Sequence[int]
    groves: Sequence[RandomForestRegressionModel]
    log_odds: np.ndarray

    def _transform(self, rows: DataFrame) -> DataFrame:
        return (
            self.staged(rows, [len(self.log_odds)])
            .withColumn("score", col("scores")[0])
            .drop("scores")
        )

    def staged(self, rows: DataFrame, n_trees: Sequence[int]) -> DataFrame:
        """Add a ``scores`` array with the staged prediction for each tree count in ``n_trees``."""
        leaf_offsets = np.arange(0, self.log_odds.size, self.log_odds.shape[1])
        return with_staged_scores(
            self._with_leaves(rows), leaf_offsets, self.log_odds.ravel(), n_trees
        )

    def loss_curve(self, examples: Examples) -> DataFrame:
        """Return ``(iteration, n_rows, log_loss)`` on the weighted examples after each tree."""
        log_odds = self.log_odds
        n_rows = examples.weight()

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                loss_sign = 1 - 2 * batch["target"].to_numpy()
                weight = batch["weight"].to_numpy()
                margin, losses = np.zeros(len(batch)), []
                for values, leaf_indices in zip(
                    log_odds, to_matrix(batch[LEAVES_COLUMN]).T
                ):
                    margin += values[leaf_indices]
                    losses.append((np.logaddexp(0, margin * loss_sign) * weight).sum())
                yield pa.record_batch(
                    {
                        "iteration": np.arange(len(losses), dtype=np.int32),
                        "loss": losses,
                    }
                )

        distribute_library(examples.rows.sparkSession)
        leaves_df = self._with_leaves(examples.rows).select(
            "target", "weight", LEAVES_COLUMN
        )
        grouped_losses = leaves_df.mapInArrow(
            sum_losses, "iteration int, loss double"
        ).groupBy("iteration")
        return grouped_losses.agg(
            lit(n_rows).cast("bigint").alias("n_rows"),
            (F.sum("loss") / n_rows).alias("log_loss"),
        )

    def _with_leaves(self, rows: DataFrame) -> DataFrame:
        leaves_df = with_leaf_indices(
            with_categories(rows, self.run_lengths), self.groves
        )
        return leaves_df.withColumn(
            LEAVES_COLUMN, F.slice(LEAVES_COLUMN, 1, len(self.log_odds))
        )


@dataclass(frozen=True)
class NewtonBoosting(BoostedTrees):
    """Log-loss boosting in which each leaf adds ``rate * G / (H + l2)`` to the log-odds.

    G is the sum of the leaf's residuals, soft-thresholded by ``l1``, and H is the sum of its Hessians. A tree that
    exceeds ``max_leaves`` keeps its highest-gain splits, and is no deeper than that many leaves require.

    Splits are chosen for ``trees_per_grove`` rounds at a time, each on its own ``row_share`` sample, using the
    residuals from before the first of them. At 1, every round splits on the latest residuals, as in ``BoostedTrees``.
    """

    max_depth: int | None = 6
    row_share: float = 0.8
    max_leaves: int | None = None
    l1: float = 0.0
    l2: float = 1.0
    trees_per_grove: int = 50
    tolerance: float = 1e-3

    def _tree_settings(self) -> dict[str, object]:
        depth_limits = self.max_depth, self.max_leaves and math.ceil(
            math.log2(self.max_leaves)
        )
        if not any(depth_limits):
            raise ValueError("A boosted tree needs max_depth or max_leaves.")
        # Trees trained on the same rows would be identical, so sample with replacement when the fraction is 1.
        bootstrap = self.row_share == 1 and self.trees_per_grove > 1
        forest_settings = {
            "numTrees": self.trees_per_grove,
            "bootstrap": bootstrap,
            "labelCol": "residual",
        }
        return {
            **super()._tree_settings(),
            **forest_settings,
            "maxDepth": min(filter(None, depth_limits)),
        }

    def _coded_rows(
        self, examples: Examples, scratch: ScratchTables
    ) -> tuple[list[int], DataFrame]:
        """Return the one-hot run lengths and category-encoded rows, materialized because Spark ML rereads them."""
        # Spark ML does not allow a feature to have more categories than there are bins or rows.
        if not examples.exceeds(self.max_fit_rows):
            return get_category_encoded_rows(
                examples, min(self.max_bins, examples.weight()) - 1
            )
        rows = self._rows(examples).select(
            "label", vector_to_array(VECTOR).alias("features")
        )
        lengths = run_lengths(
            rows, examples.width, min(self.max_bins, rows.count()) - 1
        )
        return lengths, scratch.materialize(
            with_categories(rows, lengths).drop("features")
        )

    def _fit_blocks(self, examples: Examples) -> BinnedBoostedModel:
        settings = self._tree_settings()
        trees = []
        log_odds = []
        lengths = get_one_hot_run_lengths(examples, self.max_bins - 1)
        binning, blocks = get_binned_blocks(
            examples,
            self.max_bins,
            self.max_fit_rows,
            self.seed,
            lengths,
            self.trees_per_grove,
        )
        depth = settings["maxDepth"]
        max_features = math.ceil(self.feature_share * len(lengths))
        grower = TreeGrower(
            binning,
            depth,
            self.min_leaf_rows,
            max_features,
            self.row_share,
            settings["bootstrap"],
        )
        shape = math.ceil(self.n_trees / self.trees_per_grove), self.trees_per_grove
        with ScratchTables(examples.rows.sparkSession) as scratch:
            for seeds in (
                np.random.default_rng(self.seed).integers(2**62, size=shape).tolist()
            ):
                subforest, previous_blocks = grower.grow(blocks, seeds), blocks
                values, blocks = self._play_rounds(subforest, binning, blocks, scratch)
                if trees:
                    scratch.free(previous_blocks)
                trees += subforest
                log_odds += values
        return BinnedBoostedModel.of(
            binning, trees[: self.n_trees], log_odds[: self.n_trees]
        )

    def _play_rounds(
        self,
        grove: Sequence[Tree],
        binning: Binning,
        blocks: RDD,
        scratch: ScratchTables,
    ) -> tuple[list[np.ndarray], RDD]:
        """Run a sub-forest's boosting rounds. Return per-node log-odds and checkpointed blocks with updated margins."""
        leaf_maps = [self._kept_nodes(tree.nodes()) for tree in grove]
        shape = len(grove), int(max(map(np.max, leaf_maps))) + 1
        downcast_maps = [
            leaf_map.astype(np.min_scalar_type(shape[1] - 1)) for leaf_map in leaf_maps
        ]
        router = Router((tree.forks, tree.depth) for tree in grove)

        def assign_leaves(block: BinnedBlock) -> tuple[BinnedBlock, list[np.ndarray]]:
            routes = router.routes(binning.unbundled(block.bundles, router.features))
            return block, [
                route.lookup(leaf_map) for route, leaf_map in zip(routes, downcast_maps)
            ]

        def compute_totals(estimate: np.ndarray | None) -> np.ndarray:
            return sum_fixed_point(
                leaves_rdd.map(lambda pair: self._block_totals(*pair, shape, estimate))
            )

        def update_block_margin(
            block: BinnedBlock, leaves: Sequence[np.ndarray]
        ) -> BinnedBlock:
            return block._replace(margin=sum(map(pick, values, leaves), block.margin))

        leaves_rdd = scratch.cached(blocks.map(assign_leaves))
        values = self._settled_values(compute_totals)
        blocks = scratch.checkpointed(
            leaves_rdd.map(lambda pair: update_block_margin(*pair))
        )
        leaves_rdd.unpersist()
        return list(map(np.take, values, leaf_maps)), blocks

    def _fit(self, examples: Examples) -> NewtonModel | BinnedBoostedModel:
        if self._uses_blocks(examples):
            return self._fit_blocks(examples)
        spark = examples.rows.sparkSession
        settings = self._tree_settings()
        subforests = []
        log_odds = []
        distribute_library(spark)
        seeds = np.random.default_rng(self.seed).integers(
            2**62, size=math.ceil(self.n_trees / self.trees_per_grove)
        )
        with self._room(examples), ScratchTables(spark) as scratch:
            lengths, encoded_df = self._coded_rows(examples, scratch)
            rows, previous_df = (
                encoded_df.select("label", VECTOR, lit(0.0).alias("margin")),
                None,
            )
            for seed in seeds.tolist():
                residuals_df = rows.withColumn(
                    "residual", expr("label - 1 / (1 + exp(-margin))")
                )
                subforests.append(
                    RandomForestRegressor(**{**settings, "seed": seed}).fit(
                        residuals_df
                    )
                )
                leaves_df = scratch.materialize(
                    with_leaf_indices(rows, subforests[-1:])
                )
                if previous_df:
                    scratch.free(previous_df)
                values = self._leaf_values(
                    leaves_df,
                    self._kept_leaves(spark, subforests[-1], 1 << settings["maxDepth"]),
                )
                log_odds.append(values)
                rows, previous_df = _update_margins(leaves_df, values), leaves_df
        return NewtonModel(
            lengths, subforests, np.concatenate(log_odds)[: self.n_trees]
        )

    def _kept_leaves(
        self, spark: SparkSession, grove: RandomForestRegressionModel, width: int
    ) -> np.ndarray:
        """Map each tree's original leaves to their leaf indices after pruning to ``max_leaves``."""
        leaf_maps = np.tile(np.arange(width), (self.trees_per_grove, 1))
        if (self.max_leaves or width) >= width or all(
            tree.numNodes < 2 * self.max_leaves for tree in grove.trees
        ):
            return leaf_maps
        nodes = EnsembleNodes.of(spark, grove)
        for tree_index, root in enumerate(nodes.roots()):
            # In pre-order, a node's descendants immediately follow it.
            leaves = np.flatnonzero(nodes.is_leaf & (nodes.tree == tree_index))
            leaf_maps[tree_index, : len(leaves)] = (
                np.searchsorted(self._tips(nodes, root), leaves, "right") - 1
            )
        return leaf_maps

    def _kept_nodes(self, nodes: EnsembleNodes) -> np.ndarray:
        """Map each node of one tree to its leaf index after pruning to ``max_leaves``. Remaining splits map to 0."""
        leaf_map = np.full(len(nodes.left), -1)
        n_leaves = nodes.is_leaf.sum()
        leaves = (
            self._tips(nodes, 0)
            if n_leaves > (self.max_leaves or n_leaves)
            else np.flatnonzero(nodes.is_leaf)
        )
        leaf_map[leaves] = np.arange(len(leaves))
        for split_nodes in nodes.forks_by_depth():
            pruned_nodes = split_nodes[leaf_map[split_nodes] >= 0]
            leaf_map[nodes.left[pruned_nodes]] = leaf_map[nodes.right[pruned_nodes]] = (
                leaf_map[pruned_nodes]
            )
        return np.maximum(leaf_map, 0)

    def _tips(self, nodes: EnsembleNodes, root: int) -> list[int]:
        """Return the nodes that become leaves when a tree is expanded best-first by gain, up to ``max_leaves``."""
        frontier = [(nodes.left[root] < 0, 0.0, root)]
        while len(frontier) < self.max_leaves and not frontier[0][0]:
            parent = heapq.heappop(frontier)[-1]
            for child in (nodes.left[parent], nodes.right[parent]):
                heapq.heappush(
                    frontier,
                    (
                        nodes.left[child] < 0,
                        -nodes.gain[child] * nodes.n_rows[child],
                        child,
                    ),
                )
        return sorted(entry[-1] for entry in frontier)

    def _step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        thresholded_gradient = gradient - np.clip(gradient, -self.l1, self.l1)
        return (
            self.rate
            * thresholded_gradient
            / np.maximum(hessian + self.l2, MIN_HESSIAN)
        )

    def _leaf_values(self, leaves_df: DataFrame, leaf_maps: np.ndarray) -> np.ndarray:
        return np.take_along_axis(
            self._settled_values(partial(self._leaf_totals, leaves_df, leaf_maps)),
            leaf_maps,
            axis=1,
        )

    def _settled_values(
        self, compute_totals: Callable[[np.ndarray | None], np.ndarray]
    ) -> np.ndarray:
        """Iterate a sub-forest's leaf values to within ``tolerance`` of those that one scan per round would give.

        Each scan runs all the rounds with the values from the previous scan. At least one more round converges per
        scan, and usually all of them do within a few scans.
        """
        values = None
        for _ in range(self.trees_per_grove):
            previous_values = values
            values = self._step(*compute_totals(values))
            if (
                previous_values is not None
                and np.abs(values - previous_values).max() <= self.tolerance
            ):
                break
        return values

    def _round_totals(
        self,
        label: np.ndarray,
        margin: np.ndarray | float,
        leaves: Iterable[np.ndarray],
        shape: tuple[int, int],
        estimate: np.ndarray | None,
    ) -> np.ndarray:
        """Compute G and H per tree and leaf. With no ``estimate`` of the leaf values, derive one from these rows."""
        totals, margin, label = (
            np.zeros((2, *shape)),
            margin + np.zeros(len(label)),
            label.astype(float),
        )
        for tree_index, leaf_indices in enumerate(leaves):
            leaf_indices, prob = leaf_indices.astype(np.intp), probability(margin)
            sums = [
                np.bincount(leaf_indices, weights, shape[1])
                for weights in (label - prob, prob * (1 - prob))
            ]
            totals[:, tree_index] = sums
            margin += pick(
                self._step(*sums) if estimate is None else estimate[tree_index],
                leaf_indices,
            )
        return totals

    def _block_totals(
        self,
        block: BinnedBlock,
        leaves: Sequence[np.ndarray],
        shape: tuple[int, int],
        estimate: np.ndarray | None,
    ) -> np.ndarray:
        """Compute ``_round_totals`` by multiplying odds, which takes one exponential per leaf instead of per row."""
        totals = np.zeros((2, *shape))
        label = block.label.astype(float)
        margin_bound = np.abs(block.margin).max()
        odds_against = np.exp(np.minimum(-block.margin, MAX_LOG_ODDS)) + np.zeros(
            len(label)
        )
        for tree_index, leaf_indices in enumerate(leaves):
            leaf_indices = leaf_indices.astype(np.intp)
            prob = odds_against + 1
            np.divide(1, prob, out=prob)
            totals[0, tree_index] = np.bincount(leaf_indices, label - prob, shape[1])
            prob *= 1 - prob
            totals[1, tree_index] = np.bincount(leaf_indices, prob, shape[1])
            values = (
                self._step(*totals[:, tree_index])
                if estimate is None
                else estimate[tree_index]
            )
            if (margin_bound := margin_bound + np.abs(values).max()) > MAX_LOG_ODDS:
                return self._round_totals(
                    block.label, block.margin, leaves, shape, estimate
                )
            odds_against *= pick(np.exp(-values), leaf_indices)
        return totals

    def _leaf_totals(
        self, leaves_df: DataFrame, leaf_maps: np.ndarray, estimate: np.ndarray | None
    ) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((2, *leaf_maps.shape))
            for batch in batches:
                label = batch["label"].to_numpy()
                margin = batch["margin"].to_numpy()
                leaves = map(np.take, leaf_maps, to_matrix(batch[LEAVES_COLUMN]).T)
                totals += self._round_totals(
                    label, margin, leaves, leaf_maps.shape, estimate
                )
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "total": totals.ravel()}
            )

        partials_df = leaves_df.select("label", "margin", LEAVES_COLUMN).mapInArrow(
            aggregate_partition, "cell bigint, total double"
        )
        cell_totals = (
            partials_df.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        return cell_totals["total"].to_numpy().reshape(2, *leaf_maps.shape)


def _update_margins(leaves_df: DataFrame, values: np.ndarray) -> DataFrame:
    """Add each row's leaf values to its ``margin``."""
    # Spark constant-folds this expression, which is much faster to plan than thousands of literals.
    lookup_sql = f"cast(split('{' '.join(map(repr, values.ravel().tolist()))}', ' ') as array<double>)"
    steps_sql = f"transform({LEAVES_COLUMN}, (leaf_no, tree_no) -> {lookup_sql}[tree_no * {values.shape[1]} + leaf_no])"
    return leaves_df.withColumn(
        "margin", expr(f"reduce({steps_sql}, margin, (total, step) -> total + step)")
    ).drop(LEAVES_COLUMN)
