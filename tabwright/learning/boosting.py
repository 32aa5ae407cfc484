"""Gradient-boosted trees, following Spark ML's algorithm."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.learning.bins import MAX_BINS, get_binned_blocks
from tabwright.learning.examples import Examples
from tabwright.learning.leaves import EnsembleNodes, with_leaf_sums, with_leaf_indices
from tabwright.learning.spark_ml import (
    VECTOR,
    SparkMlLearner,
    SparkMlModel,
    with_vector,
)
from tabwright.learning.tree_growth import TreeGrower
from tabwright.learning.tree_sums import BinnedBoostedModel, add_trees_to_margins
from tabwright.runtime import ScratchTables, create_local_df

# Every scan of the blocks reapplies the trees added since the margins were last checkpointed.
TREES_PER_CHECKPOINT = 6


def with_staged_scores(
    df: DataFrame,
    leaf_offsets: np.ndarray,
    log_odds: np.ndarray,
    n_trees: Sequence[int],
) -> DataFrame:
    """Convert leaf indices to ``scores``: the probability from the first n trees, for each n in ``n_trees``."""
    end_offsets = np.append(leaf_offsets, len(log_odds))[list(n_trees)]
    leaf_values = log_odds[:, None] * (np.arange(len(log_odds))[:, None] < end_offsets)
    margins_df = with_leaf_sums(df, leaf_offsets, leaf_values, "scores").drop(VECTOR)
    return margins_df.withColumn(
        "scores", expr("transform(scores, margin -> 1 / (1 + exp(-margin)))")
    )


@dataclass(eq=False)
class BoostedModel(SparkMlModel):
    """A fitted Spark ML gradient-boosted trees model."""

    def staged(self, df: DataFrame, n_trees: Sequence[int]) -> DataFrame:
        """Add ``scores``, the staged predictions for each tree count in ``n_trees``."""
        nodes = EnsembleNodes.of(df.sparkSession, self.models[0])
        # Spark ML's margin is half the log-odds.
        log_odds = (
            2 * np.array(self.models[0].treeWeights)[nodes.tree] * nodes.prediction
        )[nodes.is_leaf]
        return with_staged_scores(
            with_leaf_indices(with_vector(df), self.models),
            nodes.first_leaves(),
            log_odds,
            n_trees,
        )

    def loss_curve(self, examples: Examples) -> DataFrame:
        """Return ``(iteration, n_rows, log_loss)`` for each boosting iteration, counting every copy of an example."""
        eval_df = examples.copies().withColumnRenamed("features", VECTOR)
        # Spark ML reports the deviance, which is twice the log loss.
        losses = [
            deviance / 2 for deviance in self.models[0].evaluateEachIteration(eval_df)
        ]
        curve = [
            (iteration, examples.weight(), loss)
            for iteration, loss in enumerate(losses)
        ]
        return create_local_df(
            eval_df.sparkSession, curve, "iteration int, n_rows bigint, log_loss double"
        )


@dataclass(frozen=True)
class BoostedTrees(SparkMlLearner):
    """Gradient boosting with log loss. Subsamples rows per tree (``row_share``) and features per node (``feature_share``).

    A tree does not depend on later trees, so candidates that differ only in ``n_trees`` share a single fit.
    """

    n_trees: int = 100
    rate: float = 0.1
    max_depth: int = 3
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 32

    def _tree_settings(self) -> dict[str, object]:
        return {
            "featuresCol": VECTOR,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "maxBins": self.max_bins,
            "seed": self.seed,
        }

    def _uses_blocks(self, examples: Examples) -> bool:
        return super()._uses_blocks(examples) and self.max_bins <= MAX_BINS

    def _fit_blocks(self, examples: Examples) -> BinnedBoostedModel:
        binning, checkpoint = get_binned_blocks(
            examples, self.max_bins, self.max_fit_rows, self.seed
        )
        features_per_node = math.ceil(self.feature_share * examples.width)
        grower = TreeGrower(
            binning,
            self.max_depth,
            self.min_leaf_rows,
            features_per_node,
            self.row_share,
        )
        trees, log_odds, n_checkpointed = [], [], 0
        with ScratchTables(examples.rows.sparkSession) as scratch:
            for seed in (
                np.random.default_rng(self.seed)
                .integers(2**62, size=self.n_trees)
                .tolist()
            ):
                blocks = add_trees_to_margins(
                    checkpoint,
                    binning,
                    trees[n_checkpointed:],
                    log_odds[n_checkpointed:],
                )
                if len(trees) - n_checkpointed == TREES_PER_CHECKPOINT:
                    previous_checkpoint, checkpoint = checkpoint, scratch.checkpointed(
                        blocks
                    )
                    if n_checkpointed:
                        scratch.free(previous_checkpoint)
                    n_checkpointed = len(trees)
                trees += grower.grow(blocks, [seed])
                # Spark ML fits half the log-odds: first to labels of 1 and -1, and then to four times the residuals.
                log_odds.append((8 * self.rate if log_odds else 4) * trees[-1].means())
        return BinnedBoostedModel.of(binning, trees, log_odds)

    def _fit(self, examples: Examples) -> BoostedModel | BinnedBoostedModel:
        if self._uses_blocks(examples):
            return self._fit_blocks(examples)
        booster = GBTClassifier(
            maxIter=self.n_trees, stepSize=self.rate, **self._tree_settings()
        )
        with self._room(examples):
            return BoostedModel([booster.fit(self._rows(examples))])

    def _shared_work(self, held_out: int) -> object:
        return replace(self, n_trees=0), held_out

    @classmethod
    def _score_candidates(
        cls, examples: Examples, candidates: Sequence[BoostedTrees], df: DataFrame
    ) -> DataFrame:
        tree_counts = [booster.n_trees for booster in candidates]
        if len(set(tree_counts)) == 1:
            return super()._score_candidates(examples, candidates, df)
        return (
            replace(candidates[0], n_trees=max(tree_counts))
            .fit(examples)
            .staged(df, tree_counts)
        )
