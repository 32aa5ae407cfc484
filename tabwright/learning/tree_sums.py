"""Score rows with additive tree ensembles trained on binned features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit

from tabwright.learning.base import Model
from tabwright.learning.bins import Binning, BinnedBlock
from tabwright.learning.examples import Examples, to_list_array
from tabwright.learning.matrices import rebatch
from tabwright.learning.routing import Router
from tabwright.learning.tree_growth import Tree
from tabwright.runtime import distribute_library

SCORING_BATCH_SIZE = 1 << 15
TREES_PER_ROUTER = 100

TreeWithValues = tuple[np.ndarray, int, np.ndarray]
"""A tree's splits, depth and per-node prediction values."""


def bin_features(binning: Binning, features: pa.Array) -> np.ndarray:
    """Bin an Arrow column of ``features``, treating null values as 0."""
    return binning.bins(
        features.flatten().fill_null(0).to_numpy().reshape(len(features), -1)
    )


def map_binned_features(
    binning: Binning, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``func`` to batches of binned ``features`` and return its output rows as an array column."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(
            (pa.record_batch({"features": features}) for features in batches),
            SCORING_BATCH_SIZE,
        ):
            yield to_list_array(func(bin_features(binning, batch["features"])))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the column.
    return arrow_udf(map_batches, "array<double>").asNondeterministic()("features")


def _build_routers(trees: Iterable[TreeWithValues]) -> list[Router]:
    return [
        Router(tree[:2] for tree in batch) for batch in batched(trees, TREES_PER_ROUTER)
    ]


def _running_sums(
    trees: Iterable[TreeWithValues],
    routers: Iterable[Router],
    bins: np.ndarray,
    total: np.ndarray | float = 0.0,
) -> Iterator[np.ndarray]:
    for (_, _, values), route in zip(
        trees, (route for router in routers for route in router.routes(bins))
    ):
        yield (total := total + route.lookup(values))


def add_trees_to_margins(
    blocks: RDD, binning: Binning, trees: Sequence[Tree], values: Sequence[np.ndarray]
) -> RDD:
    """Update each row's margin by adding the ``values`` of the leaves it reaches."""
    ensemble = [
        (tree.forks, tree.depth, node_values)
        for tree, node_values in zip(trees, values, strict=True)
    ]
    routers = _build_routers(ensemble)

    def update_margins(block: BinnedBlock) -> BinnedBlock:
        bins = binning.unbundled(
            block.bundles,
            {feature for router in routers for feature in router.features},
        )
        for margin in _running_sums(ensemble, routers, bins, block.margin):
            block = block._replace(margin=margin)
        return block

    return blocks.map(update_margins) if ensemble else blocks


@dataclass(eq=False)
class AdditiveTreeEnsemble(Model):
    """Trees stored as concatenated ``forks`` and ``values``. ``shapes`` holds each tree's node count and depth."""

    run_lengths: Sequence[int]
    edges: np.ndarray
    shapes: Sequence[Sequence[int]]
    forks: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        binning: Binning,
        trees: Sequence[Tree],
        values: Sequence[np.ndarray],
        **kwargs: object,
    ) -> Self:
        """Build a model from ``trees`` and one array of node ``values`` per tree."""
        shapes = [[len(tree.forks), tree.depth] for tree in trees]
        splits = np.concatenate([t.forks for t in trees])
        return cls(
            binning.run_lengths,
            binning.edges,
            shapes,
            splits,
            np.concatenate(values),
            **kwargs,
        )

    def _trees(self) -> list[TreeWithValues]:
        sizes, depths = zip(*self.shapes)
        starts = np.cumsum(sizes)[:-1]
        return list(
            zip(np.split(self.forks, starts), depths, np.split(self.values, starts))
        )

    def _with_sums(
        self, df: DataFrame, n_trees: Sequence[int], output_col: str
    ) -> DataFrame:
        """Add an array column with the summed predictions of the first n trees, for each n in ``n_trees``."""
        routers = _build_routers(trees := self._trees())

        def compute_staged_sums(bins: np.ndarray) -> np.ndarray:
            stages = enumerate(_running_sums(trees, routers, bins), 1)
            sums = {count: total for count, total in stages if count in n_trees}
            return np.column_stack(
                [sums[count] if count else np.zeros(bins.shape[1]) for count in n_trees]
            )

        distribute_library(df.sparkSession)
        return df.withColumn(
            output_col,
            map_binned_features(
                Binning(self.run_lengths, self.edges), compute_staged_sums
            ),
        )


@dataclass(eq=False)
class BinnedBoostedModel(AdditiveTreeEnsemble):
    """Boosted trees whose leaf ``values`` sum to the log-odds."""

    def _transform(self, df: DataFrame) -> DataFrame:
        margins = self._with_sums(df, [len(self.shapes)], "score")
        return margins.withColumn("score", expr("1 / (1 + exp(-score[0]))"))

    def staged(self, df: DataFrame, n_trees: Sequence[int]) -> DataFrame:
        """Add ``scores``, the predicted probabilities using the first n trees, for each n in ``n_trees``."""
        probabilities = expr("transform(scores, margin -> 1 / (1 + exp(-margin)))")
        return self._with_sums(df, n_trees, "scores").withColumn(
            "scores", probabilities
        )

    def loss_curve(self, examples: Examples) -> DataFrame:
        """Return ``(iteration, n_rows, log_loss)`` on the weighted examples after each tree."""
        binning = Binning(self.run_lengths, self.edges)
        trees = self._trees()
        n_rows = examples.weight()
        routers = _build_routers(trees)

        def compute_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, SCORING_BATCH_SIZE):
                error_sign, weight = (
                    1 - 2 * batch["target"].to_numpy(),
                    batch["weight"].to_numpy(),
                )
                margins = _running_sums(
                    trees, routers, bin_features(binning, batch["features"])
                )
                errors = (margin * error_sign for margin in margins)
                losses = [
                    (
                        (np.maximum(error, 0) + np.log1p(np.exp(-abs(error)))) * weight
                    ).sum()
                    for error in errors
                ]
                yield pa.record_batch(
                    {
                        "iteration": np.arange(len(losses), dtype=np.int32),
                        "loss": losses,
                    }
                )

        distribute_library(examples.rows.sparkSession)
        df = examples.rows.select("target", "weight", "features")
        losses = df.mapInArrow(compute_losses, "iteration int, loss double").groupBy(
            "iteration"
        )
        return losses.agg(
            lit(n_rows).cast("bigint").alias("n_rows"),
            (F.sum("loss") / n_rows).alias("log_loss"),
        )
