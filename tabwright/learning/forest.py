"""Random forests, with a hyperparameter search that trains each tree only once.

A forest with fewer trees consists of the first sub-forests of a larger one. A tree with a lower depth limit, or a
higher minimum number of rows per split, is a pruned version of the unrestricted tree. Candidates that differ only in
these three hyperparameters are therefore all derived from the largest one.

Deep trees on large datasets do not fit on one machine. Only their top levels are held here; the ``branches`` module
handles the subtrees below them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tabwright.learning.bins import MAX_BINS, Binning, get_binned_blocks
from tabwright.learning.branches import (
    MAX_BRANCH_ROWS,
    CheckpointFn,
    TopTree,
    build_keyed_blocks,
    sum_votes,
    complete_trees,
)
from tabwright.learning.cuts import (
    PruningRule,
    positive_class_fractions,
    find_pruned_leaves,
)
from tabwright.learning.examples import Examples
from tabwright.learning.fit_queue import room_for, run_fits
from tabwright.learning.leaves import EnsembleNodes, with_leaf_sums, with_leaf_indices
from tabwright.learning.matrices import get_scan_task_count
from tabwright.learning.routing import Router
from tabwright.learning.spark_ml import (
    VECTOR,
    SparkMlLearner,
    SparkMlModel,
    with_vector,
)
from tabwright.learning.tree_growth import TOP_TREE_DEPTH, TreeGrower, Tree
from tabwright.learning.tree_sums import AdditiveTreeEnsemble, map_binned_features
from tabwright.runtime import ScratchTables, materialize, union_all

MAX_TREE_DEPTH = 30
TREES_PER_GROVE = 50
# Round scores so that an exact tie does not depend on the order in which the trees are summed.
SCORE_DECIMALS = 12
# Shuffling a row for this many trees takes about as much space as one row cached by Spark ML.
TREES_PER_CACHED_ROW = 15
_ROW_NO = "_row_no"


class _SubForest(NamedTuple):
    number: int
    n_trees: int


@dataclass(eq=False)
class ForestModel(SparkMlModel):
    """A random forest stored as several sub-forests."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        return (
            super()
            ._transform(rows)
            .withColumn("score", F.round("score", SCORE_DECIMALS))
        )

    def importances(self) -> list[float]:
        """Return each feature's normalized Gini importance, averaged over the trees as originally grown."""
        return np.dot(
            self.shares, [model.featureImportances.toArray() for model in self.models]
        ).tolist()


@dataclass(eq=False, kw_only=True)
class PrunedForestModel(ForestModel):
    """A forest with its smallest splits pruned. Each row of ``votes`` is one leaf's contribution to the score."""

    first_leaves: np.ndarray
    votes: np.ndarray

    def _transform(self, rows: DataFrame) -> DataFrame:
        rows = with_leaf_sums(
            with_leaf_indices(with_vector(rows), self.models),
            self.first_leaves,
            self.votes,
            "score",
        )
        return rows.withColumn("score", F.round(col("score")[0], SCORE_DECIMALS)).drop(
            VECTOR
        )


@dataclass(eq=False)
class BinnedForestModel(AdditiveTreeEnsemble):
    """A forest trained on binned features. Each leaf value is that leaf's contribution to the score."""

    gain_shares: Sequence[float]

    def _transform(self, rows: DataFrame) -> DataFrame:
        rows = self._with_sums(rows, [len(self.shapes)], "score")
        return rows.withColumn("score", F.round(col("score")[0], SCORE_DECIMALS))

    def importances(self) -> list[float]:
        """Return each feature's normalized Gini importance, averaged over the trees as originally grown."""
        return list(self.gain_shares)


@dataclass(eq=False)
class DeepForestModel(BinnedForestModel):
    """A forest of top trees, whose ``values`` are unscaled votes, plus a subtree table per sub-forest in ``branches``.

    Scoring joins rows to those tables and materializes the result, so a stream must be scored one batch at a time.
    """

    bunches: np.ndarray
    grove_sizes: Sequence[int]
    branches: Sequence[DataFrame]
    cut: Sequence[int]

    def _transform(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        binning = Binning(self.run_lengths, self.edges)
        rules = [PruningRule(*self.cut)]
        group_ids = np.split(
            self.bunches, np.cumsum([n_nodes for n_nodes, _ in self.shapes])
        )
        top_trees = (
            TopTree(splits, depth, ids, votes[:, None])
            for (splits, depth, votes), ids in zip(self._trees(), group_ids)
        )
        subforests = [
            (list(islice(top_trees, size)), table)
            for size, table in zip(self.grove_sizes, self.branches)
        ]
        keyed_df = materialize(rows.withColumn(_ROW_NO, monotonically_increasing_id()))
        with ScratchTables(spark) as scratch:
            blocks = scratch.materialize(build_keyed_blocks(keyed_df, _ROW_NO, binning))
            vote_dfs = [
                sum_votes(blocks, binning, *subforest, rules, scratch.materialize)
                for subforest in subforests
            ]
            score = expr(
                f"round(sum(votes[0]) / {len(self.shapes)}, {SCORE_DECIMALS}) as score"
            )
            scores_df = materialize(
                union_all(vote_dfs).groupBy(col("key").alias(_ROW_NO)).agg(score)
            )
        return keyed_df.drop("score").join(scores_df, _ROW_NO).drop(_ROW_NO)


@dataclass(frozen=True)
class RandomForest(SparkMlLearner):
    """Bagged decision trees that consider sqrt(n_features) features at each node.

    If ``max_depth`` is unset, Spark ML's limit of 30 applies. Spark ML has no minimum split size, so splits with fewer
    than ``min_split_rows`` rows are pruned after training, which produces the same tree.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    max_bins: int = 32

    def _groves(self) -> list[_SubForest]:
        """Split the forest into independent sub-forests to train in parallel; one fit would leave most cores idle."""
        starts = range(0, self.n_trees, TREES_PER_GROVE)
        return [
            _SubForest(index, min(TREES_PER_GROVE, self.n_trees - start))
            for index, start in enumerate(starts)
        ]

    def _grow(
        self, examples: Examples, subforest: _SubForest
    ) -> RandomForestClassificationModel:
        estimator = RandomForestClassifier(
            featuresCol=VECTOR,
            numTrees=subforest.n_trees,
            maxDepth=self.max_depth or MAX_TREE_DEPTH,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            featureSubsetStrategy="sqrt",
            seed=int(
                np.random.default_rng([self.seed, subforest.number]).integers(2**62)
            ),
            # Avoid shipping the partially built trees with the tasks at every level.
            cacheNodeIds=True,
        )
        with self._room(examples):
            return estimator.fit(self._rows(examples))

    def _uses_blocks(self, examples: Examples) -> bool:
        return super()._uses_blocks(examples) and self.max_bins <= MAX_BINS

    def _uses_branches(self, examples: Examples) -> bool:
        return self._uses_blocks(examples) and self._cut().max_depth > TOP_TREE_DEPTH

    def _blocks(
        self, examples: Examples, subforest: _SubForest
    ) -> tuple[TreeGrower, RDD]:
        binning, blocks = get_binned_blocks(
            examples,
            self.max_bins,
            self.max_fit_rows,
            self.seed,
            trees_at_once=subforest.n_trees,
        )
        limits = (
            self._cut().max_depth,
            self.min_leaf_rows,
            math.ceil(math.sqrt(examples.width)),
        )
        grower = TreeGrower(
            binning,
            *limits,
            with_replacement=True,
            stops_when_pure=True,
            max_branch_rows=MAX_BRANCH_ROWS,
        )
        return grower, blocks

    def _seeds(self, subforest: _SubForest) -> list[int]:
        return (
            np.random.default_rng([self.seed, subforest.number])
            .integers(2**62, size=subforest.n_trees)
            .tolist()
        )

    def _grow_on_blocks(
        self, examples: Examples, subforest: _SubForest
    ) -> tuple[Binning, list[Tree]]:
        grower, blocks = self._blocks(examples, subforest)
        return grower.binning, grower.grow(blocks, self._seeds(subforest))

    @contextmanager
    def _deep_grove(
        self,
        examples: Examples,
        subforest: _SubForest,
        rules: Sequence[PruningRule],
        checkpoint: CheckpointFn,
    ) -> Iterator[tuple[list[TopTree], DataFrame, np.ndarray]]:
        """Train a sub-forest with ``complete_trees``. Large ones queue for shuffle capacity and hold it until exit."""
        spark, seeds, (grower, blocks) = (
            examples.rows.sparkSession,
            self._seeds(subforest),
            self._blocks(examples, subforest),
        )
        trees_by_seed = dict(zip(seeds, grower.grow(blocks, seeds)))
        with room_for(
            spark, examples.weight() * subforest.n_trees // TREES_PER_CACHED_ROW
        ):
            yield complete_trees(
                spark, grower, blocks, trees_by_seed, rules, checkpoint
            )

    def _fit_branches(self, examples: Examples) -> DeepForestModel:
        def fit_subforest(
            subforest: _SubForest,
        ) -> tuple[list[TopTree], DataFrame, np.ndarray]:
            with self._deep_grove(
                examples, subforest, [self._cut()], materialize
            ) as fitted:
                return fitted

        subforests, subtree_tables, gains = zip(
            *run_fits(examples.rows.sparkSession, fit_subforest, self._groves())
        )
        top_trees = [tree for subforest in subforests for tree in subforest]
        importances = sum(
            tree_gains / (tree_gains.sum() or 1) for tree_gains in np.concatenate(gains)
        )
        return DeepForestModel.of(
            self._blocks(examples, self._groves()[0])[0].binning,
            top_trees,
            [tree.votes[:, 0] for tree in top_trees],
            gain_shares=(importances / (importances.sum() or 1)).tolist(),
            bunches=np.concatenate([tree.bunches for tree in top_trees]),
            grove_sizes=list(map(len, subforests)),
            branches=[table.drop("summary") for table in subtree_tables],
            cut=self._cut(),
        )

    def _votes(self, nodes: EnsembleNodes) -> np.ndarray:
        """Return the score contribution of each unpruned leaf, taken from the node that replaces it after pruning."""
        return (
            positive_class_fractions(nodes)[
                find_pruned_leaves(nodes, [self._cut()])[nodes.is_leaf, 0]
            ]
            / self.n_trees
        )

    def _cut(self) -> PruningRule:
        """Return this forest's pruning rule. A node is only split if it has enough rows for two leaves."""
        return PruningRule(
            self.max_depth or MAX_TREE_DEPTH,
            max(self.min_split_rows, 2 * self.min_leaf_rows),
        )

    def _fit_blocks(self, examples: Examples) -> BinnedForestModel:
        subforests = run_fits(
            examples.rows.sparkSession,
            lambda subforest: self._grow_on_blocks(examples, subforest),
            self._groves(),
        )
        trees = [tree for _, subforest in subforests for tree in subforest]
        votes = []
        importances = np.zeros(examples.width)
        for tree in trees:
            nodes = tree.nodes()
            pruned_leaves = find_pruned_leaves(
                nodes, [self._cut(), self._cut()._replace(min_split_rows=0)]
            )
            votes.append(
                positive_class_fractions(nodes)[pruned_leaves[:, 0]] / self.n_trees
            )
            is_split = pruned_leaves[:, 1] < 0
            gains = np.bincount(
                tree.forks["feature"],
                nodes.gain * nodes.n_rows * is_split,
                examples.width,
            )
            importances += gains / (gains.sum() or 1)
        return BinnedForestModel.of(
            subforests[0][0],
            trees,
            votes,
            gain_shares=(importances / (importances.sum() or 1)).tolist(),
        )

    def _fit(self, examples: Examples) -> ForestModel | BinnedForestModel:
        if self._uses_branches(examples):
            return self._fit_branches(examples)
        if self._uses_blocks(examples):
            return self._fit_blocks(examples)
        spark = examples.rows.sparkSession
        subforests = self._groves()
        models = run_fits(
            spark, lambda subforest: self._grow(examples, subforest), subforests
        )
        weights = [subforest.n_trees / self.n_trees for subforest in subforests]
        if self.min_split_rows <= 2 * self.min_leaf_rows:
            return ForestModel(models, weights)
        model_nodes = run_fits(
            spark, lambda model: EnsembleNodes.of(spark, model), models
        )
        votes = [self._votes(nodes) for nodes in model_nodes]
        offsets = np.cumsum([0, *map(len, votes)])
        leaf_offsets = np.concatenate(
            [
                offset + nodes.first_leaves()
                for offset, nodes in zip(offsets, model_nodes)
            ]
        )
        return PrunedForestModel(
            models,
            weights,
            first_leaves=leaf_offsets,
            votes=np.concatenate(votes)[:, None],
        )

    def _shared_work(self, held_out: int) -> object:
        return replace(self, n_trees=0, max_depth=None, min_split_rows=0), held_out

    @classmethod
    def _score_candidates(
        cls, examples: Examples, candidates: Sequence[RandomForest], rows: DataFrame
    ) -> DataFrame:
        """Score all candidates with each sub-forest, then release it so that only running fits hold trees in memory."""
        deepest = max(candidates, key=lambda forest: forest.max_depth or MAX_TREE_DEPTH)
        if deepest._uses_branches(examples):
            return deepest._score_by_branches(examples, candidates, rows)
        spark = rows.sparkSession
        group_cols = rows.drop("features").columns

        def score_subforest(subforest: _SubForest) -> DataFrame:
            if deepest._uses_blocks(examples):
                scores = _subforest_scores(
                    *deepest._grow_on_blocks(examples, subforest), subforest, candidates
                ).alias("scores")
                return scratch.materialize(
                    rows.coalesce(get_scan_task_count(spark, examples.n_rows)).select(
                        *group_cols, scores
                    )
                )
            model = deepest._grow(examples, subforest)
            nodes = EnsembleNodes.of(spark, model)
            votes = np.column_stack(
                [
                    forest._votes(nodes) * (subforest in forest._groves())
                    for forest in candidates
                ]
            )
            scored_df = with_leaf_sums(
                with_leaf_indices(with_vector(rows), [model]),
                nodes.first_leaves(),
                votes,
                "scores",
            )
            return scratch.materialize(scored_df.select(*group_cols, "scores"))

        with ScratchTables(spark) as scratch:
            score_dfs = run_fits(
                spark,
                score_subforest,
                sorted(
                    {
                        subforest
                        for forest in candidates
                        for subforest in forest._groves()
                    }
                ),
            )
            totals = [
                expr(f"round(sum(scores[{index}]), {SCORE_DECIMALS})")
                for index in range(len(candidates))
            ]
            return materialize(
                union_all(score_dfs)
                .groupBy(group_cols)
                .agg(array(*totals).alias("scores"))
            )

    def _score_by_branches(
        self, examples: Examples, candidates: Sequence[RandomForest], rows: DataFrame
    ) -> DataFrame:
        """Implement ``_score_candidates`` with distributed subtrees. This forest must be the deepest candidate."""
        spark = rows.sparkSession
        key = examples.key
        rules = sorted({forest._cut() for forest in candidates})
        subforests = sorted(
            {subforest for forest in candidates for subforest in forest._groves()}
        )
        binning = self._blocks(examples, subforests[0])[0].binning

        def compute_subforest_votes(subforest: _SubForest) -> DataFrame:
            with ScratchTables(spark) as fit_scratch, self._deep_grove(
                examples, subforest, rules, fit_scratch.materialize
            ) as (top_trees, table, _):
                votes_df = sum_votes(
                    blocks, binning, top_trees, table, rules, scratch.materialize
                )
            return votes_df.select(
                col("key").alias(key),
                "votes",
                lit(subforests.index(subforest)).alias("grove_no"),
            )

        def build_score_column(forest: RandomForest) -> Column:
            in_forest = col("grove_no").isin(
                list(map(subforests.index, forest._groves()))
            )
            votes = F.sum(when(in_forest, col("votes")[rules.index(forest._cut())]))
            return F.round(votes / forest.n_trees, SCORE_DECIMALS)

        with ScratchTables(spark) as scratch:
            blocks = scratch.materialize(
                build_keyed_blocks(
                    rows.coalesce(get_scan_task_count(spark, examples.n_rows)),
                    key,
                    binning,
                )
            )
            all_votes_df = union_all(
                run_fits(spark, compute_subforest_votes, subforests)
            )
            scores_df = all_votes_df.groupBy(key).agg(
                array(*map(build_score_column, candidates)).alias("scores")
            )
            return materialize(rows.drop("features").join(scores_df, key))


def _subforest_scores(
    binning: Binning,
    trees: Sequence[Tree],
    subforest: _SubForest,
    candidates: Sequence[RandomForest],
) -> Column:
    """Return a sub-forest's contribution to each candidate's score, summing votes once per distinct pruning rule."""
    rules = sorted({forest._cut() for forest in candidates})
    rule_indices = [rules.index(forest._cut()) for forest in candidates]
    weights = np.array(
        [(subforest in forest._groves()) / forest.n_trees for forest in candidates]
    )
    votes = [
        positive_class_fractions(nodes)[find_pruned_leaves(nodes, rules)]
        for nodes in map(Tree.nodes, trees)
    ]
    router = Router((tree.forks, tree.depth) for tree in trees)

    def compute_scores(bins: np.ndarray) -> np.ndarray:
        return (
            sum(
                route.lookup(tree_votes)
                for route, tree_votes in zip(router.routes(bins), votes)
            ).take(rule_indices, axis=1)
            * weights
        )

    return map_binned_features(binning, compute_scores)
