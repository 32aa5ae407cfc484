"""Lightweight versions of the long-running training jobs, for a first look at new data.

The full jobs take minutes even on a small table, and the largest searches take hours. Each job here wraps the job of
the same name without the ``quick_`` prefix. It fits on the same rows and folds and writes the same files, but uses
fewer trees and search candidates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.boosting import BoostedTrees
from tabwright.learning.forest import RandomForest
from tabwright.learning.network import Network
from tabwright.learning.newton_boosting import NewtonBoosting
from tabwright.learning.search import SearchSpace
from tabwright.plans import holdout, presets, single_models, sweeps, thresholded
from tabwright.sources.tables import Source

BOOSTERS = {
    name: replace(booster, n_trees=30, rate=0.1, trees_per_grove=6)
    for name, booster in presets.BOOSTING_MODELS.items()
}
STACK_BASES = {
    **presets.STACKING_BASE_MODELS,
    "boosting": replace(presets.STACKING_BASE_MODELS["boosting"], n_trees=30, rate=0.2),
    "forest": replace(presets.STACKING_BASE_MODELS["forest"], n_trees=25),
}
FOREST_GRID = SearchSpace(
    RandomForest(n_trees=25), {"max_depth": (6, 10), "min_leaf_rows": (1, 4)}
)

# Quick searches sample this many candidates and override the full search space with these values.
N_SEARCH_CANDIDATES = 3
SEARCH_PARAM_OVERRIDES = {
    BoostedTrees: {"n_trees": (12,), "rate": (0.2, 0.3), "max_depth": (3, 4, 5)},
    NewtonBoosting: {
        "n_trees": (12,),
        "rate": (0.2, 0.3),
        "max_depth": (3, 4),
        "trees_per_grove": (4,),
    },
    RandomForest: {"n_trees": (25,), "max_depth": (6, 10)},
    Network: {"max_iterations": (10, 20)},
}


def _reduce_search_space(space: SearchSpace) -> SearchSpace:
    return replace(
        space,
        values={**space.values, **SEARCH_PARAM_OVERRIDES.get(type(space.base), {})},
        n_draws=N_SEARCH_CANDIDATES,
    )


def reduce_search_spaces(
    search_spaces: Mapping[str, SearchSpace],
) -> dict[str, SearchSpace]:
    """Return the reduced search space for each model family."""
    return {name: _reduce_search_space(space) for name, space in search_spaces.items()}


def quick_training_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training log loss after each of 30 boosted trees of depth 6."""
    return single_models.training_curve(spark, source, BOOSTERS["boost_depth"])


def quick_leaf_boosting_f1_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a submission from 30 boosted trees with at most 31 leaves and at least 20 rows per leaf.

    The decision threshold maximises out-of-fold F1.
    """
    return thresholded.leaf_boosting_f1_submission(
        spark, source, output, BOOSTERS["boost_leaf"]
    )


def quick_sampled_boosting_f1_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a submission from 30 boosted trees of depth 7 with row and feature subsampling.

    The decision threshold maximises out-of-fold F1.
    """
    return thresholded.sampled_boosting_f1_submission(
        spark, source, output, BOOSTERS["boost_sampled"]
    )


def quick_depth_boosting_f1_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a submission and a training curve from 30 boosted trees of depth 6.

    The decision threshold maximises out-of-fold F1.
    """
    return thresholded.depth_boosting_f1_submission(
        spark, source, output, BOOSTERS["boost_depth"]
    )


def quick_three_booster_blend_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a submission that averages the three boosting models, with 30 trees each."""
    return thresholded.three_booster_blend_submission(spark, source, output, BOOSTERS)


def quick_stacking_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a submission that stacks 30 boosted trees, a 25-tree forest and an MLP with a logistic meta-model."""
    return single_models.stacking_submission(spark, source, output, STACK_BASES)


def quick_forest_grid_search(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cross-validate a grid of four 25-tree random forests, and evaluate the best on the holdout set."""
    return holdout.forest_grid_search(spark, source, output, FOREST_GRID)


def quick_tuned_boosting_f1_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run a random search over three 12-tree boosting models, and write a submission from the best by AUC."""
    return thresholded.tuned_boosting_f1_submission(
        spark, source, output, _reduce_search_space(presets.BOOSTING_SEARCH)
    )


def quick_tuned_mlp_f1_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run a random search over three MLPs (at most 20 iterations), and write a submission from the best by AUC."""
    return thresholded.tuned_mlp_f1_submission(
        spark, source, output, _reduce_search_space(presets.MLP_SEARCH)
    )


def quick_two_model_sweep(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tune an MLP and boosted trees on three small candidates each, and write a submission for each model."""
    return sweeps.two_model_sweep(
        spark, source, output, reduce_search_spaces(presets.TWO_MODEL_SEARCH_SPACES)
    )


def quick_four_model_sweep(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tune four model families on three small candidates each, and write their label files."""
    return sweeps.four_model_sweep(
        spark, source, output, reduce_search_spaces(presets.FOUR_MODEL_SEARCH_SPACES)
    )


def quick_four_model_vote_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the quick four-model sweep and combine its label files by majority vote."""
    return sweeps.four_model_vote_submission(
        spark, source, output, reduce_search_spaces(presets.FOUR_MODEL_SEARCH_SPACES)
    )


def quick_six_model_sweep(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tune six model families on three small candidates each, and score the holdout and test sets."""
    return sweeps.six_model_sweep(
        spark, source, output, reduce_search_spaces(presets.SIX_MODEL_SEARCH_SPACES)
    )


def quick_six_model_blend_submissions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the quick six-model sweep and write three blends of its top three models."""
    return sweeps.six_model_blend_submissions(
        spark, source, output, reduce_search_spaces(presets.SIX_MODEL_SEARCH_SPACES)
    )
