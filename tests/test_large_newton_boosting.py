"""Regularised Newton boosting on blocks of binned rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator

from tabwright.learning import matrices
from tabwright.learning.bins import Binning
from tabwright.learning.tree_growth import traverse_tree
from tests.helpers import to_feature_matrix
from tests.test_learners import TRAIN, create_examples, predict_scores
from tests.test_newton_boosting import BOOSTER


@pytest.fixture(autouse=True)
def without_estimators(use_blocks, monkeypatch):
    use_blocks()
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda *_: pytest.fail("A large fit went through Spark ML's rows."),
    )


def get_tree_leaves(model):
    bins = Binning(model.run_lengths, model.edges).bins(to_feature_matrix(TRAIN))
    return [
        (traverse_tree(splits, depth, bins), values)
        for splits, depth, values in model._trees()
    ]


def test_trees_respect_max_leaves_and_min_leaf_rows(spark):
    booster = replace(
        BOOSTER, n_trees=8, max_depth=None, max_leaves=9, min_leaf_rows=30, l1=0
    )
    tree_leaves = get_tree_leaves(booster.fit(create_examples(spark, TRAIN)))
    assert max(len(set(leaf_indices)) for leaf_indices, _ in tree_leaves) > 9
    for leaf_indices, leaf_values in tree_leaves:
        leaf_sizes = TRAIN.weight.groupby(leaf_values[leaf_indices]).sum()
        assert (
            len(leaf_sizes) == min(9, len(set(leaf_indices))) and leaf_sizes.min() >= 30
        )


def test_model_is_independent_of_held_out_rows_and_task_count(spark, monkeypatch):
    booster = replace(BOOSTER, n_trees=4, max_depth=2, trees_per_grove=2)
    is_held_out = TRAIN.fold.to_numpy() == 0
    baseline_model = booster.fit(create_examples(spark, TRAIN).without_fold(0))
    monkeypatch.setattr(matrices, "MIN_ROWS_PER_SCAN", 10**6)
    features = (to_feature_matrix(TRAIN) + is_held_out[:, None]).tolist()
    perturbed_train = TRAIN.assign(
        target=TRAIN.target ^ is_held_out.astype(int), features=features
    )
    refit_model = booster.fit(
        create_examples(spark, perturbed_train[::-1]).without_fold(0)
    )
    assert np.array_equal(
        predict_scores(spark, baseline_model), predict_scores(spark, refit_model)
    )
