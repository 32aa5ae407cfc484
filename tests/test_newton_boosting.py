"""Test boosting with regularised leaf values against a reference that runs one iteration at a time."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tabwright.learning.categories import run_lengths, with_categories
from tabwright.learning.leaves import LEAVES_COLUMN
from tabwright.learning.newton_boosting import NewtonBoosting
from tabwright.runtime import create_local_df
from tests.test_learners import (
    TRAIN,
    UNSEEN,
    generate_rows,
    create_examples,
    predict_scores,
)

BOOSTER = NewtonBoosting(
    n_trees=20, rate=0.2, max_depth=4, min_leaf_rows=10, l1=0.5, l2=3, trees_per_grove=8
)


def get_leaf_indices(model, examples):
    return np.stack(
        model._with_leaves(examples.rows)
        .select("id", LEAVES_COLUMN)
        .toPandas()
        .sort_values("id")[LEAVES_COLUMN]
    )


@pytest.mark.parametrize("n_rows", [3000, 20_000], ids=["one task", "several tasks"])
def test_each_iteration_takes_regularised_newton_step(spark, n_rows):
    train = generate_rows(n_rows, seed=4)
    examples = create_examples(spark, train)
    model = replace(BOOSTER, tolerance=0).fit(examples)
    margin, losses = np.zeros(n_rows), []
    for leaf_indices in get_leaf_indices(model, examples).T:
        probability = 1 / (1 + np.exp(-margin))
        gradient = np.bincount(
            leaf_indices, train.weight * (train.target - probability)
        )
        hessian = np.bincount(
            leaf_indices, train.weight * probability * (1 - probability)
        )
        margin += (
            0.2 * np.sign(gradient) * np.maximum(abs(gradient) - 0.5, 0) / (hessian + 3)
        )[leaf_indices]
        losses.append(
            np.average(
                np.log1p(np.exp(np.where(train.target, -margin, margin))),
                weights=train.weight,
            )
        )

    assert predict_scores(spark, model, train) == pytest.approx(
        1 / (1 + np.exp(-margin))
    )
    assert predict_scores(spark, BOOSTER.fit(examples)).mean() == pytest.approx(
        predict_scores(spark, model).mean(), abs=0.01
    )
    curve = model.loss_curve(examples).toPandas().sort_values("iteration")
    assert list(curve.iteration) == list(range(20)) and set(curve.n_rows) == {
        train.weight.sum()
    }
    assert (
        list(curve.log_loss) == pytest.approx(losses)
        and curve.log_loss.is_monotonic_decreasing
    )


def test_trees_respect_max_leaves_and_min_leaf_rows(spark):
    examples = create_examples(spark, TRAIN)
    model = replace(
        BOOSTER, n_trees=8, max_depth=None, max_leaves=9, min_leaf_rows=30, l1=0
    ).fit(examples)
    tree_leaves = get_leaf_indices(model, examples).T
    assert max(len(set(leaf_indices)) for leaf_indices in tree_leaves) > 9
    for leaf_values, leaf_indices in zip(model.log_odds, tree_leaves):
        leaf_sizes = TRAIN.weight.groupby(leaf_values[leaf_indices]).sum()
        assert (
            len(leaf_sizes) == min(9, len(set(leaf_indices))) and leaf_sizes.min() >= 30
        )


def test_batched_and_sequential_split_selection_have_similar_accuracy(spark):
    examples = create_examples(spark, TRAIN)
    booster = replace(BOOSTER, n_trees=24, max_depth=6)
    batched, sequential = (
        replace(booster, trees_per_grove=size).fit(examples) for size in (6, 1)
    )
    accuracies = [
        ((predict_scores(spark, model) > 0.5) == UNSEEN.target).mean()
        for model in (batched, sequential)
    ]
    assert accuracies[0] > max(0.88, accuracies[1] - 0.02)


def test_only_mutually_exclusive_indicators_are_bundled(spark):
    values = [
        [0.5, 1, 0, 0, 1, 0, 2],
        [1, 0, 1, 0, 0, 1, 0],
        [0, 0, 0, 1, 1, 0, 1],
        [None, 0, 0, 0, 0, 0, 0],
    ]
    df = create_local_df(spark, [[row] for row in values], "features array<double>")
    assert run_lengths(df, 7, max_length=9) == [1, 3, 2, 1] and run_lengths(
        df, 7, max_length=2
    ) == [1, 2, 1, 2, 1]
    vectors = [list(row[1]) for row in with_categories(df, [1, 3, 2, 1]).collect()]
    assert vectors == [[0.5, 1, 1, 2], [1, 2, 2, 0], [0, 3, 1, 1], [0, 0, 0, 0]]


def test_requires_max_depth_or_max_leaves(spark):
    with pytest.raises(ValueError, match="max_depth or max_leaves"):
        NewtonBoosting(max_depth=None).fit(create_examples(spark, TRAIN))


def test_categories_are_materialised_before_fitting_trees(spark, monkeypatch, capsys):
    original_fit = RandomForestRegressor._fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda forest, df: df.explain() or original_fit(forest, df),
    )
    NewtonBoosting(n_trees=1, max_depth=1, trees_per_grove=1).fit(
        create_examples(spark, TRAIN)
    )
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan and "features" not in plan
