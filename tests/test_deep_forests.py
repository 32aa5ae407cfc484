"""Test that deep random forests train on all rows and store their subtrees in a table."""

from dataclasses import replace

import numpy as np
import pytest

from tabwright.learning import branches, forest
from tabwright.learning.bins import get_binned_blocks
from tabwright.learning.branch_growth import sample_features
from tabwright.learning.cuts import (
    PruningRule,
    positive_class_fractions,
    find_pruned_leaves,
)
from tabwright.learning.forest import RandomForest
from tabwright.learning.tree_growth import TOP_TREE_DEPTH, TreeGrower
from tabwright.plans import presets
from tabwright.runtime import materialize
from tests.helpers import to_feature_matrix
from tests.test_learners import TRAIN, UNSEEN, create_examples, predict_scores
from tests.test_shared_fits import score_with_separate_fits, score_with_shared_fits


@pytest.fixture(autouse=True)
def small_bunches(use_blocks, monkeypatch):
    use_blocks()
    monkeypatch.setattr(forest, "MAX_BRANCH_ROWS", 200)
    monkeypatch.setattr(branches, "ROWS_PER_BUNCH", 300)
    monkeypatch.setattr(branches, "SENT_AT_ONCE", 100)


def test_preset_forests_do_not_cap_training_rows():
    search_spaces = (
        presets.FOREST_GRID,
        presets.FOUR_MODEL_SEARCH_SPACES["RandomForest"],
    )
    forests = presets.FIVE_MODEL_ESTIMATORS["forest"], *(
        candidate for space in search_spaces for candidate in space.candidates()
    )
    assert {candidate.max_fit_rows for candidate in forests} == {None}


def test_top_trees_with_subtrees_match_trees_grown_by_scans_only(spark):
    (binning, blocks), pruning_rules = get_binned_blocks(
        create_examples(spark, TRAIN), 32, None, 1
    ), [PruningRule(30, 2), PruningRule(13, 9), PruningRule(4, 2)]
    reference_grower = TreeGrower(
        binning, 30, 1, 4, with_replacement=True, stops_when_pure=True
    )
    grower = replace(reference_grower, max_branch_rows=200)
    full_trees = reference_grower.grow(blocks, [1, 2])
    partial_trees = dict(enumerate(grower.grow(blocks, [1, 2]), 1))
    top_trees, subtrees_df, gains = branches.complete_trees(
        spark, grower, blocks, partial_trees, pruning_rules, materialize
    )
    assert subtrees_df.count() > 6 and all(
        len(top_tree.forks) < len(tree.forks)
        for top_tree, tree in zip(top_trees, full_trees)
    )

    keyed_blocks = materialize(
        branches.build_keyed_blocks(create_examples(spark, UNSEEN).rows, "id", binning)
    )
    votes = (
        branches.sum_votes(
            keyed_blocks, binning, top_trees, subtrees_df, pruning_rules, materialize
        )
        .toPandas()
        .sort_values("key")
        .votes
    )
    bins = binning.bins(to_feature_matrix(UNSEEN))
    expected = 0
    for tree, feature_gains in zip(full_trees, gains):
        pruned_leaves = find_pruned_leaves(tree.nodes(), pruning_rules)
        expected += positive_class_fractions(tree.nodes())[
            pruned_leaves[tree.place(bins)]
        ]
        retained_gains = tree.gains() * tree.n_rows * (pruned_leaves[:, 0] < 0)
        assert feature_gains == pytest.approx(
            np.bincount(tree.forks["feature"], retained_gains, 4)
        )
    assert np.stack(votes) == pytest.approx(expected, rel=0, abs=1e-9)


def test_deep_forests_derived_from_largest_match_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(forest, "TREES_PER_GROVE", 2)
    examples = create_examples(spark, TRAIN)
    candidates = [RandomForest(4), RandomForest(2, 12, 10), RandomForest(2, 10)]
    shared_scores = score_with_shared_fits(examples, candidates)
    assert np.allclose(
        shared_scores,
        score_with_separate_fits(spark, examples, candidates),
        rtol=0,
        atol=1e-9,
    )
    assert len({scores.tobytes() for scores in shared_scores}) == 3


def test_forest_without_subtrees_scores_duplicate_rows(spark):
    rows = TRAIN.assign(features=[[float(target)] for target in TRAIN.target])
    model = RandomForest(n_trees=2, max_depth=TOP_TREE_DEPTH + 1).fit(
        create_examples(spark, rows)
    )
    duplicate_rows = rows.loc[rows.index[:20].repeat(2)]
    assert list(predict_scores(spark, model, duplicate_rows)) == list(
        duplicate_rows.target
    )


def test_feature_subsets_are_sampled_uniformly():
    subsets = np.sort(sample_features(np.arange(50_000, dtype=np.uint64), 5, 3))
    assert (np.diff(subsets) > 0).all()
    assert np.unique(subsets, axis=0, return_counts=True)[1] == pytest.approx(
        [5000] * 10, rel=0.05
    )
