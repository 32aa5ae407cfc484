"""Random forests on blocks of binned rows."""

import numpy as np
import pytest

from tabwright.learning import forest
from tabwright.learning.forest import RandomForest
from tabwright.learning.search import SearchSpace
from tests.test_learners import TRAIN, create_examples, predict_scores
from tests.test_shared_fits import score_with_separate_fits, score_with_shared_fits


def test_shared_forest_fits_match_separate_fits(spark, use_blocks, monkeypatch):
    use_blocks()
    monkeypatch.setattr(forest, "TREES_PER_GROVE", 3)
    param_grid = {"n_trees": (3, 6), "max_depth": (3, 8), "min_split_rows": (2, 40)}
    examples = create_examples(spark, TRAIN)
    candidates = SearchSpace(RandomForest(min_leaf_rows=2), param_grid).candidates()
    shared_scores = score_with_shared_fits(examples, candidates)
    assert np.allclose(
        shared_scores,
        score_with_separate_fits(spark, examples, candidates),
        rtol=0,
        atol=1e-11,
    )
    assert len({scores.tobytes() for scores in shared_scores}) >= 6


def test_constant_features_predict_class_prior(spark, use_blocks):
    use_blocks()
    train = TRAIN.assign(features=[[1.0, 0.0]] * len(TRAIN))
    scores = predict_scores(
        spark, RandomForest(n_trees=10).fit(create_examples(spark, train)), train[:2]
    )
    assert scores == pytest.approx(
        np.average(train.target, weights=train.weight), abs=0.01
    )
