"""Gradient boosting on blocks of binned rows."""

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator

from tabwright.learning.boosting import TREES_PER_CHECKPOINT, BoostedTrees
from tests.test_learners import TRAIN, create_examples


def test_block_boosting_matches_spark_ml_at_every_iteration(
    spark, use_blocks, monkeypatch
):
    examples = create_examples(spark, TRAIN)
    n_trees = 2 * TREES_PER_CHECKPOINT + 2
    booster = BoostedTrees(n_trees=n_trees, rate=0.3, max_depth=3, min_leaf_rows=40)

    def compute_staged_scores():
        staged_df = booster.fit(examples).staged(examples.rows, range(1, n_trees + 1))
        return np.stack(staged_df.toPandas().sort_values("id").scores)

    expected = compute_staged_scores()
    use_blocks()
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda *_: pytest.fail("A large fit went through Spark ML's rows."),
    )
    assert np.abs(compute_staged_scores() - expected).max() < 1e-5
