"""Check that shared and separate fits produce the same scores and that interrupted searches resume."""

import threading
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator
from tabwright.learning import fit_queue, forest
from tabwright.learning.base import FitSpec, score_out_of_fold, group_shared_fits
from tabwright.learning.boosting import BoostedTrees
from tabwright.learning.fit_queue import run_fits
from tabwright.learning.forest import RandomForest
from tabwright.learning.leaves import LEAVES_COLUMN, EnsembleNodes, with_leaf_indices
from tabwright.learning.ledger import COMMIT_MARKER_FILE, TrialStore
from tabwright.learning.newton_boosting import NewtonBoosting
from tabwright.learning.search import SearchSpace, search
from tabwright.learning.spark_ml import with_vector
from tabwright.plans import presets
from tabwright.sources import files
from tests.helpers import write_table
from tests.test_learners import TRAIN, create_examples, predict_scores

FOLD_0 = TRAIN.query("fold == 0")


@pytest.fixture(scope="module")
def examples(spark):
    return create_examples(spark, TRAIN)


@pytest.fixture
def fitted(monkeypatch):
    """Count Spark ML fit calls by estimator class name."""
    fit_counts = Counter()
    original_fit = JavaEstimator._fit

    def spy_fit(estimator, df):
        fit_counts[type(estimator).__name__] += 1
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    return fit_counts


def build_candidates(space):
    return [replace(space.base, **params) for params in space.settings()]


def score_with_shared_fits(examples, candidates):
    scores_pdf = (
        score_out_of_fold(examples, candidates, folds=[0]).toPandas().sort_values("id")
    )
    return [group.score.to_numpy() for _, group in scores_pdf.groupby("candidate_no")]


def score_with_separate_fits(spark, examples, candidates):
    return run_fits(
        spark,
        lambda learner: predict_scores(
            spark, learner.fit(examples.without_fold(0)), FOLD_0
        ),
        candidates,
    )


def test_full_forest_grid_requires_three_fits_per_fold():
    groups = group_shared_fits(
        [
            FitSpec(learner, fold)
            for learner in build_candidates(presets.FOREST_GRID)
            for fold in range(3)
        ]
    )
    assert list(map(len, groups)) == [18] * 9


def test_forests_derived_from_largest_forest_match_separate_fits(
    spark, examples, fitted, monkeypatch
):
    monkeypatch.setattr(forest, "TREES_PER_GROVE", 3)
    param_grid = {
        "n_trees": (3, 6),
        "max_depth": (2, 5, None),
        "min_split_rows": (2, 40),
    }
    candidates = build_candidates(
        SearchSpace(RandomForest(min_leaf_rows=2), param_grid)
    )
    shared_scores = score_with_shared_fits(examples, candidates)
    assert fitted == {"RandomForestClassifier": 2}
    assert np.allclose(
        shared_scores,
        score_with_separate_fits(spark, examples, candidates),
        rtol=0,
        atol=1e-11,
    )
    assert len({scores.tobytes() for scores in shared_scores}) >= 10


def test_node_below_min_split_rows_is_not_split(spark, examples):
    model = RandomForest(n_trees=1, min_split_rows=200).fit(examples)
    nodes = EnsembleNodes.of(spark, model.models[0])

    def get_pruned_leaves(node):
        """Return the leaves of the pruned subtree rooted at ``node``, from left to right."""
        if nodes.left[node] < 0 or nodes.n_rows[node] < 200:
            return [node]
        leaves = get_pruned_leaves(nodes.left[node]) + get_pruned_leaves(
            nodes.right[node]
        )
        return (
            [node]
            if len(leaves) == 2 and len(set(nodes.prediction[leaves])) == 1
            else leaves
        )

    leaves_pdf = (
        with_leaf_indices(with_vector(examples.rows), model.models)
        .select("id", LEAVES_COLUMN)
        .toPandas()
        .sort_values("id")
    )
    leaf_node_ids = np.flatnonzero(nodes.is_leaf)[leaves_pdf[LEAVES_COLUMN].str[0]]
    class_counts = nodes.stats[
        [
            max(node for node in get_pruned_leaves(0) if node <= leaf)
            for leaf in leaf_node_ids
        ]
    ]
    assert 3 < len(get_pruned_leaves(0)) < nodes.is_leaf.sum() / 4
    assert predict_scores(spark, model, TRAIN) == pytest.approx(
        class_counts[:, 1] / class_counts.sum(axis=1)
    )


@pytest.mark.parametrize(
    "booster, counts, calls",
    [
        (BoostedTrees(max_depth=2, row_share=0.8), (3, 6, 9), {"GBTClassifier": 1}),
        (
            NewtonBoosting(max_depth=3, trees_per_grove=5),
            (3, 6, 9),
            {"RandomForestRegressor": 2},
        ),
        pytest.param(
            BoostedTrees(max_depth=2),
            (100, 200, 300),
            {"GBTClassifier": 1},
            marks=pytest.mark.slow,
        ),
    ],
    ids=["gradient", "newton", "hundreds"],
)
def test_boosters_with_different_round_counts_share_one_fit(
    spark, examples, fitted, booster, counts, calls
):
    candidates = build_candidates(SearchSpace(booster, {"n_trees": counts}))
    shared_scores = score_with_shared_fits(examples, candidates)
    assert fitted == calls
    assert np.allclose(
        shared_scores,
        score_with_separate_fits(spark, examples, candidates),
        rtol=0,
        atol=1e-11,
    )
    assert not np.allclose(shared_scores[0], shared_scores[1]) and not np.allclose(
        shared_scores[1], shared_scores[2]
    )


def test_resumed_search_skips_completed_fits(
    spark, examples, fitted, monkeypatch, tmp_path
):
    space = SearchSpace(
        BoostedTrees(rate=0.3), {"n_trees": (1, 2), "max_depth": (2, 3)}
    )
    trial_store = TrialStore(spark, str(tmp_path))
    original_fit = BoostedTrees._fit

    def fit_with_injected_failure(booster, train_examples):
        if booster.max_depth == 3 and train_examples.folds == [0, 2]:
            raise RuntimeError("stopped by the test")
        return original_fit(booster, train_examples)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(BoostedTrees, "_fit", fit_with_injected_failure)
        search(examples, space, "auc", ledger=trial_store)
    assert (len(trial_store.trials()), fitted.pop("GBTClassifier")) == (10, 5)

    # A fit without a commit marker is treated as incomplete, even if its scores were written.
    next(tmp_path.glob(f"*/{COMMIT_MARKER_FILE}")).unlink()
    resumed = search(examples, space, "auc", ledger=trial_store)
    assert (trial_store.table().count(), fitted.pop("GBTClassifier")) == (12, 2)

    expanded = search(
        examples,
        replace(space, values={"max_depth": (1, 3, 2), "n_trees": (2, 1)}),
        "auc",
        ledger=trial_store,
    )
    assert fitted.pop("GBTClassifier") == 3 and expanded.best == resumed.best
    uninterrupted = search(examples, space, "auc")
    assert resumed.trials.collect() == uninterrupted.trials.collect()
    assert sorted(resumed.out_of_fold.collect()) == sorted(
        uninterrupted.out_of_fold.collect()
    )


def test_nested_fits_share_concurrency_limit_and_scheduler_pools(spark):
    active_fits = set()
    peak_concurrency = [0]
    lock = threading.Lock()

    def fit(path):
        if len(path) < 3:
            return sum(
                run_fits(spark, fit, [(*path, i) for i in range(10 - 3 * len(path))]),
                [],
            )
        with lock:
            active_fits.add(path)
            peak_concurrency[0] = max(peak_concurrency[0], len(active_fits))
        time.sleep(0.01)
        active_fits.remove(path)
        return [(path, spark.sparkContext.getLocalProperty(fit_queue.POOL_PROPERTY))]

    paths, pools = zip(*fit(()))
    assert list(paths) == sorted(set(paths)) and len(paths) == 10 * 7 * 4
    assert 1 < peak_concurrency[0] <= fit_queue.MAX_CONCURRENT_FITS
    assert None not in pools and 1 < len(set(pools)) <= fit_queue.MAX_CONCURRENT_FITS
    assert spark.sparkContext.getLocalProperty(fit_queue.POOL_PROPERTY) is None
