import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabwright.functions import confusion
from tabwright.operators import ensembles, metrics, thresholds
from tabwright.runtime import create_local_df
from tests.helpers import balanced_accuracy_at, f1_at, pairwise_auc

SCORED_SCHEMA = "target int, score double"
SCORE_STRATEGY = st.one_of(
    st.floats(0, 1), st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.99, 1.0])
)


def test_metrics_match_hand_computed_values(spark):
    scored_df = create_local_df(
        spark, zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.4, 0.45, 0.5, 0.9]), SCORED_SCHEMA
    )
    assert metrics.roc_auc(scored_df, []).first().auc == pytest.approx(0.722222)
    assert metrics.leaderboard(scored_df, []).first().f1 == 0.4
    assert thresholds.best_threshold(scored_df, confusion.f1())[:2] == (0.75, 0.4)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 1), SCORE_STRATEGY), min_size=5, max_size=50)
)
def test_auc_and_thresholds_agree_with_brute_force(spark, rows):
    rows = [(0, 0.5), (1, 0.5), *rows]
    scored_df, (target, score) = create_local_df(spark, rows, SCORED_SCHEMA), zip(*rows)
    assert metrics.roc_auc(scored_df, []).first().auc == pytest.approx(
        pairwise_auc(target, score)
    )
    candidates = {0.01, 0.99, *(value for value in score if 0.01 <= value <= 0.99)}
    for objective, metric_fn in (
        (confusion.f1(), f1_at),
        (confusion.balanced_accuracy(), balanced_accuracy_at),
    ):
        best = max(
            (round(metric_fn(target, score, candidate), 12), candidate)
            for candidate in candidates
        )
        assert thresholds.best_threshold(scored_df, objective)[:2] == pytest.approx(
            best
        )


def test_metrics_handle_counts_whose_products_overflow_int64(spark):
    rows = [(1, 0.9, 3 * 10**12), (1, 0.2, 10**12), (0, 0.4, 5 * 10**12)]
    scored_df = create_local_df(spark, rows, f"{SCORED_SCHEMA}, copies bigint")
    assert metrics.roc_auc(scored_df, [], col("copies")).first().auc == pytest.approx(
        0.75
    )
    counts_df = metrics.confusion_counts(scored_df, [], weight=col("copies"))
    assert counts_df.select(confusion.balanced_accuracy()).first()[0] == pytest.approx(
        0.875
    )


def test_single_class_has_no_auc_or_balanced_accuracy_threshold(spark):
    scored_df = create_local_df(spark, [(0, 0.2), (0, 0.7)], SCORED_SCHEMA)
    assert (
        metrics.roc_auc(scored_df, []).first()
        == metrics.approx_roc_auc(scored_df, []).first()
        == (0, 2, None)
    )
    assert thresholds.best_threshold(scored_df, confusion.balanced_accuracy()) is None
    assert thresholds.best_threshold(scored_df, confusion.f1())[:2] == (0.0, 0.99)
    assert thresholds.best_threshold(scored_df.where("false"), confusion.f1()) is None


def test_approximate_auc_is_accurate_for_scores_near_zero_and_one(spark):
    rng = np.random.default_rng(5)
    target = rng.integers(0, 2, 100_000)
    score = 1 / (1 + np.exp(-30 * (rng.normal(size=len(target)) + target - 0.5)))
    scored_df = spark.createDataFrame(pd.DataFrame({"target": target, "score": score}))
    exact = metrics.roc_auc(scored_df, []).first()
    estimate = metrics.approx_roc_auc(scored_df, []).first()
    assert estimate == (
        exact.n_positive,
        exact.n_negative,
        pytest.approx(exact.auc, abs=0.001),
    )


def test_weight_search_finds_the_only_useful_model(spark):
    rows = [
        (target, [0.9 - 0.8 * target, 0.49 + 0.02 * target, 1.0]) for target in (0, 1)
    ]
    validation_df = create_local_df(spark, rows, "target int, scores array<double>")
    assert len(ensembles.weight_candidates(3)) == 232
    assert ensembles.tune_blends(validation_df, 3)[2].weights == (0.0, 1.0, 0.0)
    assert ensembles.tune_blends(validation_df.where("target = 1"), 3) == []


def test_calibration_bins_include_exact_lower_bound(spark):
    rows = [(0, 0.0), (1, 0.3), (0, 0.3), (1, np.nextafter(0.9, 0)), (1, 0.9), (0, 1.0)]
    bins = (
        metrics.calibration(create_local_df(spark, rows, SCORED_SCHEMA), [])
        .orderBy("bin")
        .toPandas()
    )
    assert (bins.bin.tolist(), bins.n.tolist()) == ([0, 3, 8, 9], [1, 2, 1, 2])
    assert bins.mean_score.tolist() == pytest.approx([0, 0.3, 0.9, 0.95])
    assert bins.positive_share.tolist() == [0, 0.5, 1, 0.5]
    assert bins.calibration_error.tolist() == pytest.approx(
        [(2 * 0.2 + 0.1 + 2 * 0.45) / 6] * 4
    )
