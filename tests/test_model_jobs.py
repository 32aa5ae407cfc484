"""End-to-end training job tests. Slow jobs use their quick variants here and run in full in test_full_jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from tabwright import founders as fd
from tabwright.plans import presets, quick
from tabwright.plans.cleaning import stratified_kfold, stratified_split
from tabwright.plans.inputs import read_labels
from tests import helpers
from tests.helpers import (
    to_feature_matrix,
    get_labels_by_founder,
    pairwise_auc,
    read_label_file,
    read_report,
)


def collect_by_founder(df):
    return (
        df.toPandas().sort_values(fd.ID).set_index(fd.ID, drop=False).rename_axis(None)
    )


def reference_bayes_log_odds(train, features):
    inputs = to_feature_matrix(train)
    target = train.target.to_numpy()

    def log_likelihood(class_samples):
        variance = class_samples.var(axis=0) + 1e-9 * inputs.var(axis=0).max()
        return (
            -(
                np.log(variance)
                + (features - class_samples.mean(axis=0)) ** 2 / variance
            )
            / 2
        )

    prior = np.log(target.mean() / (1 - target.mean()))
    return prior + (
        log_likelihood(inputs[target == 1]) - log_likelihood(inputs[target == 0])
    ).sum(axis=1)


def test_search_spaces_have_expected_sizes():
    def get_sizes(spaces):
        return [len(space.settings()) for space in spaces]

    assert get_sizes(
        [presets.FOREST_GRID, presets.BOOSTING_SEARCH, presets.MLP_SEARCH]
    ) == [54, 50, 30]
    assert get_sizes(presets.TWO_MODEL_SEARCH_SPACES.values()) == [40, 40]
    assert get_sizes(presets.FOUR_MODEL_SEARCH_SPACES.values()) == [10, 10, 6, 10]
    assert get_sizes(presets.SIX_MODEL_SEARCH_SPACES.values()) == [
        15,
        15,
        10,
        15,
        15,
        15,
    ]


def assert_threshold_maximizes_f1(spark, result, tables, output_dir):
    folds = collect_by_founder(stratified_kfold(spark, tables))
    labelled = result[result.is_train == 1]
    assert (labelled.fold == folds.fold).all() and result[
        result.is_train == 0
    ].fold.isna().all()
    (threshold,) = result.threshold.unique()
    best_f1 = max(
        helpers.f1_at(folds.target, labelled.score, candidate)
        for candidate in set(labelled.score.clip(0.01, 0.99))
    )
    assert helpers.f1_at(folds.target, labelled.score, threshold) == best_f1
    assert best_f1 == read_report(output_dir, "threshold")["out_of_fold_f1"]
    assert (
        result[fd.STATUS] == np.where(result.score >= threshold, fd.LEFT, fd.STAYED)
    ).all()
    assert read_label_file(output_dir / "submission.csv") == get_labels_by_founder(
        result[result.is_train == 0]
    )
    return pairwise_auc(folds.target, labelled.score)


def test_leaf_boosting_out_of_fold_auc_is_in_expected_range(
    spark, medium_tables, tmp_path
):
    result = collect_by_founder(
        quick.quick_leaf_boosting_f1_submission(spark, medium_tables, tmp_path)
    )
    assert (
        0.8
        < assert_threshold_maximizes_f1(spark, result, medium_tables, tmp_path)
        < 0.9
    )


def test_sampled_boosting_handles_edge_case_rows(spark, odd_tables, tmp_path):
    result = collect_by_founder(
        quick.quick_sampled_boosting_f1_submission(spark, odd_tables, tmp_path)
    )
    assert_threshold_maximizes_f1(spark, result, odd_tables, tmp_path)


def test_three_boosters_are_averaged(spark, small_tables, tmp_path):
    result = collect_by_founder(
        quick.quick_three_booster_blend_submission(spark, small_tables, tmp_path)
    )
    assert assert_threshold_maximizes_f1(spark, result, small_tables, tmp_path) > 0.7
    assert np.allclose(
        result.score,
        result[["score_leaf", "score_sampled", "score_depth"]].mean(axis=1),
    )
    test = result[result.is_train == 0]
    threshold = read_report(tmp_path, "threshold_boost_leaf")["threshold"]
    leaf_predictions = test.assign(
        retention_status=np.where(test.score_leaf >= threshold, fd.LEFT, fd.STAYED)
    )
    assert read_label_file(
        tmp_path / "submission_boost_leaf.csv"
    ) == get_labels_by_founder(leaf_predictions)


@pytest.mark.parametrize(
    "job",
    [quick.quick_tuned_boosting_f1_submission, quick.quick_tuned_mlp_f1_submission],
)
def test_all_scores_come_from_best_trial(spark, small_tables, tmp_path, job):
    result = collect_by_founder(job(spark, small_tables, tmp_path))
    assert_threshold_maximizes_f1(spark, result, small_tables, tmp_path)
    best_trial = pd.read_parquet(tmp_path / "trials").sort_values("cv_score").iloc[-1]
    assert set(zip(result.best_params, result.cv_auc)) == {
        (best_trial.params, best_trial.cv_score)
    }
    labelled = result.join(
        collect_by_founder(read_labels(spark, small_tables)).target, how="inner"
    )
    fold_aucs = [
        pairwise_auc(rows.target, rows.score) for _, rows in labelled.groupby("fold")
    ]
    assert np.mean(fold_aucs) == pytest.approx(best_trial.cv_score)


def test_forest_grid_search_evaluates_only_best_model_on_holdout(
    spark, small_tables, tmp_path
):
    trials = (
        quick.quick_forest_grid_search(spark, small_tables, tmp_path)
        .toPandas()
        .sort_values("place")
    )
    params = trials[["n_trees", "max_depth", "min_split", "min_leaf"]].itertuples(
        index=False
    )
    assert sorted(params) == [
        (25, 6, 2, 1),
        (25, 6, 2, 4),
        (25, 10, 2, 1),
        (25, 10, 2, 4),
    ]
    assert trials.cv_accuracy.is_monotonic_decreasing
    assert np.allclose(trials.cv_accuracy, trials.fold_accuracies.map(np.mean))
    predictions = pd.read_parquet(tmp_path / "holdout_predictions")
    assert (
        trials.holdout_accuracy.iloc[0]
        == (predictions.target == predictions.predicted).mean()
    )
    assert trials.holdout_accuracy[1:].isna().all()


def test_two_model_sweep_reports_best_trial_per_model(spark, odd_tables, tmp_path):
    result = quick.quick_two_model_sweep(spark, odd_tables, tmp_path).toPandas()
    for name in presets.TWO_MODEL_SEARCH_SPACES:
        rows = result[result.model == name]
        summary = read_report(tmp_path, f"summary_{name}")
        assert read_label_file(
            tmp_path / f"submission_{name}.csv"
        ) == get_labels_by_founder(rows)
        assert json.loads(rows.best_params.iloc[0]) == summary["best_params"]
        assert rows.cv_accuracy.iloc[0] == summary["cv_score"]


def test_six_model_blend_is_tuned_on_holdout_scores(spark, small_tables, tmp_path):
    spaces = presets.SIX_MODEL_SEARCH_SPACES
    result = collect_by_founder(
        quick.quick_six_model_blend_submissions(spark, small_tables, tmp_path)
    )
    target = collect_by_founder(
        stratified_split(spark, small_tables).where("is_holdout")
    ).target
    scores = {
        name: pd.read_parquet(tmp_path / f"scores_{name}").set_index(fd.ID).sort_index()
        for name in spaces
    }
    aucs = {
        name: pairwise_auc(target, rows.score[target.index])
        for name, rows in scores.items()
    }
    for name, rows in scores.items():
        assert list(rows.index[rows.is_train == 1]) == list(
            target.index
        ) and np.allclose(rows.holdout_auc, aucs[name])

    top_models = sorted(aucs, key=aucs.get, reverse=True)[:3]
    accuracies = {}
    for blend, rows in result.groupby("blend"):
        assert list(rows.models.iloc[0]) == top_models and sum(
            rows.weights.iloc[0]
        ) == pytest.approx(1)
        assert np.allclose(
            rows.score,
            np.column_stack([scores[name].score for name in top_models])
            @ rows.weights.iloc[0],
        )
        assert read_label_file(
            tmp_path / f"submission_{blend}.csv"
        ) == get_labels_by_founder(rows[rows.is_train == 0])
        accuracies[blend] = helpers.balanced_accuracy_at(
            target, rows.score[target.index], rows.threshold.iloc[0]
        )
    assert min(accuracies["threshold"], accuracies["weighted"]) >= accuracies["simple"]
