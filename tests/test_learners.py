from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, expr, spark_partition_id
from tabwright.learning.boosting import BoostedTrees
from tabwright.learning.examples import Examples, deduplicate_with_weights
from tabwright.learning.forest import RandomForest
from tabwright.learning.search import SearchSpace, search
from tests.helpers import pairwise_auc

SCHEMA = "id bigint, target int, weight bigint, fold int, features array<double>"
BOOSTER = BoostedTrees(
    n_trees=8, rate=0.3, max_depth=4, min_leaf_rows=10, row_share=0.9
)
FOREST = RandomForest(n_trees=40, max_depth=10)
STUMPS = BoostedTrees(n_trees=2, max_depth=1)


def generate_rows(n_rows, seed):
    """Generate noisy, non-linearly separable rows labelled by the sign of the product of two features."""
    rng = np.random.default_rng(seed)
    features = np.column_stack([rng.normal(size=(n_rows, 3)), np.ones(n_rows)])
    target = (features[:, 0] * features[:, 1] > 0) ^ (rng.random(n_rows) < 0.05)
    columns = {
        "id": np.arange(n_rows),
        "target": target.astype(int),
        "weight": rng.integers(1, 3, n_rows),
    }
    return pd.DataFrame(
        {**columns, "fold": np.arange(n_rows) % 3, "features": features.tolist()}
    )


TRAIN = generate_rows(3000, seed=1)
UNSEEN = generate_rows(1000, seed=2)


def create_examples(spark, pdf):
    return Examples.of(spark.createDataFrame(pdf, SCHEMA), "id")


@pytest.fixture(scope="module")
def examples(spark):
    return create_examples(spark, TRAIN)


def predict_scores(spark, model, pdf=UNSEEN, score_col="score"):
    return (
        model.transform(spark.createDataFrame(pdf, SCHEMA))
        .toPandas()
        .sort_values("id")[score_col]
        .to_numpy()
    )


def name_of(learner):
    return type(learner).__name__


@pytest.mark.parametrize(
    "learner", [STUMPS, RandomForest(n_trees=3, max_depth=1)], ids=name_of
)
def test_splits_use_rows_from_every_segment_of_large_table(spark, learner):
    """Labels are noise except in one eighth of the rows, where a segment-specific threshold determines them."""
    df = spark.range(40_000).selectExpr(
        "id", "array(pmod(hash(id), 1000) / 1000) as features"
    )
    for segment, threshold in {0: 0.25, 4: 0.5, 7: 0.75}.items():
        target = expr(
            f"int(if(id div 5000 = {segment}, features[0] > {threshold}, hash(id, 1) > 0))"
        )
        model = learner.fit(Examples.of(df.withColumn("target", target), "id"))
        test_points = UNSEEN[:2].assign(features=[[threshold - 0.1], [threshold + 0.1]])
        score_below, score_above = predict_scores(spark, model, test_points)
        assert score_above - score_below > 0.05


def test_copies_are_balanced_regardless_of_shuffle_partitions_and_sampled_only_on_request(
    spark,
):
    train = TRAIN.assign(weight=np.where(TRAIN.id == 0, 15_000, 10))

    def get_partition_sizes():
        return (
            create_examples(spark, train)
            .copies()
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )

    sizes = dict(get_partition_sizes())
    assert sum(sizes.values()) == train.weight.sum() and max(sizes.values()) < 10_000
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert dict(get_partition_sizes()) == sizes
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    n_sampled, positive_rate = (
        create_examples(spark, train)
        .copies(max_rows=5000)
        .agg(count("*"), avg("label"))
        .first()
    )
    assert (n_sampled, positive_rate) == pytest.approx(
        (5000, np.average(train.target, weights=train.weight)), rel=0.06
    )


def test_loss_curve_decreases_to_final_model_loss(spark, examples):
    model = replace(BOOSTER, row_share=1).fit(examples)
    curve = model.loss_curve(examples).toPandas().sort_values("iteration")
    score = predict_scores(spark, model, TRAIN)
    assert (
        list(curve.iteration) == list(range(8))
        and curve.log_loss.is_monotonic_decreasing
    )
    final_loss = np.average(
        -np.log(np.where(TRAIN.target, score, 1 - score)), weights=TRAIN.weight
    )
    assert curve.iloc[-1].tolist() == [7, TRAIN.weight.sum(), pytest.approx(final_loss)]


def test_importances_identify_informative_features(examples):
    first, second, noise, constant = FOREST.fit(examples).importances()
    assert min(first, second) > 2 * noise and constant == 0
    assert first + second + noise == pytest.approx(1)


def test_search_evaluates_each_fold_and_keeps_best_out_of_fold_scores(examples):
    space = SearchSpace(
        replace(BOOSTER, n_trees=3), {"max_depth": (1, 4), "min_leaf_rows": (1, 50)}
    )
    result = search(examples, space, "auc", with_train_score=True)
    trials = result.trials.orderBy("place").collect()
    scores = result.out_of_fold.toPandas().sort_values("id")
    assert [trial.place for trial in trials] == [
        1,
        2,
        3,
        4,
    ] and result.best.max_depth == 4
    assert (
        trials[0].train_score
        > trials[0].cv_score
        == result.best_score
        == max(trial.cv_score for trial in trials)
    )
    expanded_scores = scores.iloc[np.repeat(np.arange(len(TRAIN)), TRAIN.weight)]
    fold_aucs = [
        pairwise_auc(rows.target, rows.score)
        for _, rows in expanded_scores.groupby("fold")
    ]
    assert trials[0].fold_scores == pytest.approx(fold_aucs)


def test_random_search_settings_are_distinct_and_reproducible():
    space = SearchSpace(
        BOOSTER, {"rate": (0.1, 0.2, 0.3), "max_depth": (1, 2, 3, 4)}, n_draws=7
    )
    assert len({tuple(params.values()) for params in space.settings()}) == 7
    assert (
        space.settings()
        == replace(space).settings()
        != replace(space, seed=1).settings()
    )
    assert len(replace(space, n_draws=99).settings()) == 12


def test_duplicates_become_weights_and_null_features_become_zero(spark):
    rows = [(1, 1, [None, 2.0])] * 3 + [(2, None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "id int, target int, features array<double>")
    examples = Examples.of(deduplicate_with_weights(df, "id"), "id")
    assert examples.rows.collect() == [(1, 1, 3, 0, [0.0, 2.0])]
    with pytest.raises(ValueError, match="both classes"):
        BOOSTER.fit(examples)


def test_transform_handles_empty_input(examples):
    assert (
        STUMPS.fit(examples).transform(examples.rows.where(col("id") < 0)).collect()
        == []
    )
