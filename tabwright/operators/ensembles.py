"""Model ensembling: score pivoting, blending and voting."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from tabwright.functions import confusion
from tabwright.functions.values import double_array, lookup
from tabwright.operators.metrics import DEFAULT_THRESHOLD, confusion_counts
from tabwright.operators.reshape import with_rank
from tabwright.operators.thresholds import best_threshold
from tabwright.runtime import run_concurrently, create_local_df, get_shuffle_partitions

# Round blended scores so that floating-point summation order cannot move a score across a threshold.
BLEND_DECIMALS = 12
MIN_SCORE_ROUNDING_TO_HALF = 0.4999999999995
WEIGHT_STEPS = 20
MAX_VOTERS = 31


def pivot_scores(
    df: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Pivot ``(*keys, model, score)`` to one row per key, with the models' scores in the ``scores`` array.

    Missing scores are null. If a model has several scores for a key, the last by ``order_by`` is kept.
    """
    ordered_score = struct(*order_by, "score")
    latest_scores = [
        F.max(when(col("model") == model, ordered_score))["score"] for model in models
    ]
    filtered_df = df.filter(col("model").isin(list(models)))
    return filtered_df.groupBy(*keys).agg(
        array(*latest_scores).cast("array<double>").alias("scores")
    )


def has_every_score() -> Column:
    """Return whether ``scores`` has a non-null score for every model."""
    return forall("scores", isnotnull)


def mean_score(n_models: int) -> Column:
    """Return the rounded mean of ``scores``."""
    total = reduce(operator.add, (col("scores")[i] for i in range(n_models)))
    return F.round(total / n_models, BLEND_DECIMALS)


def _weighted_sum(weights: Sequence[Column | float]) -> Column:
    return reduce(
        operator.add, (col("scores")[i] * weight for i, weight in enumerate(weights))
    )


def weighted_mean_score(weights: Sequence[float]) -> Column:
    """Return the rounded weighted mean of the non-null ``scores``."""
    scores = [col("scores")[i] for i in range(len(weights))]
    weighted_sum = sum(
        (coalesce(score * weight, lit(0.0)) for score, weight in zip(scores, weights)),
        lit(0.0),
    )
    total_weight = sum(
        (
            score.isNotNull().cast("int") * weight
            for score, weight in zip(scores, weights)
        ),
        lit(0.0),
    )
    return F.round(try_divide(weighted_sum, total_weight), BLEND_DECIMALS)


def weight_candidates(
    n_models: int, steps: int = WEIGHT_STEPS
) -> list[tuple[float, ...]]:
    """Return equal weights, then all weightings in increments of ``1 / steps``, favouring earlier models first."""
    allocations = (
        counts
        for counts in product(range(steps, -1, -1), repeat=n_models)
        if sum(counts) == steps
    )
    candidates = [
        (1 / n_models,) * n_models,
        *(tuple(count / steps for count in counts) for counts in allocations),
    ]
    return list(dict.fromkeys(candidates))


def search_weights(
    validation_df: DataFrame, candidates: Sequence[Sequence[float]]
) -> DataFrame:
    """Rank candidate ``weights`` by their blend's ``balanced_accuracy`` at a threshold of 0.5, in one scan.

    ``validation_df`` must have ``target`` and complete ``scores``; weights must be non-negative and sum to 1. Ties are
    broken by candidate order. The result is empty if either class is absent.
    """
    spark = validation_df.sparkSession
    n_models = len(candidates[0])
    # If all models predict the same class, so does every blend. Pre-aggregate those rows before exploding by candidate.
    canonical_scores = (
        when(array_min("scores") >= DEFAULT_THRESHOLD, double_array([1.0] * n_models))
        .when(
            array_max("scores") < DEFAULT_THRESHOLD - 1e-9,
            double_array([0.0] * n_models),
        )
        .otherwise(col("scores"))
    )
    score_counts = validation_df.groupBy(
        "target", canonical_scores.alias("scores")
    ).count()
    exploded = score_counts.repartition(
        get_shuffle_partitions(spark), "scores"
    ).withColumn("candidate_no", explode(sequence(lit(0), lit(len(candidates) - 1))))
    weights = [
        double_array(model_weights)[col("candidate_no")]
        for model_weights in zip(*candidates)
    ]
    counts = confusion_counts(
        exploded,
        ["candidate_no"],
        _weighted_sum(weights) >= MIN_SCORE_ROUNDING_TO_HALF,
        col("count"),
    )
    metrics = counts.withColumn(
        "balanced_accuracy", confusion.balanced_accuracy()
    ).na.drop()
    with_weights = metrics.join(
        create_local_df(
            spark, enumerate(candidates), "candidate_no int, weights array<double>"
        ),
        "candidate_no",
    )
    ranked = with_rank(with_weights, desc("balanced_accuracy"), "candidate_no")
    return ranked.select("place", "weights", "balanced_accuracy")


@dataclass(frozen=True)
class Blend:
    """Weights and a decision threshold for combining several models' ``scores`` into one prediction."""

    name: str
    weights: tuple[float, ...]
    threshold: float = DEFAULT_THRESHOLD

    def score(self) -> Column:
        """Return the rounded blend of ``scores``."""
        if len(set(self.weights)) == 1:
            return mean_score(len(self.weights))
        return F.round(_weighted_sum(self.weights), BLEND_DECIMALS)


def tune_blends(validation_df: DataFrame, n_models: int) -> list[Blend]:
    """Return the simple mean, threshold-tuned mean and weight-tuned blends, tuning for balanced accuracy.

    The list is empty if ``validation_df`` lacks a class. The input is read twice, so materialize it first.
    """
    candidates = weight_candidates(n_models)
    mean_scores = validation_df.select("target", mean_score(n_models).alias("score"))
    searches = (
        lambda: best_threshold(mean_scores, confusion.balanced_accuracy()),
        lambda: search_weights(validation_df, candidates).filter("place = 1").first(),
    )
    threshold_result, weights_result = run_concurrently(
        validation_df.sparkSession, operator.call, searches
    )
    if threshold_result is None:
        return []
    return [
        Blend("simple", candidates[0]),
        Blend("threshold", candidates[0], threshold_result.threshold),
        Blend("weighted", tuple(weights_result.weights)),
    ]


def apply_blends(df: DataFrame, blends: Sequence[Blend]) -> DataFrame:
    """Expand to one row per ``blend``, replacing ``scores`` with its ``weights``, ``score`` and ``threshold``."""
    blend_structs = [
        struct(
            lit(blend.name),
            double_array(blend.weights),
            blend.score(),
            lit(blend.threshold),
        )
        for blend in blends
    ]
    schema = "array<struct<blend: string, weights: array<double>, score: double, threshold: double>>"
    return df.select("*", inline(array(*blend_structs).cast(schema))).drop("scores")


def hard_vote(
    df: DataFrame, key: str, voter_col: str, voters: Sequence[str], is_positive: Column
) -> DataFrame:
    """Return ``n_votes``, ``n_positive`` and whether positives have a strict majority per key. Supports streaming.

    Each (voter, prediction) pair is one bit in a bitmask, which deduplicates votes without an extra shuffle and limits
    streaming state to one integer per key. Votes from unlisted voters or with a null prediction are ignored.
    """
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"At most {MAX_VOTERS} models can vote.")
    voter_index = lookup(col(voter_col), {name: i for i, name in enumerate(voters)})
    valid_votes = df.filter(col(voter_col).isin(list(voters)) & is_positive.isNotNull())
    vote_bits = valid_votes.select(
        key, (voter_index + is_positive.cast("int") * MAX_VOTERS).alias("bit")
    )
    return (
        vote_bits.groupBy(key)
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("votes"))
        .select(
            key,
            bit_count("votes").alias("n_votes"),
            bit_count(shiftright("votes", MAX_VOTERS)).alias("n_positive"),
        )
        .withColumn("is_positive", expr("2 * n_positive > n_votes"))
    )
