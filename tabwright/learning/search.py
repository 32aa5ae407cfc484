"""Cross-validated hyperparameter tuning with grid search or random search."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr

from tabwright.functions import confusion
from tabwright.learning.base import Learner, score_out_of_fold
from tabwright.learning.examples import Examples
from tabwright.learning.ledger import TrialStore
from tabwright.operators.metrics import confusion_counts, roc_auc
from tabwright.operators.reshape import with_rank
from tabwright.operators.splits import SEED
from tabwright.runtime import create_local_df

Metric = Literal["accuracy", "auc"]


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter grid for ``base``. Covers every combination, or ``n_draws`` sampled without replacement."""

    base: Learner
    values: Mapping[str, Sequence]
    n_draws: int | None = None
    seed: int = SEED

    def settings(self) -> list[dict]:
        """Return the parameter combinations to evaluate, in grid order."""
        grid = [
            dict(zip(self.values, combination))
            for combination in product(*self.values.values())
        ]
        if self.n_draws is None or self.n_draws >= len(grid):
            return grid
        return [
            grid[index]
            for index in sorted(
                random.Random(self.seed).sample(range(len(grid)), self.n_draws)
            )
        ]

    def candidates(self) -> list[Learner]:
        """Return a copy of ``base`` for each parameter combination in ``settings``."""
        return [replace(self.base, **params) for params in self.settings()]


@dataclass(frozen=True)
class SearchResult:
    """The result of a hyperparameter search.

    ``trials`` has ``params`` (JSON), ``fold_scores``, their mean ``cv_score``, ``train_score`` and the rank ``place``
    per candidate. ``out_of_fold`` holds the best candidate's score for every example, without refitting it.
    """

    trials: DataFrame
    best: Learner
    best_params: str
    best_score: float
    out_of_fold: DataFrame


def search(
    examples: Examples,
    space: SearchSpace,
    metric: Metric,
    with_train_score: bool = False,
    weighted: bool = True,
    ledger: TrialStore | None = None,
) -> SearchResult:
    """Cross-validate every candidate on the examples' folds. Ties go to the earlier candidate.

    Training always uses example weights; the metric uses them only if ``weighted`` is set.
    Candidates share fits where the model family allows it. With a ``ledger``, an interrupted search can resume.
    """
    scores = score_out_of_fold(
        examples, space.candidates(), with_training_rows=with_train_score, ledger=ledger
    )
    return rank_candidates(scores, examples.key, space, metric, weighted)


def rank_candidates(
    scores: DataFrame,
    key: str,
    space: SearchSpace,
    metric: Metric,
    weighted: bool = True,
) -> SearchResult:
    """Rank candidates by ``metric``, given their scores from ``score_out_of_fold``."""
    spark = scores.sparkSession
    param_grid = space.settings()
    scores = scores.withColumn("is_unseen", expr("fold = held_out"))

    group_cols = ["candidate_no", "held_out", "is_unseen"]
    weight = col("weight") if weighted else None
    if metric == "auc":
        metrics_df = roc_auc(scores, group_cols, weight).withColumnRenamed(
            "auc", "measure"
        )
    else:
        counts = confusion_counts(
            scores, group_cols, col("score") > space.base.neutral_score, weight
        )
        metrics_df = counts.withColumn("measure", confusion.accuracy())

    fold_scores_sql = "array_sort(collect_list(struct(held_out, measure)) filter (where is_unseen)).measure"
    # Unlike avg, summing in fold order is bitwise reproducible, so every run selects the same candidate.
    mean_sql = "try_divide(reduce(array_compact(fold_scores), 0D, (a, b) -> a + b), size(array_compact(fold_scores)))"
    train_score_sql = "avg(measure) filter (where not is_unseen)"
    params_df = create_local_df(
        spark, enumerate(map(json.dumps, param_grid)), "candidate_no int, params string"
    )
    trials = (
        metrics_df.groupBy("candidate_no")
        .agg(
            expr(fold_scores_sql).alias("fold_scores"),
            expr(train_score_sql).alias("train_score"),
        )
        .join(params_df, "candidate_no")
        .select(
            "candidate_no",
            "params",
            "fold_scores",
            expr(mean_sql).alias("cv_score"),
            "train_score",
        )
    )
    trials = with_rank(trials, desc_nulls_last("cv_score"), "candidate_no")
    ranked_trials = sorted(trials.collect(), key=lambda trial: trial.place)
    best_trial = ranked_trials[0]
    out_of_fold = scores.filter(
        col("is_unseen") & (col("candidate_no") == best_trial.candidate_no)
    )
    return SearchResult(
        trials=create_local_df(spark, ranked_trials, trials.schema),
        best=space.candidates()[best_trial.candidate_no],
        best_params=best_trial.params,
        best_score=best_trial.cv_score,
        out_of_fold=out_of_fold.select(key, "target", "fold", "score"),
    )
