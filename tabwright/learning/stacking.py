"""Stacking: a logistic meta-model that learns to weight the scores of several base models."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from tabwright.learning.base import Learner, Model, score_out_of_fold
from tabwright.learning.examples import Examples
from tabwright.learning.fit_queue import run_fits
from tabwright.learning.ledger import TrialStore
from tabwright.learning.logistic import Logistic
from tabwright.learning.model_store import load_or_fit
from tabwright.operators.ensembles import pivot_scores
from tabwright.operators.splits import stratified_folds
from tabwright.runtime import materialize, union_all


@dataclass(eq=False)
class BaseModelEnsemble(Model):
    """Several fitted models that score the same rows. Adds their scores, in order, as the array ``scores``."""

    models: Mapping[str, Model]

    def _transform(self, df: DataFrame) -> DataFrame:
        # Offset the suffix by the current column count to avoid name collisions in nested ensembles.
        score_cols = [
            f"_score_{len(df.columns) + index}" for index in range(len(self.models))
        ]
        for score_col, model in zip(score_cols, self.models.values()):
            df = model.transform(df).select(*df.columns, col("score").alias(score_col))
        return df.withColumn("scores", array(*score_cols)).drop(*score_cols)


def fit_base_models(
    examples: Examples,
    learners: Mapping[str, Learner],
    ledger: TrialStore | None = None,
) -> tuple[BaseModelEnsemble, DataFrame]:
    """Fit the learners on all examples and return the ensemble with its out-of-fold ``scores`` per example.

    A ``ledger`` checkpoints each fold's scores and each final model on completion. After an interruption or a change
    to one learner, only the missing fits are run.
    """

    def fit_final_model(name: str) -> Model:
        if ledger is None:
            return learners[name].fit(examples)
        return load_or_fit(
            learners[name], examples, ledger.model_folder(f"{name} {learners[name]!r}")
        )

    def compute_oof_scores(name: str) -> DataFrame:
        scores = score_out_of_fold(examples, [learners[name]], ledger=ledger)
        return materialize(scores.select(*keys, lit(name).alias("model"), "score"))

    keys = [examples.key, "target", "weight", "fold"]
    tasks = [
        partial(step, name)
        for step in (compute_oof_scores, fit_final_model)
        for name in learners
    ]
    results = run_fits(examples.rows.sparkSession, operator.call, tasks)
    scores = results[: len(learners)]
    models = results[len(learners) :]
    return BaseModelEnsemble(dict(zip(learners, models))), pivot_scores(
        union_all(scores), keys, list(learners)
    )


@dataclass(eq=False)
class StackingModel(Model):
    """Adds the base models' ``scores`` and the combined ``score``."""

    panel: BaseModelEnsemble
    combiner: Model

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = self.panel.transform(df).withColumnRenamed("features", "_features")
        combined = self.combiner.transform(scored.withColumn("features", col("scores")))
        return combined.drop("features").withColumnRenamed("_features", "features")


def fit_stacking_model(
    examples: Examples,
    learners: Mapping[str, Learner],
    combiner: Learner = Logistic(),
    ledger: TrialStore | None = None,
) -> StackingModel:
    """Fit the base models, then fit the combiner on out-of-fold scores, since in-sample scores are optimistic."""
    ensemble, oof_df = fit_base_models(examples, learners, ledger)
    return StackingModel(
        ensemble,
        combiner.fit(
            Examples.of(oof_df.withColumnRenamed("scores", "features"), examples.key)
        ),
    )


@dataclass(frozen=True)
class StackingLearner(Learner):
    """Exposes stacking as a ``Learner``. Reassigns the input examples to its own stratified folds."""

    bases: Mapping[str, Learner]
    combiner: Learner = Logistic()
    n_folds: int = 3

    def _fit(self, examples: Examples) -> StackingModel:
        folds_df = stratified_folds(
            examples.rows.drop("fold"), examples.key, n_folds=self.n_folds
        )
        return fit_stacking_model(
            Examples.of(folds_df, examples.key), self.bases, self.combiner
        )
