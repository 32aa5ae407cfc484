"""Base classes and shared helpers for classifiers."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from typing import ClassVar, NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrays_zip, broadcast, col, inline, lit

from tabwright.learning.examples import Examples
from tabwright.learning.fit_queue import run_fits
from tabwright.learning.ledger import TrialStore, Trial
from tabwright.runtime import create_local_df, materialize, union_all


class Model(Transformer):
    """A fitted model. All state is held in dataclass fields, which ``model_store`` can save and load."""

    def __post_init__(self) -> None:
        super().__init__()


class FitSpec(NamedTuple):
    """Specification of a single fit: a candidate's hyperparameters and its held-out fold."""

    learner: Learner
    held_out: int | None = None
    candidate_no: int = 0

    def trial(self, with_training_rows: bool) -> Trial:
        """Return the key for this fit's scores in a ``TrialStore``."""
        return Trial(repr(self.learner), self.held_out, with_training_rows)


class Learner(ABC):
    """A model family and its hyperparameters, implemented as a frozen dataclass.

    The fitted model is a Spark ML transformer that adds ``score`` to any DataFrame with a ``features`` column.
    """

    neutral_score: ClassVar[float] = 0.5
    """Decision threshold: the model predicts the positive class above this score."""

    def fit(self, examples: Examples) -> Model:
        """Train on all the examples."""
        _require_both_classes(examples)
        return self._fit(examples)

    @abstractmethod
    def _fit(self, examples: Examples) -> Model: ...

    def _shared_work(self, held_out: int) -> object:
        """Return a grouping key. Fits whose keys have the same ``repr`` are passed to ``_score_fits`` together."""
        return self, held_out

    @classmethod
    def _score_candidates(
        cls, examples: Examples, candidates: Sequence[Learner], df: DataFrame
    ) -> DataFrame:
        """Fit candidates that share computation and add their ``scores`` to ``df``. Assumes identical ones by default."""
        scored_df = candidates[0].fit(examples).transform(df)
        return scored_df.withColumn("scores", array_repeat("score", len(candidates)))

    @classmethod
    def _score_fits(
        cls, examples: Examples, fits: Sequence[FitSpec], with_training_rows: bool
    ) -> DataFrame:
        """Train fold by fold, keeping only the scores. Families that can share scans between folds override this."""

        def score_fold(held_out: int) -> DataFrame:
            candidates, _, candidate_nos = zip(
                *[fit for fit in fits if fit.held_out == held_out]
            )
            eval_df = (
                examples.rows
                if with_training_rows
                else examples.rows.filter(f"fold = {held_out}")
            )
            scored_df = cls._score_candidates(
                examples.without_fold(held_out), candidates, eval_df
            )
            scored_df = materialize(
                scored_df.select(*eval_df.drop("features").columns, "scores")
            )
            score_pairs = arrays_zip(
                lit(list(candidate_nos)).alias("candidate_no"),
                col("scores").alias("score"),
            )
            return scored_df.select(
                "*", lit(held_out).alias("held_out"), inline(score_pairs)
            ).drop("scores")

        return union_all(map(score_fold, sorted({fit.held_out for fit in fits})))


def group_shared_fits(fits: Sequence[FitSpec]) -> list[list[FitSpec]]:
    """Group fits that can be trained together."""
    groups = defaultdict(list)
    for fit in fits:
        groups[repr(fit.learner._shared_work(fit.held_out))].append(fit)
    return list(groups.values())


def score_out_of_fold(
    examples: Examples,
    candidates: Sequence[Learner],
    with_training_rows: bool = False,
    folds: Sequence[int] | None = None,
    ledger: TrialStore | None = None,
) -> DataFrame:
    """Compute out-of-fold scores for every example and candidate. Candidates must be from one model family.

    The result has the examples' columns except ``features``, plus ``candidate_no``, ``held_out`` and
    ``score``. If ``with_training_rows`` is set, each model also scores the rows where ``fold != held_out``.
    ``folds`` limits which folds are held out. Trials already in ``ledger`` are reused, and new ones are recorded in it.
    """
    spark, learner_cls, folds = (
        examples.rows.sparkSession,
        type(candidates[0]),
        folds or examples.folds,
    )
    for fold in (None, *folds):
        _require_both_classes(examples.without_fold(fold))
    fits = [
        FitSpec(learner, fold, candidate_no)
        for candidate_no, learner in enumerate(candidates)
        for fold in folds
    ]

    def score_group(group: Sequence[FitSpec]) -> DataFrame:
        return learner_cls._score_fits(examples, group, with_training_rows).drop(
            "features"
        )

    def get_numbered_trials(group: Sequence[FitSpec]) -> list[tuple[Trial, int]]:
        return [(fit.trial(with_training_rows), fit.candidate_no) for fit in group]

    def score_and_record(group: Sequence[FitSpec]) -> None:
        start_time = time.monotonic()
        ledger.record(get_numbered_trials(group), score_group(group), start_time)

    if ledger is None:
        return union_all(run_fits(spark, score_group, group_shared_fits(fits)))
    completed = ledger.trials()
    unique_fits = {fit.trial(with_training_rows): fit for fit in fits}
    run_fits(
        spark,
        score_and_record,
        group_shared_fits(
            [fit for trial, fit in unique_fits.items() if trial not in completed]
        ),
    )
    return ledger.scores(get_numbered_trials(fits))


def join_parameters(
    examples: Examples,
    fits: Sequence[FitSpec],
    parameters: Sequence[tuple],
    schema: str,
    with_training_rows: bool,
) -> DataFrame:
    """Broadcast-join each fit's small parameter set to the rows it scores, so that all fits share one scan."""
    param_rows = [
        (fold, fit.candidate_no, fit.held_out, *values)
        for fit, values in zip(fits, parameters, strict=True)
        for fold in (examples.folds if with_training_rows else [fit.held_out])
    ]
    params_df = create_local_df(
        examples.rows.sparkSession,
        param_rows,
        f"fold int, candidate_no int, held_out int, {schema}",
    )
    return examples.rows.join(broadcast(params_df), "fold")


def get_l2_params(examples: Examples, c: float) -> dict[str, object]:
    """Return Spark ML params for L2 regularisation: minimise ``c`` times the summed loss plus half the squared weights."""
    return {
        "regParam": 1 / (c * examples.weight()),
        "standardization": False,
        "weightCol": "weight",
    }


def _require_both_classes(examples: Examples) -> None:
    if not examples.has_both_classes:
        raise ValueError("A classifier needs training rows of both classes.")
