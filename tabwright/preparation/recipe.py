"""A preprocessing pipeline that produces ``features``, and its fitted, serializable model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from operator import methodcaller
from pkgutil import resolve_name

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from tabwright.preparation.steps import (
    CategoryEncoderModel,
    EstimatorStep,
    TransformerStep,
)
from tabwright.runtime import run_concurrently
from tabwright.sources import files


@dataclass(eq=False)
class FittedRecipe(TransformerStep):
    """A fitted recipe that produces the same features for any batch or streaming DataFrame with the same columns."""

    steps: Sequence[TransformerStep]

    def _transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df

    def feature_names(self) -> list[str]:
        """Return the name of each element of ``features``."""
        encoders = [
            step for step in self.steps if isinstance(step, CategoryEncoderModel)
        ]
        labels = {
            name: encoder.labels(name)
            for encoder in encoders
            for name in encoder.levels
        }
        return [
            label
            for name in self.steps[-1].columns
            for label in labels.get(name, [name])
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted fill values, categories and scaling statistics to a JSON file."""
        steps = [
            {"step": f"{step.__module__}:{type(step).__name__}", **asdict(step)}
            for step in self.steps
        ]
        files.write_text(spark, path, json.dumps(steps, indent=1, ensure_ascii=False))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedRecipe:
        """Load a recipe written by ``save``."""
        steps = []
        for fields in json.loads(files.read_text(spark, path)):
            step_cls = resolve_name(fields.pop("step"))
            if not issubclass(step_cls, TransformerStep):
                raise ValueError(
                    f"{path} names {step_cls}, which is no preparation step."
                )
            steps.append(step_cls(**fields))
        return cls(steps)


class Recipe(Estimator):
    """A pipeline of steps, each fitted on the output of the previous ones. The last must be an ``Assembler``.

    Steps grouped in a tuple must read different columns and are fitted concurrently. ``fit_where`` is a SQL
    predicate that selects the training rows.
    """

    def __init__(
        self,
        *steps: TransformerStep | EstimatorStep | tuple[EstimatorStep, ...],
        fit_where: str = "true",
    ):
        super().__init__()
        self.steps = list(steps)
        self.fit_where = fit_where

    def _fit(self, df: DataFrame) -> FittedRecipe:
        df = df.filter(self.fit_where)
        fitted_steps = []
        n_applied = 0
        for step in self.steps:
            if isinstance(step, TransformerStep):
                fitted_steps.append(step)
                continue
            df = FittedRecipe(fitted_steps[n_applied:]).transform(df)
            n_applied = len(fitted_steps)
            estimators = step if isinstance(step, tuple) else [step]
            fitted_steps += run_concurrently(
                df.sparkSession, methodcaller("fit", df), estimators
            )
        return FittedRecipe(fitted_steps)
