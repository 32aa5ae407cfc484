"""Shared support for training random forests, boosted trees and neural networks with Spark ML's algorithms.

Fits of up to ``MAX_ESTIMATOR_ROWS`` use Spark ML's estimators. Larger fits run the same algorithms on blocks of rows
(see ``matrices``), with the same hyperparameters but different random samples for trees. Both paths expand weighted
examples into repeated rows, because sampling and leaf sizes are based on row counts and ignore weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from tabwright.learning.base import Learner, Model
from tabwright.learning.examples import Examples, filled_features
from tabwright.learning.fit_queue import room_for
from tabwright.operators.splits import SEED

VECTOR, SCALED_VECTOR = "_vector", "_scaled"
MAX_ESTIMATOR_ROWS = 100_000


def is_large(examples: Examples) -> bool:
    """Return whether the dataset is large enough to benefit from block-based training."""
    return examples.exceeds(MAX_ESTIMATOR_ROWS)


def with_vector(df: DataFrame) -> DataFrame:
    """Add ``features`` as the vector column that Spark ML models expect."""
    return df.withColumn(VECTOR, array_to_vector(filled_features()))


@dataclass(eq=False)
class SparkMlModel(Model):
    """Scores rows with the positive-class probability, averaged over one or more models weighted by ``shares``."""

    models: Sequence[ProbabilisticClassificationModel]
    shares: Sequence[float] = (1.0,)
    scaler: StandardScalerModel | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        df = with_vector(df).withColumn("score", lit(0.0))
        df = self.scaler.transform(df) if self.scaler else df
        for model, weight in zip(self.models, self.shares, strict=True):
            output_params = {
                model.probabilityCol: "_chances",
                model.predictionCol: "",
                model.rawPredictionCol: "",
            }
            score = col("score") + weight * vector_to_array("_chances")[1]
            df = (
                model.transform(df, output_params)
                .withColumn("score", score)
                .drop("_chances")
            )
        return df.withColumn("score", least("score", lit(1.0))).drop(
            VECTOR, SCALED_VECTOR
        )


@dataclass(frozen=True, kw_only=True)
class SparkMlLearner(Learner):
    """Base Spark ML learner. ``max_fit_rows`` limits the training rows (see ``Examples.copies``); None uses all."""

    seed: int = SEED
    max_fit_rows: int | None = None

    def _rows(self, examples: Examples, keys: Column | None = None) -> DataFrame:
        return examples.copies(self.max_fit_rows, self.seed, keys).withColumnRenamed(
            "features", VECTOR
        )

    def _uses_blocks(self, examples: Examples) -> bool:
        return is_large(examples)

    def _room(self, examples: Examples) -> AbstractContextManager[None]:
        return room_for(
            examples.rows.sparkSession,
            min(examples.weight(), self.max_fit_rows or examples.weight()),
        )
