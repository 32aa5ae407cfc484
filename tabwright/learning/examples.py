"""Labelled examples for model training."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tabwright.functions.values import quoted
from tabwright.operators.splits import SEED
from tabwright.runtime import ScratchTables, materialize

Derived = TypeVar("Derived")

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000
# A fit runs hundreds of short jobs in which every task sends a full set of aggregates, so prefer fewer, larger tasks.
MIN_TASKS = 24


def filled_features() -> Column:
    """Return ``features`` with nulls imputed as 0, which is the mean after scaling."""
    has_nulls = expr("array_contains(features, double('inf')) is null")
    return when(has_nulls, expr("transform(features, x -> coalesce(x, 0D))")).otherwise(
        col("features")
    )


def to_matrix(features: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def deduplicate_with_weights(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate labelled rows by ``key``, recording each key's row count as ``weight``.

    Models still count every duplicate, but a hot key cannot overload a task or span two folds.
    """
    # Duplicates should be identical; taking the max keeps the result deterministic if they are not.
    representative = F.max(struct(*map(quoted, rows.drop(key).columns))).alias("_copy")
    deduplicated_df = (
        rows.filter("target is not null")
        .groupBy(key)
        .agg(count("*").alias("weight"), representative)
    )
    return deduplicated_df.select(key, "weight", "_copy.*")


def get_fit_task_count(n_rows: int, max_rows_per_task: int = MAX_ROWS_PER_TASK) -> int:
    """Return the number of tasks for a fit on ``n_rows`` rows, independent of the Spark session."""
    return max(
        min(MIN_TASKS, math.ceil(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / max_rows_per_task),
    )


def _vectorize_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("features"))


def _expand_and_repartition(
    examples: Examples, encode: Callable[..., DataFrame], *settings: Hashable
) -> DataFrame:
    """Expand each example into ``weight`` rows, hash-partitioned by key and copy number to avoid skew.

    Spark ML seeds its sampling per partition. Partitioning and row order depend only on the data, so the same seed
    always produces the same model.
    """
    n_tasks = get_fit_task_count(examples.weight())
    key = quoted(examples.key)
    encoded_df = encode(examples.rows, *settings).withColumnRenamed("target", "label")
    chunks_df = encoded_df.selectExpr(
        "*", f"explode(sequence(0, weight - 1, {MIN_ROWS_PER_TASK})) as first_copy"
    )
    copy_no_expr = f"explode(sequence(first_copy, least(first_copy + {MIN_ROWS_PER_TASK}, weight) - 1)) as copy_no"
    if examples.has_many_copies:
        # With many duplicates the explode itself is expensive, so distribute it across tasks too.
        chunks_df = chunks_df.repartition(n_tasks, key, "first_copy")
    expanded_df = (
        chunks_df.selectExpr("*", copy_no_expr)
        .drop("weight", "first_copy")
        .repartition(n_tasks, key, "copy_no")
    )
    return examples.store(expanded_df.sortWithinPartitions(key, "copy_no"))


def _expand_as_vectors(examples: Examples) -> DataFrame:
    return examples.encoded_copies(_vectorize_features)


def _sample_expanded_rows(examples: Examples, max_rows: int, seed: int) -> DataFrame:
    """Sample about ``max_rows`` expanded rows with a seeded hash, and repartition for the sample size."""
    is_sampled = (
        pmod(xxhash64(lit(seed), examples.key, "copy_no"), lit(examples.weight()))
        < max_rows
    )
    sampled_df = _expand_as_vectors(examples).filter(is_sampled)
    key_cols = (quoted(examples.key), "copy_no")
    return examples.store(
        sampled_df.repartition(
            get_fit_task_count(max_rows), *key_cols
        ).sortWithinPartitions(*key_cols)
    )


class Examples:
    """A checkpointed table ``(key, target, weight, fold, features)`` with one row per integer key."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        fold_stats: Sequence[Row],
        full_dataset: Examples | None = None,
        scratch: ScratchTables | None = None,
    ):
        self.rows = rows
        self.key = key
        self._scratch = scratch
        self._tallies = fold_stats
        self._whole = full_dataset or self
        self._derived: dict[Hashable, object] = {}
        self._lock = threading.RLock()

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, scratch: ScratchTables | None = None
    ) -> Examples:
        """Create examples from labelled rows with unique keys. ``weight`` defaults to 1 and ``fold`` to 0.

        If ``scratch`` is given, the rows and their expanded copies stay checkpointed only until it closes.
        """
        defaults = {"weight": lit(1).cast("bigint"), "fold": lit(0)}
        rows = rows.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in rows.columns
            }
        )
        checkpoint = scratch.materialize if scratch else materialize
        rows = checkpoint(
            rows.select(
                key, "target", "weight", "fold", filled_features().alias("features")
            )
        )
        fold_stats_df = rows.groupBy("fold", "target").agg(
            count("*").alias("n_rows"),
            F.sum("weight").alias("weight"),
            F.max("weight").alias("max_weight"),
            F.max(size("features")).alias("width"),
        )
        return cls(rows, key, fold_stats_df.collect(), scratch=scratch)

    @property
    def n_rows(self) -> int:
        """The number of distinct examples."""
        return sum(stats.n_rows for stats in self._tallies)

    @property
    def width(self) -> int:
        """The number of features."""
        return max((stats.width for stats in self._tallies), default=0)

    @property
    def folds(self) -> list[int]:
        """The sorted IDs of the non-empty folds."""
        return sorted({stats.fold for stats in self._tallies})

    @property
    def has_both_classes(self) -> bool:
        """Whether both positive and negative examples are present."""
        return bool(self.weight(0) and self.weight(1))

    @property
    def has_many_copies(self) -> bool:
        """Whether most rows are duplicates, or any example's weight exceeds ``MIN_ROWS_PER_TASK``."""
        return self.weight() > 2 * self.n_rows or any(
            stats.max_weight > MIN_ROWS_PER_TASK for stats in self._tallies
        )

    def weight(self, target: int | None = None) -> int:
        """Return the row count, including duplicates, for class ``target``, or for both classes by default."""
        return sum(
            stats.weight for stats in self._tallies if target in (None, stats.target)
        )

    def exceeds(self, max_rows: int | None) -> bool:
        """Return whether the row count, including duplicates, exceeds ``max_rows``."""
        return max_rows is not None and self.weight() > max_rows

    def without_fold(self, fold: int | None) -> Examples:
        """Return the training examples that remain when ``fold`` is held out."""
        if fold is None:
            return self
        fold_stats = [stats for stats in self._tallies if stats.fold != fold]
        return Examples(
            self.rows.filter(f"fold != {fold}"),
            self.key,
            fold_stats,
            self._whole,
            self._scratch,
        )

    def copies(
        self, max_rows: int | None = None, seed: int = SEED, keys: Column | None = None
    ) -> DataFrame:
        """Return ``label`` and ``features``, with each example expanded into ``weight`` rows.

        All folds and models read one checkpointed table. Above ``max_rows``, a seeded hash samples about that many
        rows, at the same rate for each class. ``keys`` is an additional filter on the key column.
        """
        df = (
            self.derived(_sample_expanded_rows, max_rows, seed)
            if self.exceeds(max_rows)
            else _expand_as_vectors(self)
        )
        df = df if keys is None else df.filter(keys)
        return df.select("label", "features")

    def encoded_copies(
        self, encode: Callable[..., DataFrame], *settings: Hashable
    ) -> DataFrame:
        """Return all expanded rows, partitioned like ``copies``, with features encoded by ``encode(rows, *settings)``.

        All folds are encoded and checkpointed together, once.
        """
        return self.shared(_expand_and_repartition, encode, *settings).filter(
            col("fold").isin(self.folds)
        )

    def as_vectors(
        self, features: Column | str = "features", max_rows_per_task: int | None = None
    ) -> DataFrame:
        """Return ``(key, label, weight, features)`` in the format Spark ML estimators expect.

        If there are more than ``max_rows_per_task`` rows, repartition them evenly before computing ``features``.
        """
        df = self.rows
        vector = array_to_vector(features).alias("features")
        if max_rows_per_task and self.n_rows > max_rows_per_task:
            df = df.repartition(
                get_fit_task_count(self.n_rows, max_rows_per_task), quoted(self.key)
            )
        return df.select(self.key, col("target").alias("label"), "weight", vector)

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame with the same lifetime as these examples."""
        return self._scratch.materialize(rows) if self._scratch else materialize(rows)

    def derived(self, build: Callable[..., Derived], *settings: Hashable) -> Derived:
        """Return ``build(self, *settings)``, memoized across all models trained on these examples."""
        with self._lock:
            if (build, settings) not in self._derived:
                self._derived[build, settings] = build(self, *settings)
            return self._derived[build, settings]

    def shared(self, build: Callable[..., Derived], *settings: Hashable) -> Derived:
        """Like ``derived``, but over all folds, including held-out ones. Callers must filter to their own folds."""
        return self._whole.derived(build, *settings)
