"""Convert one-hot features to categorical features for Spark ML's tree models.

Tree training cost grows with the number of features, most of which are binary indicators. A contiguous run of mutually
exclusive indicators is equivalent to one categorical feature, which Spark ML can also split into any two sets of levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_and, lit

from tabwright.learning.examples import Examples, to_list_array
from tabwright.learning.spark_ml import VECTOR
from tabwright.runtime import distribute_library


def _columns(features: pa.Array) -> np.ndarray:
    """Return a matrix with one row per feature, filling nulls with 0."""
    return (
        features.flatten().fill_null(0).to_numpy().reshape(len(features), -1).T.copy()
    )


def _compute_indicator_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield indicator statistics for each batch, fold and feature.

    ``place`` is the feature index and ``is_indicator`` is true if all its values are 0 or 1. ``nearest`` is the index
    of the closest preceding feature that is nonzero in any row where this feature is nonzero, or -1 if there is none.
    """
    for batch in batches:
        for fold in batch["fold"].unique().drop_null().to_pylist():
            columns = _columns(batch["features"].filter(pc.equal(batch["fold"], fold)))
            last_nonzero = np.full(columns.shape[1], -1)
            conflicts = []
            for index, is_nonzero in enumerate(columns != 0):
                conflicts.append(np.where(is_nonzero, last_nonzero, -1).max())
                last_nonzero = np.where(is_nonzero, index, last_nonzero)
            stats = {
                "is_indicator": ((columns == 0) | (columns == 1)).all(axis=1),
                "nearest": conflicts,
            }
            yield pa.record_batch(
                {
                    "fold": np.full(len(columns), fold),
                    "place": np.arange(len(columns)),
                    **stats,
                }
            )


def _collect_indicator_stats_by_fold(rows: DataFrame) -> list[Row]:
    distribute_library(rows.sparkSession)
    schema = "fold bigint, place bigint, is_indicator boolean, nearest bigint"
    grouped_stats = (
        rows.select("fold", "features")
        .mapInArrow(_compute_indicator_stats, schema)
        .groupBy("fold", "place")
    )
    return grouped_stats.agg(bool_and("is_indicator"), F.max("nearest")).collect()


def _get_indicator_stats(examples: Examples) -> list[Row]:
    return _collect_indicator_stats_by_fold(examples.rows)


def _lengths(stats: Iterable[Row], width: int, max_length: int) -> list[int]:
    stats_by_feature = {}
    for _, index, is_indicator, conflict in stats:
        all_indicator, max_conflict = stats_by_feature.get(index, (True, -1))
        stats_by_feature[index] = is_indicator and all_indicator, max(
            conflict, max_conflict
        )

    lengths, in_indicator_run = [], False
    for index in range(width):
        is_indicator, nearest_conflict = stats_by_feature.get(index, (True, -1))
        if (
            in_indicator_run
            and is_indicator
            and nearest_conflict < index - lengths[-1]
            and lengths[-1] < max_length
        ):
            lengths[-1] += 1
        else:
            lengths.append(1)
        in_indicator_run = is_indicator
    return lengths


def run_lengths(rows: DataFrame, width: int, max_length: int) -> list[int]:
    """Return the run lengths of mutually exclusive indicators in ``features``. Other features form runs of length 1."""
    return _lengths(
        _collect_indicator_stats_by_fold(rows.withColumn("fold", lit(0))),
        width,
        max_length,
    )


def _first_active_index(run: np.ndarray) -> np.ndarray:
    """Return the 1-based row index of the first 1 in each column, or 0 if there is none."""
    descending_ranks = np.arange(len(run), 0, -1, np.min_scalar_type(len(run)))
    return np.append(0.0, descending_ranks).take(
        ((run == 1) * descending_ranks[:, None]).max(axis=0)
    )


def compute_category_codes(
    columns: np.ndarray, lengths: Sequence[int]
) -> list[np.ndarray]:
    """Compute the vector elements for ``with_categories`` from a matrix with one row per feature."""
    runs = np.split(columns, np.cumsum(lengths))[:-1]
    return [run[0] if len(run) == 1 else _first_active_index(run) for run in runs]


def with_categories(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add a feature vector column with one element per run.

    A run of multiple indicators is encoded as the 1-based index of the active indicator, or 0 if none is active.
    """

    def encode_batch(features: pa.Array) -> pa.Array:
        return to_list_array(
            np.column_stack(compute_category_codes(_columns(features), lengths)).astype(
                float
            )
        )

    distribute_library(rows.sparkSession)
    attributes = {"numeric": [], "nominal": []}
    for index, length in enumerate(lengths):
        if length == 1:
            attributes["numeric"].append({"idx": index})
        else:
            attributes["nominal"].append({"idx": index, "num_vals": length + 1})
    metadata = {
        "ml_attr": {
            "attrs": {k: v for k, v in attributes.items() if v},
            "num_attrs": len(lengths),
        }
    }
    encoded_features = arrow_udf(encode_batch, "array<double>")("features")
    return rows.select(
        "*", array_to_vector(encoded_features).alias(VECTOR, metadata=metadata)
    )


def _encode_categories(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    return with_categories(rows, lengths).drop("features")


def get_one_hot_run_lengths(examples: Examples, max_length: int) -> list[int]:
    """Return the ``run_lengths`` for the examples, using only rows from their selected folds.

    Per-fold statistics are computed in a single scan and reused across fold selections.
    """
    stats = [
        row
        for row in examples.shared(_get_indicator_stats)
        if row.fold in examples.folds
    ]
    return _lengths(stats, examples.width, max_length)


def get_category_encoded_rows(
    examples: Examples, max_length: int
) -> tuple[list[int], DataFrame]:
    """Return the examples' ``run_lengths`` and their stored copies encoded by ``with_categories``.

    Calls that produce the same run lengths reuse one table.
    """
    lengths = get_one_hot_run_lengths(examples, max_length)
    return lengths, examples.encoded_copies(_encode_categories, tuple(lengths))
