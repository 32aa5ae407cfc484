"""Decision threshold tuning for binary classifiers.

Every metric is a step function of the threshold that changes only at an observed score. Numerical search
stalls on the plateaus, so all observed scores are evaluated in one sorted pass instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tabwright.functions.confusion import CONFUSION_CELLS
from tabwright.operators.metrics import score_distribution

MIN_THRESHOLD = 0.01
MAX_THRESHOLD = 0.99


def threshold_sweep(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    min_threshold: float = MIN_THRESHOLD,
    max_threshold: float = MAX_THRESHOLD,
) -> DataFrame:
    """Return confusion matrix counts per group at both threshold bounds and every distinct score between them."""
    distribution_df = score_distribution(scored_df, group_cols)
    interior_df = distribution_df.filter(
        (col("score") > min_threshold) & (col("score") < max_threshold)
    ).selectExpr(
        *group_cols,
        "score as threshold",
        "positives_all - positives + positives_at as tp",
        "negatives_all - negatives + negatives_at as fp",
        "positives - positives_at as fn",
        "negatives - negatives_at as tn",
    )

    def build_confusion_agg(threshold: float) -> Column:
        prediction = (col("score") >= threshold).cast("int")
        indicators = {
            "tp": prediction,
            "fp": prediction,
            "fn": 1 - prediction,
            "tn": 1 - prediction,
        }
        count_cols = {
            "tp": "positives_at",
            "fp": "negatives_at",
            "fn": "positives_at",
            "tn": "negatives_at",
        }
        counts = [
            F.sum(indicators[cell] * col(count_cols[cell])).alias(cell)
            for cell in CONFUSION_CELLS
        ]
        return struct(lit(threshold).alias("threshold"), *counts)

    bounds_df = distribution_df.groupBy(*group_cols).agg(
        array(
            build_confusion_agg(min_threshold), build_confusion_agg(max_threshold)
        ).alias("bounds")
    )
    return interior_df.unionByName(
        bounds_df.select(*group_cols, inline("bounds")).filter("tp is not null")
    )


def best_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], objective: Column
) -> DataFrame:
    """Return the ``threshold`` that maximises ``objective`` per group, with its objective value and confusion counts.

    ``objective`` is any expression over ``tp``, ``fp``, ``fn`` and ``tn``. Ties are broken by the highest
    threshold, and groups with a null objective are excluded.
    """
    candidates_df = threshold_sweep(scored_df, group_cols).withColumn(
        "objective", objective
    )
    best_df = candidates_df.groupBy(*group_cols).agg(
        F.max(struct("objective", "threshold", *CONFUSION_CELLS)).alias("best")
    )
    return best_df.select(*group_cols, "best.*").filter("objective is not null")


def best_threshold(scored_df: DataFrame, objective: Column) -> Row | None:
    """Return the ``best_thresholds`` row for a single model, or None if the objective is undefined for the data."""
    return best_thresholds(scored_df, [], objective).first()
