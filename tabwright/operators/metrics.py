"""Evaluation metrics for binary classifiers.

The input must have non-null ``target`` (0 or 1) and ``score`` columns, plus any grouping columns listed in ``by``,
such as the model or the fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tabwright.functions import confusion
from tabwright.functions.values import double_array, multiply_exact
from tabwright.operators.placements import rank_sums
from tabwright.operators.reshape import with_rank
from tabwright.operators.running_totals import running_totals
from tabwright.operators.section_wins import section_wins
from tabwright.runtime import ScratchTables, stored

DEFAULT_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def _is_positive() -> Column:
    return col("target") == 1


def _meets_default_threshold() -> Column:
    return col("score") >= DEFAULT_THRESHOLD


def confusion_counts(
    df: DataFrame,
    by: Sequence[str],
    predicted: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. By default, scores of at least 0.5 are predicted positive."""
    predicted = _meets_default_threshold() if predicted is None else predicted
    return df.groupBy(*by).agg(
        *confusion.cell_counts(_is_positive(), predicted, weight)
    )


def confusion_matrix(
    counts: DataFrame, by: Sequence[str], negative_label: str, positive_label: str
) -> DataFrame:
    """Unpivot ``confusion_counts`` to four ``(actual, predicted, n)`` rows per group, using the given class labels."""
    cells = {
        "tn": (negative_label, negative_label),
        "fp": (negative_label, positive_label),
        "fn": (positive_label, negative_label),
        "tp": (positive_label, positive_label),
    }
    rows = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(cell).alias("n"),
        )
        for cell, (actual, predicted) in cells.items()
    ]
    return counts.select(*by, inline(array(*rows)))


def classification_report(
    counts: DataFrame, by: Sequence[str], negative_label: str, positive_label: str
) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1, with support, from ``confusion_counts``."""
    tp, fp, fn, tn = map(col, confusion.CONFUSION_CELLS)
    n_negative = tn + fp
    n_positive = tp + fn
    n = tp + fp + fn + tn

    def compute_class_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> list[Column]:
        return [
            confusion.safe_divide(true_positives, true_positives + false_positives),
            confusion.safe_divide(true_positives, true_positives + false_negatives),
            confusion.safe_divide(
                2 * true_positives,
                2 * true_positives + false_positives + false_negatives,
            ),
        ]

    def build_row(label: str, metrics: list[Column], support: Column) -> Column:
        metric_cols = [
            value.alias(name)
            for name, value in zip(("precision", "recall", "f1"), metrics)
        ]
        return struct(
            lit(label).alias("report_row"), *metric_cols, support.alias("support")
        )

    neg_metrics = compute_class_metrics(tn, fn, fp)
    pos_metrics = compute_class_metrics(tp, fp, fn)
    rows = array(
        build_row(negative_label, neg_metrics, n_negative),
        build_row(positive_label, pos_metrics, n_positive),
        build_row("macro", [(a + b) / 2 for a, b in zip(neg_metrics, pos_metrics)], n),
        build_row(
            "weighted",
            [
                (a * n_negative + b * n_positive) / n
                for a, b in zip(neg_metrics, pos_metrics)
            ],
            n,
        ),
    )
    return counts.filter(n > 0).select(
        *by, inline(rows), confusion.accuracy().alias("accuracy")
    )


def log_loss() -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    true_class_prob = when(_is_positive(), col("score")).otherwise(1 - col("score"))
    return avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY))))


def leaderboard(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy, F1 and log loss per group and rank by accuracy. Tied groups share a rank."""
    totals = df.groupBy(*by).agg(
        count("*").alias("n"),
        log_loss().alias("log_loss"),
        *confusion.cell_counts(_is_positive(), _meets_default_threshold()),
    )
    metrics = totals.select(
        *by,
        "n",
        confusion.accuracy().alias("accuracy"),
        confusion.f1().alias("f1"),
        "log_loss",
    )
    return with_rank(metrics, desc("accuracy"), ties_share=True)


def calibration(df: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute ``n``, ``mean_score`` and the observed ``positive_share`` per group and non-empty score bin.

    Bins have equal width and include their lower edge; the last also includes 1. ``calibration_error`` is the group's
    mean absolute difference between ``mean_score`` and ``positive_share``, weighted by ``n``.
    """
    # Multiplying by the number of bins would round scores just below an edge up into the next bin.
    bin_index = sum(
        ((col("score") >= edge / n_bins).cast("int") for edge in range(1, n_bins)),
        lit(0),
    )
    bins = df.groupBy(*by, bin_index.alias("bin")).agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("target").alias("positive_share"),
    )
    group_window = Window.partitionBy(lit(0), *by)
    weighted_error_sum = F.sum(expr("n * abs(mean_score - positive_share)")).over(
        group_window
    )
    return bins.withColumn(
        "calibration_error", weighted_error_sum / F.sum("n").over(group_window)
    )


def _count_per_score(df: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    return df.groupBy(*by, "score").agg(
        F.sum(when(_is_positive(), weight).otherwise(0)).alias("positives_at"),
        F.sum(when(_is_positive(), 0).otherwise(weight)).alias("negatives_at"),
    )


def score_distribution(
    df: DataFrame, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return one row per group and distinct score, with each class's count, cumulative count and group total.

    The columns are ``positives_at``, ``positives`` and ``positives_all``, and likewise for ``negatives``.
    """
    counts = _count_per_score(df, by, lit(1) if weight is None else weight)
    count_cols = {"positives": col("positives_at"), "negatives": col("negatives_at")}
    return running_totals(counts, by, ["score"], count_cols)


def _area_under_curve(
    distribution: DataFrame, by: Sequence[str], doubled_wins: Column
) -> DataFrame:
    doubled_u_statistic = F.sum(doubled_wins)
    n_positive = F.sum("positives_at")
    n_negative = F.sum("negatives_at")
    auc = try_divide(
        doubled_u_statistic.cast("double"),
        2 * multiply_exact(n_positive, n_negative).cast("double"),
    )
    return distribution.groupBy(*by).agg(
        n_positive.alias("n_positive"), n_negative.alias("n_negative"), auc.alias("auc")
    )


def roc_auc(
    df: DataFrame, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute class counts and the exact ``auc`` per group. Ties count as half; AUC is null if a class is absent."""
    sections = section_wins(df, list(by), lit(1) if weight is None else weight)
    cumulative_negatives = F.sum("negatives_at").over(
        Window.partitionBy(lit(0), *by).orderBy("section")
    )
    doubled_wins = col("doubled_wins") + multiply_exact(
        col("positives_at"), expr("2 * (negatives - negatives_at)")
    )
    return _area_under_curve(
        sections.withColumn("negatives", cumulative_negatives), by, doubled_wins
    )


def approx_roc_auc(
    df: DataFrame, by: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error`` in one scan that shuffles only quantile sketches.

    Each class is summarized by evenly spaced quantiles of its scores. Unlike fixed bins, quantiles adapt to
    dense regions of the score distribution.
    """
    n_points = round(2 / max_error)
    midpoints = double_array((i + 0.5) / n_points for i in range(n_points))
    sketches = df.groupBy(*by, "target").agg(
        count("*").alias("n"),
        percentile_approx("score", midpoints, 4 * n_points).alias("scores"),
    )
    counts = _count_per_score(
        sketches.withColumn("score", explode("scores")), by, col("n")
    )
    window = Window.partitionBy(lit(0), *by).orderBy("score")
    doubled_wins = multiply_exact(
        col("positives_at"), expr("2 * negatives - negatives_at")
    )
    auc_df = _area_under_curve(
        counts.withColumn("negatives", F.sum("negatives_at").over(window)),
        by,
        doubled_wins,
    )
    return auc_df.withColumns(
        {name: expr(f"{name} div {n_points}") for name in ("n_positive", "n_negative")}
    )


def auc_difference(df: DataFrame, by: Sequence[str], n_models: int) -> DataFrame:
    """Compute ``auc_a``, ``auc_b`` and the ``std_error`` of their difference for all indices ``a < b`` in ``scores``.

    Each pair is evaluated on rows where both scores are non-null, and is omitted unless at least two rows of each class
    remain. The standard error is derived from placement values (DeLong, DeLong and Clarke-Pearson 1988).
    """
    variance_sql = "greatest(squared_gaps - gaps * gaps / n, 0) / 4 / (n - 1) / n_others / n_others"
    pair_keys = [*by, "a", "b"]
    with ScratchTables(df.sparkSession) as scratch:
        stored_df = scratch.store(
            df.select(*by, "target", col("scores").cast("array<double>"))
        )
        partial_sums = rank_sums(stored_df, list(by), n_models)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in partial_sums.drop(*pair_keys, "target").columns
        ]
        class_totals = partial_sums.groupBy(*pair_keys, "target").agg(*sum_exprs)
        return stored(
            class_totals.withColumn(
                "n_others", F.sum("n").over(Window.partitionBy(pair_keys)) - col("n")
            )
            .filter("n > 1 and n_others > 1")
            .groupBy(pair_keys)
            .agg(
                expr("sum(n * target)").alias("n_positive"),
                expr("sum(n * (1 - target))").alias("n_negative"),
                *[
                    expr(f"sum(target * ranks_{model} / 2 / n / n_others)").alias(
                        f"auc_{model}"
                    )
                    for model in "ab"
                ],
                expr(f"sqrt(sum({variance_sql} / n))").alias("std_error"),
            )
        )
