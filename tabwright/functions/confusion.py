"""Binary classification metrics, as expressions over the confusion matrix columns ``tp``, ``fp``, ``fn`` and ``tn``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from tabwright.functions.values import multiply_exact

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def cell_counts(
    actual: Column, predicted: Column, weight: Column | None = None
) -> list[Column]:
    """Build aggregates for the four confusion matrix counts from boolean actual and predicted labels."""
    weight = lit(1) if weight is None else weight
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        coalesce(F.sum(when(cell, weight)), lit(0)).alias(name)
        for name, cell in zip(CONFUSION_CELLS, cells)
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return safe_divide(expr("tp + tn"), expr("tp + fp + fn + tn"))


def f1() -> Column:
    """Return the F1 score of the positive class."""
    return safe_divide(expr("2 * tp"), expr("2 * tp + fp + fn"))


def positive_recall() -> Column:
    """Return the true positive rate (sensitivity)."""
    return safe_divide(col("tp"), expr("tp + fn"))


def negative_recall() -> Column:
    """Return the true negative rate (specificity)."""
    return safe_divide(col("tn"), expr("tn + fp"))


def balanced_accuracy() -> Column:
    """Return the mean recall of the two classes, or null if a class is absent.

    The recalls are summed over a common denominator in integer arithmetic, so that equal fractions compare equal.
    """
    positives = expr("tp + fn")
    negatives = expr("tn + fp")
    numerator = multiply_exact(col("tp"), negatives) + multiply_exact(
        col("tn"), positives
    )
    return try_divide(
        numerator.cast("double"),
        2 * multiply_exact(positives, negatives).cast("double"),
    )
