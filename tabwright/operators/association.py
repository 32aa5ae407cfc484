"""Measures of association between columns: correlation, contingency tables, chi-square and Cramer's V."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabwright.functions.values import column, finite, quoted, multiply_exact
from tabwright.operators.profile import LOW_CARDINALITY
from tabwright.operators.reshape import lower_triangle, unpivot_text_values, with_rank
from tabwright.runtime import skew_safe_join, create_local_df, materialize

NOISE_LEVEL = 0.05

Pairs = Sequence[tuple[str, str]]


def _unpivot_pairs(
    df: DataFrame, pairs: Pairs, value_fn: Callable[[str], Column]
) -> DataFrame:
    """Unpivot to ``(pair_no, a, b)`` for every row and column pair where both values are non-null."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    positions = ", ".join(
        f"({pair_no}, {columns.index(a)}, {columns.index(b)})"
        for pair_no, (a, b) in enumerate(pairs)
    )
    return (
        df.select(array(*map(value_fn, columns)).alias("cells"))
        .selectExpr("cells", f"inline(array({positions})) as (pair_no, a, b)")
        .selectExpr("pair_no", "cells[a] as a", "cells[b] as b")
        .filter("a is not null and b is not null")
    )


def _level_hash(name: str) -> Column:
    """Hash a categorical value to 64 bits, which is much faster to aggregate across many pairs than a string."""
    return expr(f"if({quoted(name)} is null, null, xxhash64({quoted(name)}))")


def _pair_names(df: DataFrame, pairs: Pairs) -> DataFrame:
    rows = [(pair_no, *pair) for pair_no, pair in enumerate(pairs)]
    return create_local_df(
        df.sparkSession, rows, "pair_no int, column_a string, column_b string"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` per column pair over the ``n`` rows where both are finite; null if either is constant."""
    pairs = lower_triangle(columns)
    # Spark's corr divides by zero on a constant column, which raises an error in ANSI mode.
    r = expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))")
    correlations = (
        _unpivot_pairs(df, pairs, finite)
        .groupBy("pair_no")
        .agg(
            count("*").alias("n"), when(F.abs(r) > 1, signum(r)).otherwise(r).alias("r")
        )
    )
    return (
        _pair_names(df, pairs)
        .join(correlations, "pair_no", "left")
        .na.fill(0, ["n"])
        .drop("pair_no")
    )


def crosstab(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    classes: Sequence[str],
    max_levels: int = LOW_CARDINALITY,
) -> DataFrame:
    """Return the row count ``n`` per column, category and target class, including zero counts.

    ``share`` is the class's proportion within the category, set only for columns with fewer than ``max_levels``
    distinct values.
    """
    class_counts = [
        struct(lit(label).alias(target), count_if(column(target) == label).alias("n"))
        for label in classes
    ]
    categories = (
        unpivot_text_values(df, columns, keep=[target])
        .groupBy("column_name", col("value").alias("category"))
        .agg(
            array(*class_counts).alias("cells"),
            count_if(column(target).isin(*classes)).alias("total"),
        )
        .transform(materialize)
    )
    # Safe to broadcast: one row per requested column, regardless of data size.
    n_levels = categories.groupBy("column_name").agg(count("*").alias("n_levels"))
    share = when(col("n_levels") < max_levels, col("n") / col("total"))
    return (
        categories.filter("total > 0")
        .join(broadcast(n_levels), "column_name")
        .select("*", inline("cells"))
        .select("column_name", "category", column(target), "n", share.alias("share"))
    )


def chi_square(cells: DataFrame, by: str) -> DataFrame:
    """Compute Pearson's chi-square per contingency table in ``(by, a, b, observed)``, with Yates' correction if 2x2.

    The input is sparse and lists only non-empty cells. Each empty cell contributes its expected count, and these sum
    to n minus the expected counts of the listed cells, so the dense table is never built.
    """
    row_totals = cells.groupBy(by, "a").agg(F.sum("observed").alias("row_total"))
    column_totals = cells.groupBy(by, "b").agg(F.sum("observed").alias("column_total"))
    table_sizes = (
        row_totals.groupBy(by)
        .agg(F.sum("row_total").alias("n"), count("*").alias("n_rows"))
        .join(column_totals.groupBy(by).agg(count("*").alias("n_columns")), by)
    )
    n = col("n")
    row_total = col("row_total")
    column_total = col("column_total")
    margin_product = multiply_exact(row_total, column_total)
    expected = margin_product.cast("double") / n
    abs_diff = F.abs(col("observed") - expected)
    pearson = (
        F.sum(abs_diff * abs_diff / expected)
        + (multiply_exact(n, n) - F.sum(margin_product)).cast("double") / n
    )
    # All four cells of a 2x2 table have the same |observed - expected|, so any one determines the statistic.
    opposite_expected = (
        multiply_exact(n - row_total, n - column_total).cast("double") / n
    )
    yates = F.max(
        try_divide(
            F.pow(greatest(abs_diff - 0.5, lit(0.0)), 2) * n,
            expected * opposite_expected,
        )
    )
    for totals, join_keys in (
        (row_totals, [by, "a"]),
        (column_totals, [by, "b"]),
        (table_sizes, [by]),
    ):
        cells = skew_safe_join(cells, totals, join_keys)
    statistic = when(expr("n_rows = 2 and n_columns = 2"), yates).otherwise(pearson)
    return cells.groupBy(by, "n", "n_rows", "n_columns").agg(
        statistic.alias("chi_square")
    )


def _cramers_v() -> Column:
    """Compute bias-corrected Cramer's V (Bergsma 2013) from the output columns of ``chi_square``."""
    n = col("n").cast("double")
    row_dof = col("n_rows") - 1.0
    column_dof = col("n_columns") - 1.0
    phi_squared = greatest(
        col("chi_square") / n - try_divide(row_dof * column_dof, n - 1), lit(0.0)
    )
    min_dof = least(
        *[dof - try_divide(dof * dof, n - 1) for dof in (row_dof, column_dof)]
    )
    return coalesce(sqrt(try_divide(phi_squared, min_dof)), lit(0.0))


def pair_associations(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of string columns, over the rows where both are non-null."""
    cells = _unpivot_pairs(df, pairs, _level_hash).groupBy("pair_no", "a", "b").count()
    stats = chi_square(
        materialize(cells.withColumnRenamed("count", "observed")), "pair_no"
    )
    return stats.join(_pair_names(df, pairs), "pair_no").select(
        "column_a", "column_b", "n", "chi_square", _cramers_v().alias("cramers_v")
    )


def association_ranking(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    noise_threshold: float = NOISE_LEVEL,
) -> DataFrame:
    """Rank string columns by Cramer's V against the target, flagging those below ``noise_threshold``."""
    associations = pair_associations(df, [(name, target) for name in columns]).select(
        col("column_a").alias("column_name"),
        "n",
        "chi_square",
        "cramers_v",
        (col("cramers_v") < noise_threshold).alias("is_noise"),
    )
    return with_rank(associations, desc("cramers_v"), "column_name")
