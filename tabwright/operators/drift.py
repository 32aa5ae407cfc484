"""Per-column distribution drift between a training table and a test table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, struct, when
from pyspark.sql.types import IntegralType, NumericType

from tabwright.functions.values import column, finite
from tabwright.operators.reshape import columns_of_type, unpivot
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import run_concurrently, create_local_df, materialize, union_all

_SPLITS = ("train", "test")


def _value_counts(
    train: DataFrame, test: DataFrame, exprs: dict[str, Column]
) -> DataFrame:
    """Count occurrences of each ``value`` per column and split. All missing values are counted under null."""
    split_dfs = [
        unpivot(df, exprs).withColumn("side", lit(split))
        for split, df in zip(_SPLITS, (train, test))
    ]
    counts = [count_if(col("side") == split).alias(f"in_{split}") for split in _SPLITS]
    return materialize(
        union_all(split_dfs).groupBy("column_name", "value").agg(*counts)
    )


def _summarize_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name").agg(
        *[
            expr(f"sum(if(value is null, 0, in_{split})) as n_{split}")
            for split in _SPLITS
        ],
        *[
            expr(
                f"try_divide(100 * sum(if(value is null, in_{split}, 0)), sum(in_{split})) as {split}_missing_pct"
            )
            for split in _SPLITS
        ],
    )


def _compare_numeric_columns(
    train: DataFrame, test: DataFrame, names: Sequence[str]
) -> DataFrame:
    integral_cols = set(columns_of_type(train, IntegralType)) & set(
        columns_of_type(test, IntegralType)
    )

    def build_sort_key(name: str) -> Column:
        """Build a sort key with an integer tiebreaker, since distinct large integers can cast to the same double."""
        tiebreaker = (column(name) if name in integral_cols else lit(0)).cast("bigint")
        return when(
            finite(name).isNotNull(),
            struct(finite(name).alias("number"), tiebreaker.alias("whole")),
        )

    counts = _value_counts(train, test, {name: build_sort_key(name) for name in names})
    non_null_counts = (
        counts.filter("value is not null").select("*", "value.*").drop("value")
    )
    count_cols = {split: col(f"in_{split}") for split in _SPLITS}
    distances = (
        running_totals(
            non_null_counts, ["column_name"], ["number", "whole"], count_cols
        )
        .groupBy("column_name")
        .agg(
            expr(
                "max(abs(try_divide(train, train_all) - try_divide(test, test_all))) as distance"
            )
        )
    )
    return _summarize_counts(counts).join(distances, "column_name", "left")


def _compare_categorical_columns(
    train: DataFrame, test: DataFrame, names: Sequence[str]
) -> DataFrame:
    counts = _value_counts(
        train, test, {name: column(name).cast("string") for name in names}
    )
    summary = _summarize_counts(counts)
    frequency_diff_sql = (
        "abs(try_divide(in_train, n_train) - try_divide(in_test, n_test))"
    )
    # The summary has one row per requested column, so the broadcast size does not grow with the data.
    return (
        counts.join(broadcast(summary), "column_name")
        .groupBy(*summary.columns)
        .agg(
            expr(
                f"sum({frequency_diff_sql}) filter (where value is not null) / 2 as distance"
            )
        )
        .withColumn("distance", expr("if(distance > 1, 1, distance)"))
    )


def compare_tables(
    train: DataFrame, test: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return each table's non-missing count and missing percentage, and the drift ``distance``, per named column.

    The distance, from 0 to 1, is the exact Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance otherwise. It excludes null and non-finite values, and is null if either table has no valid values.
    """
    spark = train.sparkSession
    numeric_cols = columns_of_type(train, NumericType)
    cols_by_comparator = {
        _compare_numeric_columns: [name for name in names if name in numeric_cols],
        _compare_categorical_columns: [
            name for name in names if name not in numeric_cols
        ],
    }
    comparators = [compare for compare, cols in cols_by_comparator.items() if cols]
    reports = run_concurrently(
        spark,
        lambda compare: compare(train, test, cols_by_comparator[compare]),
        comparators,
    )
    column_names_df = create_local_df(
        spark, [(name,) for name in names], "column_name string"
    )
    return column_names_df.join(union_all(reports), "column_name", "left").na.fill(
        0, ["n_train", "n_test"]
    )
