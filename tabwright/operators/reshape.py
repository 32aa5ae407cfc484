"""Helpers for selecting, unioning, unpivoting and ranking DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank, row_number, struct
from pyspark.sql.types import DataType

from tabwright.functions.values import column, finite, quoted
from tabwright.sources.tables import require_columns

IS_TRAIN = "is_train"


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns of type ``data_type``, such as ``NumericType`` or ``StringType``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def drop_columns(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop columns. If ``strict`` is true, raise an error when any of them is missing."""
    if strict:
        require_columns(df, cols, "The table")
    return df.drop(*cols)


def tagged_union(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    placeholder: str | None = None,
) -> DataFrame:
    """Union train (``is_train`` = 1) and test (0) by column name, giving test rows the placeholder label."""
    require_columns(
        test_df,
        [name for name in train_df.columns if name != label_col],
        "The test table",
    )
    test_df = test_df.withColumn(label_col, lit(placeholder)).selectExpr(
        *map(quoted, train_df.columns)
    )
    return train_df.withColumn(IS_TRAIN, lit(1)).unionByName(
        test_df.withColumn(IS_TRAIN, lit(0))
    )


def split_by_flag(
    combined_df: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a ``tagged_union`` into train and test. Test has train's columns in the same order, minus the label."""
    is_train = col(IS_TRAIN) == 1
    return combined_df.filter(is_train).drop(IS_TRAIN), combined_df.filter(
        ~is_train
    ).drop(IS_TRAIN, label_col)


def unpivot(
    df: DataFrame, value_exprs: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(*keep, column_name, value)`` row per input row and named expression, in a single scan."""
    wide_df = df.select(
        *[column(name).alias(f"_keep_{index}") for index, name in enumerate(keep)],
        *[expr.alias(name) for name, expr in value_exprs.items()],
    )
    long_df = wide_df.unpivot(
        wide_df.columns[: len(keep)], None, "column_name", "value"
    )
    return long_df.toDF(*keep, "column_name", "value")


def unpivot_finite_values(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of numeric columns. ``cols`` may be empty."""
    value_exprs = {name: finite(name) for name in cols} or {
        "none": F.expr("double(null)")
    }
    return unpivot(df, value_exprs, keep).filter("value is not null")


def unpivot_text_values(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values of string columns."""
    return unpivot(df, {name: column(name) for name in cols}, keep).filter(
        "value is not null"
    )


def lower_triangle(cols: Sequence[str]) -> list[tuple[str, str]]:
    """Return each pair of column names once, with the name that appears later in ``cols`` first."""
    return [
        (col_a, col_b) for index, col_a in enumerate(cols) for col_b in cols[:index]
    ]


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_cols``. Supports streaming DataFrames.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_newest")
    )
    return latest_df.select(*key_cols, "_newest.*").select(df.columns)


def with_rank(
    report_df: DataFrame, *order_cols: Column | str, ties_share: bool = False
) -> DataFrame:
    """Add a 1-based rank column, ``place``. Uses a single partition, so it suits small reports, not raw data."""
    rank_expr = rank() if ties_share else row_number()
    return report_df.withColumn(
        "place", rank_expr.over(Window.partitionBy(lit(0)).orderBy(*order_cols))
    )


def preview(df: DataFrame, key_col: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by ``key_col``."""
    return df.orderBy(column(key_col)).limit(n_rows)
