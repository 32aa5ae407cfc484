"""Column-level data profiling. Each report processes all of its columns in shared scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    kurtosis,
    least,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    sha2,
    skewness,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tabwright.functions.values import column, double_array, finite, nan_to_null
from tabwright.operators.cleaning import duplicate_count
from tabwright.operators.quantiles import QUARTILES, summarize
from tabwright.operators.reshape import (
    columns_of_type,
    unpivot_finite_values,
    unpivot_text_values,
    unpivot,
    with_rank,
)
from tabwright.runtime import create_local_df

LOW_CARDINALITY = 20
STRONG_SKEW = 1.0
MODERATE_SKEW = 0.5
DIGEST_LENGTH = 64


def describe_schema(df: DataFrame) -> DataFrame:
    """Return ``(column_name, column_no, column_type)`` for every column without scanning the data."""
    rows = [
        (field.name, ordinal, field.dataType.simpleString())
        for ordinal, field in enumerate(df.schema, 1)
    ]
    return create_local_df(
        df.sparkSession, rows, "column_name string, column_no int, column_type string"
    )


def _fill_missing_column_counts(
    report_df: DataFrame, cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each column that is missing from the report because it had no values."""
    columns_df = create_local_df(
        report_df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    return columns_df.join(report_df, "column_name", "left").na.fill(
        0, list(count_cols)
    )


def _aggregate_each(
    df: DataFrame, aggs_by_col: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row of named aggregates per column, using a single scan that shuffles one row per task."""
    structs = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(alias) for alias, expr in aggs.items()],
        )
        for name, aggs in aggs_by_col.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def _comparison_key(field: StructField) -> Column:
    """Build a grouping key for a column, hashing long strings with SHA-256 to reduce shuffle size."""
    value = nan_to_null(field)
    if isinstance(field.dataType, StringType):
        return when(octet_length(value) >= DIGEST_LENGTH, sha2(value, 256)).otherwise(
            value
        )
    return value


def column_counts(df: DataFrame) -> DataFrame:
    """Return exact ``(column_name, n_rows, n_missing, n_distinct)`` for every column. NaN counts as missing."""
    # To avoid casting, unpivot into one slot column per data type. Each value populates only the slot for its type.
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    slot_cols = [f"slot_{index}" for index in range(len(data_types))]
    null_slots = [
        lit(None).cast(data_type).alias(slot)
        for slot, data_type in zip(slot_cols, data_types)
    ]

    def build_value_struct(field: StructField) -> Column:
        index = data_types.index(field.dataType)
        slots = [
            *null_slots[:index],
            _comparison_key(field).alias(slot_cols[index]),
            *null_slots[index + 1 :],
        ]
        return struct(lit(field.name).alias("column_name"), *slots)

    is_missing = F.expr(" and ".join(f"{slot} is null" for slot in slot_cols))
    counts_df = (
        df.select(inline(array(*map(build_value_struct, df.schema))))
        .groupBy("column_name", *slot_cols)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_missing, col("count"))).alias("n_missing"),
            count_if(~is_missing).alias("n_distinct"),
        )
    )
    return _fill_missing_column_counts(
        counts_df, df.columns, ["n_rows", "n_missing", "n_distinct"]
    )


def health_report(df: DataFrame) -> DataFrame:
    """Report each column's type, missing values and cardinality, plus the table's row and duplicate counts."""
    counts_df = with_rank(column_counts(df), desc("n_missing"), "column_name")
    return counts_df.join(describe_schema(df), "column_name").select(
        "column_name",
        "column_type",
        "n_rows",
        F.expr("n_rows - n_missing").alias("n_present"),
        "n_missing",
        F.expr("try_divide(100D * n_missing, n_rows)").alias("missing_pct"),
        "n_distinct",
        F.expr("if(n_missing > 0, place, null)").alias("missing_rank"),
        duplicate_count(df).scalar().alias("n_duplicate_rows"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return ``column_counts`` joined with each numeric column's mean, standard deviation and exact median."""
    values_df = unpivot_finite_values(df, columns_of_type(df, NumericType))
    stats_df = summarize(values_df, ["column_name"], {"median": 0.5}).select(
        "column_name", "mean", "std", "median"
    )
    return column_counts(df).join(stats_df, "column_name", "left")


def column_roles(
    df: DataFrame, key_col: str, target_col: str, max_levels: int = LOW_CARDINALITY
) -> DataFrame:
    """Infer column roles from data types and flag categorical columns with fewer than ``max_levels`` levels."""
    numeric_cols = columns_of_type(df, NumericType, exclude=(key_col, target_col))
    categorical_cols = columns_of_type(df, StringType, exclude=(key_col, target_col))
    name = col("column_name")
    role = (
        when(name == key_col, "id")
        .when(name == target_col, "target")
        .when(name.isin(numeric_cols), "numeric")
        .when(name.isin(categorical_cols), "categorical")
        .otherwise("other")
    )
    counts_df = column_counts(df.select(*map(column, categorical_cols or [target_col])))
    n_levels = when(name.isin(categorical_cols), col("n_distinct"))
    return (
        describe_schema(df)
        .join(counts_df, "column_name", "left")
        .select(
            "column_name",
            "column_no",
            role.alias("column_role"),
            n_levels.alias("n_levels"),
            (n_levels < max_levels).alias("is_low_cardinality"),
        )
    )


def class_balance(df: DataFrame, target_col: str) -> DataFrame:
    """Return the count (``n``) and percentage (``pct``) of each non-null target value."""
    counts_df = (
        df.filter(column(target_col).isNotNull())
        .groupBy(column(target_col))
        .agg(count("*").alias("n"))
    )
    return counts_df.withColumn(
        "pct", 100.0 * col("n") / counts_df.agg(F.sum("n")).scalar()
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    summary_df = _fill_missing_column_counts(
        summarize(unpivot_finite_values(df, cols), ["column_name"]), cols, ["n"]
    )
    return summary_df.select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def approx_numeric_summary(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute exact count, min and max, plus quartiles accurate to ``rank_error`` * n ranks, in a single scan."""
    approx_quartiles = percentile_approx(
        "value", double_array(QUARTILES.values()), round(1 / rank_error)
    )
    summary_df = (
        unpivot_finite_values(df, cols)
        .groupBy("column_name")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            *[
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )
    return _fill_missing_column_counts(summary_df, cols, ["n"])


def approx_cardinality(df: DataFrame, relative_std: float = 0.01) -> DataFrame:
    """Return exact ``n_present`` and HyperLogLog ``approx_distinct`` per column, shuffling only sketches."""
    # Hashing gives the columns a common type, so they can share a single aggregation.
    hashes = {
        field.name: when(nan_to_null(field).isNotNull(), xxhash64(column(field.name)))
        for field in df.schema
    }
    estimate = least(approx_count_distinct("value", relative_std), count("value"))
    counts_df = (
        unpivot(df, hashes)
        .groupBy("column_name")
        .agg(count("value").alias("n_present"), estimate.alias("approx_distinct"))
    )
    return _fill_missing_column_counts(
        counts_df, df.columns, ["n_present", "approx_distinct"]
    )


def skew_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return bias-corrected skewness, excess kurtosis and transform advice per column, ranked by absolute skewness."""

    def build_moment_aggs(value: Column) -> dict[str, Column]:
        return {
            "n": count(value).cast("double"),
            "n_missing": count_if(value.isNull()),
            "is_constant": F.min(value) == F.max(value),
            "g1": skewness(value),
            "g2": kurtosis(value),
        }

    corrected_df = _aggregate_each(
        df, {name: build_moment_aggs(finite(name)) for name in cols}
    ).selectExpr(
        "column_name",
        "n_missing",
        "case when n < 3 then null when is_constant then 0D else g1 * sqrt(n * (n - 1)) / (n - 2) end as skewness",
        """case when n < 4 then null when is_constant then 0D
                else ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) end as kurtosis""",
    )
    abs_skew = F.abs("skewness")
    advice = (
        when(abs_skew > STRONG_SKEW, "transform")
        .when(abs_skew > MODERATE_SKEW, "moderate")
        .otherwise("near_normal")
    )
    return with_rank(
        corrected_df.withColumn("advice", advice),
        abs_skew.desc_nulls_last(),
        "column_name",
    )


def columns_to_transform(skew_df: DataFrame) -> list[str]:
    """Return the columns that a ``skew_report`` recommends transforming, most skewed first."""
    flagged_rows = (
        skew_df.filter("advice = 'transform'").select("place", "column_name").collect()
    )
    return [row.column_name for row in sorted(flagged_rows)]


def top_categories(df: DataFrame, cols: Sequence[str], top_n: int = 5) -> DataFrame:
    """Return the most frequent values of each string column, breaking ties by ascending value."""
    counts_df = (
        unpivot_text_values(df, cols)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    # Spark pushes the rank limit down to each task before shuffling by column name.
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("n"), "value")
    )
    ranked_df = counts_df.select(
        "column_name", rank.alias("place"), col("value").alias("category"), "n"
    )
    return ranked_df.filter(col("place") <= top_n)


def missingness_signal(
    labelled_df: DataFrame, cols: Sequence[str], target_col: str = "target"
) -> DataFrame:
    """For each column with missing values, return the positive rate where it is missing and where it is present."""
    missing_flags = {
        name: nan_to_null(labelled_df.schema[name]).isNull() for name in cols
    }
    return (
        unpivot(labelled_df, missing_flags, keep=[target_col])
        .groupBy("column_name")
        .agg(
            count_if("value").alias("n_missing"),
            count_if(~col("value")).alias("n_present"),
            avg(when(col("value"), column(target_col))).alias("rate_missing"),
            avg(when(~col("value"), column(target_col))).alias("rate_present"),
        )
        .filter("n_missing > 0")
    )
