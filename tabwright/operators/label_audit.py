"""Validation of label files before voting or submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit

ERROR_COUNT_COLUMNS = (
    "n_repeated",
    "n_conflicting",
    "n_bad_labels",
    "n_unknown",
    "n_absent",
)


def audit_label_files(
    df: DataFrame, template_df: DataFrame, key: str, label_code: Column
) -> DataFrame:
    """Count validation errors per ``file_name`` against a template that lists every expected key once.

    ``label_code`` is the row's numeric class code, or null if its label is invalid.
    """
    key_stats = df.groupBy("file_name", key).agg(
        count("*").alias("n_rows"),
        count(label_code).alias("n_good"),
        (F.min(label_code) < F.max(label_code)).alias("is_conflicting"),
    )
    expected_keys = template_df.select(key, lit(True).alias("is_expected"))
    return (
        key_stats.join(expected_keys, key, "left")
        .groupBy("file_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("sum(n_rows - 1)").alias("n_repeated"),
            count_if("is_conflicting").alias("n_conflicting"),
            expr("sum(n_rows - n_good)").alias("n_bad_labels"),
            expr("count_if(is_expected is null)").alias("n_unknown"),
            count("is_expected").alias("n_found"),
        )
        .withColumn("n_absent", template_df.agg(count("*")).scalar() - col("n_found"))
        .select(
            "file_name",
            "n_rows",
            *ERROR_COUNT_COLUMNS,
            (greatest(*ERROR_COUNT_COLUMNS) == 0).alias("is_valid"),
        )
    )
