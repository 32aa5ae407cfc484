"""Profiling jobs for the training table: data quality, column distributions and associations with churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.operators import association, drift, profile
from tabwright.operators.reshape import lower_triangle
from tabwright.plans.inputs import read_test, read_train
from tabwright.runtime import run_concurrently, union_all
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source, Table, read_table


def data_health_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report column types and counts of missing values, distinct values and duplicate rows.

    Also writes the class balance, numeric summary and top categories reports.
    """
    train_df = read_train(spark, source)
    out = JobOutput(spark, output)
    report_builders = {
        "data_health_report": lambda: profile.health_report(train_df),
        "class_balance": lambda: class_balance(spark, source),
        "numeric_summary": lambda: numeric_summary(spark, source),
        "top_categories": lambda: top_categories(spark, source),
    }
    return run_concurrently(
        spark, lambda name: out.table(name, report_builders[name]()), report_builders
    )[0]


def class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of retention statuses, including misspelled labels."""
    return profile.class_balance(read_train(spark, source), fd.STATUS)


def numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.numeric_summary(
        read_train(spark, source), [fd.ID, *fd.NUMERIC_COLUMNS]
    )


def approx_numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the quartiles of the numeric attributes in one scan, with a relative rank error below 0.001."""
    return profile.approx_numeric_summary(read_train(spark, source), fd.NUMERIC_COLUMNS)


def top_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most frequent values of each categorical attribute."""
    return profile.top_categories(read_train(spark, source), fd.CATEGORICAL_COLUMNS)


def column_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each column as ID, target, numeric or categorical, and flag low-cardinality columns for plotting."""
    return profile.column_roles(read_train(spark, source), fd.ID, fd.STATUS)


def skew_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the skewness and kurtosis of the numeric attributes, and list those that need a transform."""
    skew_df = profile.skew_report(read_train(spark, source), fd.NUMERIC_COLUMNS)
    out = JobOutput(spark, output)
    report_df = out.table("skew_report", skew_df)
    out.report("columns_to_transform", columns=profile.columns_to_transform(report_df))
    return report_df


def missingness_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Compare churn rates for missing and present values, to find attributes that need a missing-value category."""
    labelled_df = (
        read_train(spark, source)
        .filter(fc.is_labelled())
        .withColumn("target", fc.target())
    )
    rates_df = profile.missingness_signal(labelled_df, fd.ATTRIBUTE_COLUMNS)
    return rates_df.withColumnsRenamed(
        {"rate_missing": "left_rate_missing", "rate_present": "left_rate_present"}
    )


def train_test_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Measure train/test drift per attribute, as a check before combining the tables or trusting validation scores."""
    return drift.compare_tables(
        read_train(spark, source), read_test(spark, source), fd.ATTRIBUTE_COLUMNS
    )


def association_ranking(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank the categorical attributes by their association with churn (bias-corrected Cramer's V)."""
    labelled_df = read_train(spark, source).filter(fc.is_labelled())
    ranking_df = association.association_ranking(
        labelled_df, fd.CATEGORICAL_COLUMNS, fd.STATUS
    )
    return JobOutput(spark, output).table("association_ranking", ranking_df)


def feature_association_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical attributes, to find redundant features."""
    return association.pair_associations(
        read_train(spark, source), lower_triangle(fd.CATEGORICAL_COLUMNS)
    )


def any_table_profile(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = ("orders", "lineitem", "events", "documents"),
) -> DataFrame:
    """Return per-column missing and distinct counts, mean, standard deviation and median for tables of any schema."""

    def profile_table(name: str) -> DataFrame:
        return _with_table_name(
            name, profile.table_profile(read_table(spark, source, Table(name)))
        )

    return union_all(run_concurrently(spark, profile_table, tables))


def approx_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of each column in the training table and score log, scanning each table once."""
    tables = (fd.TRAIN, fd.SCORE_LOG)
    return union_all(
        _with_table_name(
            table.name, profile.approx_cardinality(read_table(spark, source, table))
        )
        for table in tables
    )


def _with_table_name(table_name: str, report_df: DataFrame) -> DataFrame:
    return report_df.select(lit(table_name).alias("table_name"), "*")
