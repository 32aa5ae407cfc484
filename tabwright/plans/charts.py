"""Jobs that aggregate data for exploratory charts. The results are small enough for any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.operators import association, distributions, profile
from tabwright.operators.reshape import unpivot_finite_values
from tabwright.plans.inputs import read_train
from tabwright.runtime import run_concurrently, create_local_df
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source

VIOLIN_LEVELS = ("Low", "Medium", "High", "Very High")
PAIR_GRID_COLUMNS = (fd.AGE, fd.TENURE, fd.REVENUE)


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns, using pairwise-complete rows."""
    return association.correlation_matrix(read_train(spark, source), fd.NUMERIC_COLUMNS)


def retention_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate each categorical column against retention status, as counts and proportions."""
    return association.crosstab(
        read_train(spark, source),
        fd.CATEGORICAL_COLUMNS,
        fd.STATUS,
        [fd.LEFT, fd.STAYED],
    )


def histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-empty bins of an equal-width histogram for each numeric column."""
    return distributions.histogram(
        unpivot_finite_values(read_train(spark, source), fd.NUMERIC_COLUMNS),
        ["column_name"],
    )


def density_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the smoothed density of each numeric column, overall and by retention status."""
    segments = array_compact(array(lit("all"), when(fc.is_labelled(), col(fd.STATUS))))
    segmented_df = read_train(spark, source).withColumn("segment", explode(segments))
    return distributions.density_curves(
        unpivot_finite_values(segmented_df, fd.NUMERIC_COLUMNS, ["segment"]),
        ["column_name", "segment"],
    )


def box_stats(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return box plot statistics per numeric column and retention status, and write outliers to ``box_outliers``."""
    labelled_df = read_train(spark, source).filter(fc.is_labelled())
    values_df = unpivot_finite_values(
        labelled_df, fd.NUMERIC_COLUMNS, keep=[fd.ID, fd.STATUS]
    )
    stats_df, outliers_df = distributions.box_plot(
        values_df, ["column_name", fd.STATUS]
    )
    JobOutput(spark, output).table("box_outliers", outliers_df)
    return stats_df


def qq_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute normal Q-Q plot points and the best-fit line for each strongly skewed column."""
    train_df = read_train(spark, source)
    skewed_cols = profile.columns_to_transform(
        profile.skew_report(train_df, fd.NUMERIC_COLUMNS)
    )
    return distributions.qq_points(
        unpivot_finite_values(train_df, skewed_cols), ["column_name"]
    )


def violin_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue quartiles and density by satisfaction level and retention status."""
    filtered_df = read_train(spark, source).filter(
        fc.is_labelled() & col(fd.SATISFACTION).isin(*VIOLIN_LEVELS)
    )
    group_cols = [fd.SATISFACTION, fd.STATUS]
    return distributions.violin_plot(
        unpivot_finite_values(filtered_df, [fd.REVENUE], keep=group_cols), group_cols
    )


def pair_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise 2D histograms of age, tenure and revenue by retention status."""
    return distributions.pair_grid(
        read_train(spark, source), PAIR_GRID_COLUMNS, fd.STATUS, [fd.LEFT, fd.STAYED]
    )


def scatter_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Bin age against revenue by retention status, on a grid fine enough to render as a scatter plot."""
    train_df = read_train(spark, source)
    grid_df = distributions.pair_grid(
        train_df, [fd.AGE, fd.REVENUE], fd.STATUS, [fd.LEFT, fd.STAYED], n_bins=400
    )
    return grid_df.select(
        fd.STATUS, col("bin_x").alias("age_bin"), col("bin_y").alias("revenue_bin"), "n"
    )


def chart_tables_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write eight chart tables in one run, each to its own directory, and return their row counts."""
    job_output = JobOutput(spark, output)
    chart_jobs = {
        "qq_points": qq_points,
        "violin_stats": violin_stats,
        "density_curve": density_curve,
        "box_stats": lambda *args: box_stats(*args, job_output.folder),
        "histogram": histogram,
        "retention_crosstab": retention_crosstab,
        "correlation_matrix": correlation_matrix,
        "pair_grid": pair_grid,
    }
    row_counts = run_concurrently(
        spark,
        lambda name: job_output.table(name, chart_jobs[name](spark, source)).count(),
        chart_jobs,
    )
    return create_local_df(
        spark, zip(chart_jobs, row_counts), "chart string, n_rows bigint"
    )
