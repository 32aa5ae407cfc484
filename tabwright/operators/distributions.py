"""Statistics for distribution charts: histograms, density curves, box plots, violin plots, Q-Q plots and pair grids."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    when,
)

from tabwright.functions.normal import normal_density, with_normal_quantile
from tabwright.functions.values import column, equal_width_bin, finite
from tabwright.operators.quantiles import QUARTILES, summarize
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import broadcast_if_small, materialize, get_shuffle_partitions

WHISKER_IQR_MULTIPLIER = 1.5

# Values are binned into cells 1/32 of a bandwidth wide, each represented by its mean, and kernels are truncated at
# 9 bandwidths. Together these keep the density error within 1% of the curve's peak for any input.
CELLS_PER_BANDWIDTH = 32
KERNEL_RADIUS = 9

# Rank ranges of tied values are exploded in stages with these strides to avoid oversized arrays and skewed tasks.
RANK_STRIDES = (1 << 26, 1 << 13)


def histogram(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``value`` in equal-width bins per group, using the larger of Sturges and Freedman-Diaconis bin counts."""
    fd_bins_sql = "try_divide((max_value - min_value) * pow(n, 1D / 3), 2 * (q3 - q1))"
    # The bit length of n - 1 equals ceil(log2(n)) and avoids the logarithm's floating-point error.
    n_bins = expr(
        f"if(min_value = max_value, 1L, greatest(length(bin(n - 1)) + 1, ceil({fd_bins_sql})))"
    )
    bin_specs = broadcast(
        summarize(df, by).select(*by, "min_value", "max_value", n_bins.alias("n_bins"))
    )
    bin_index = equal_width_bin(
        col("value"), col("min_value"), col("max_value"), col("n_bins")
    )
    counts = (
        df.join(bin_specs, list(by)).groupBy(*by, bin_index.alias("bin_no")).count()
    )
    return counts.join(bin_specs, list(by)).select(
        *by,
        "bin_no",
        "n_bins",
        expr("min_value + bin_no * (max_value - min_value) / n_bins").alias(
            "bin_start"
        ),
        col("count").alias("n_values"),
    )


def density_curves(df: DataFrame, by: Sequence[str], n_points: int = 200) -> DataFrame:
    """Estimate a Gaussian kernel density per group at evenly spaced points from its minimum to its maximum."""
    curves = _kernel_density(
        df, by, summarize(df, by, quantiles={}), n_points, overhang=0
    )
    return curves.select(*by, "point_no", "n", "bandwidth", "x", "density")


def violin_plot(df: DataFrame, by: Sequence[str], n_points: int = 100) -> DataFrame:
    """Compute exact quartiles per group and a density curve extending two bandwidths beyond its range."""
    curves = _kernel_density(df, by, summarize(df, by), n_points, overhang=2)
    return curves.select(*by, "point_no", "n", *QUARTILES, "bandwidth", "x", "density")


def _kernel_density(
    df: DataFrame, by: Sequence[str], summary: DataFrame, n_points: int, overhang: int
) -> DataFrame:
    """Expand each row of the small ``summary`` into grid points and estimate the density using Scott's bandwidth.

    Values are pre-aggregated into narrow cells, and each cell contributes only to points within the kernel radius.
    """
    by = list(by)
    grid_specs = (
        summary.filter("min_value < max_value")
        .withColumn("bandwidth", expr("std * pow(n, -0.2D)"))
        .withColumn("start", expr(f"min_value - {overhang} * bandwidth"))
        .withColumn(
            "step",
            expr(f"(max_value + {overhang} * bandwidth - start) / {n_points - 1}"),
        )
    )
    cells = (
        df.join(broadcast(grid_specs), by)
        .groupBy(
            *by, expr(f"floor((value - start) * {CELLS_PER_BANDWIDTH} / bandwidth)")
        )
        .agg(avg("value").alias("centre"), count("*").alias("mass"))
    )
    points_in_radius = expr(
        f"""sequence(
        int(greatest(floor((centre - {KERNEL_RADIUS} * bandwidth - start) / step), 0)),
        int(least(ceil((centre + {KERNEL_RADIUS} * bandwidth - start) / step), {n_points - 1})))"""
    )
    x = expr("start + point_no * step")
    contribution = (
        col("mass") / col("n") * normal_density(x, col("centre"), col("bandwidth"))
    )
    densities = (
        cells.join(broadcast(grid_specs), by)
        .withColumn("point_no", explode(points_in_radius))
        .groupBy(*by, "point_no")
        .agg(F.sum(contribution).alias("density"))
    )
    points = grid_specs.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    return (
        points.withColumn("x", x)
        .join(densities, [*by, "point_no"], "left")
        .na.fill(0.0, ["density"])
    )


def box_plot(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: quartiles, whiskers and outlier counts per group, and the outlier rows of ``df``."""
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    value = col("value")
    is_below = value < col("q1") - max_whisker_length
    is_above = value > col("q3") + max_whisker_length
    inlier = when(~is_below & ~is_above, value)
    with_quartiles = df.join(broadcast(summarize(df, by)), list(by))
    box_stats = with_quartiles.groupBy(*by, "n", *QUARTILES).agg(
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        count_if(is_below).alias("n_below"),
        count_if(is_above).alias("n_above"),
    )
    return box_stats, with_quartiles.filter(is_below | is_above).select(df.columns)


def qq_points(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct value with its first and last rank, their normal quantiles and the group's fitted line."""
    by = list(by)
    counts = df.groupBy(*by, col("value").alias("x")).count()
    rank_ranges = running_totals(counts, by, ["x"], {"last_rank": col("count")}).select(
        *by,
        expr("last_rank - count + 1").alias("first_rank"),
        "last_rank",
        "x",
        col("last_rank_all").alias("n"),
    )
    rank_ranges = materialize(rank_ranges)
    fitted_lines = (
        _with_rank_quantile(_explode_ranks(rank_ranges), "z", "rank")
        .groupBy(*by)
        .agg(
            regr_slope("x", "z").alias("slope"),
            regr_intercept("x", "z").alias("intercept"),
        )
    )
    points = _with_rank_quantile(
        _with_rank_quantile(rank_ranges, "z_first", "first_rank"), "z_last", "last_rank"
    )
    return points.drop("n").join(broadcast_if_small(fitted_lines), by)


def _explode_ranks(rank_ranges: DataFrame) -> DataFrame:
    is_long = expr(f"last_rank - first_rank >= {RANK_STRIDES[-1]}")
    subranges = rank_ranges.filter(is_long)
    for stride in RANK_STRIDES:
        subranges = (
            subranges.withColumn(
                "first_rank",
                expr(f"explode(sequence(first_rank, last_rank, {stride}))"),
            )
            .withColumn(
                "last_rank", expr(f"least(last_rank, first_rank + {stride - 1})")
            )
            .repartition(get_shuffle_partitions(rank_ranges.sparkSession), "first_rank")
        )
    rank_ranges = rank_ranges.filter(~is_long).unionByName(subranges)
    return rank_ranges.withColumn(
        "rank", expr("explode(sequence(first_rank, last_rank))")
    )


def _with_rank_quantile(df: DataFrame, output_col: str, rank_col: str) -> DataFrame:
    """Add the normal quantile at a rank's plotting position (Filliben 1975).

    Positions are symmetric, so the upper half is mirrored from the lower half, where doubles are far more precise.
    """
    lower_rank = f"least({rank_col}, n + 1 - {rank_col})"
    position = expr(
        f"if({lower_rank} = 1, -expm1(ln(0.5D) / n), ({lower_rank} - 0.3175D) / (n + 0.365D))"
    )
    lower_tail_df = with_normal_quantile(df, output_col, position)
    return lower_tail_df.withColumn(
        output_col, expr(f"{output_col} * sign(n + 1 - 2 * {rank_col})")
    )


def pair_grid(
    df: DataFrame,
    names: Sequence[str],
    target_col: str,
    classes: Sequence[str],
    n_bins: int = 50,
) -> DataFrame:
    """Compute a 2D histogram per class for every pair of columns, as a scalable alternative to scatter plots."""
    ranges = df.agg(
        *[array(F.min(finite(name)), F.max(finite(name))) for name in names]
    ).first()

    def bin_column(name: str, low: float | None, high: float | None) -> Column:
        bounds = (lit(bound).cast("double") for bound in (low, high))
        bin_index = equal_width_bin(finite(name), *bounds, lit(n_bins))
        return when(finite(name).isNotNull(), bin_index).cast("int").alias(name)

    cells = [
        struct(
            lit(x).alias("column_x"),
            lit(y).alias("column_y"),
            column(x).alias("bin_x"),
            column(y).alias("bin_y"),
        )
        for x, y in combinations(names, 2)
    ]
    return (
        df.filter(column(target_col).isin(*classes))
        .select(
            column(target_col),
            *[bin_column(name, *bounds) for name, bounds in zip(names, ranges)],
        )
        .select(column(target_col), inline(array(*cells)))
        .na.drop(subset=["bin_x", "bin_y"])
        .groupBy("column_x", "column_y", column(target_col), "bin_x", "bin_y")
        .agg(count("*").alias("n"))
    )
