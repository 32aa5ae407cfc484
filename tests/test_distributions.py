from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tabwright import founders as fd
from tabwright.functions.normal import with_normal_quantile
from tabwright.operators import distributions
from tabwright.plans import charts
from tabwright.runtime import create_local_df


def read_train(data_dir):
    return pd.read_parquet(f"{data_dir}/founders_train.parquet")


def get_finite_values(column):
    values = column.to_numpy(float)
    return values[np.isfinite(values)]


def assert_density_matches(curve, values, n_points, overhang):
    curve = curve.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(
        values.min() - overhang * bandwidth,
        values.max() + overhang * bandwidth,
        n_points,
    )
    exact = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert list(curve.point_no) == list(range(n_points))
    assert (curve.n == len(values)).all()
    assert np.allclose(curve.bandwidth, bandwidth) and np.allclose(curve.x, x)
    assert np.abs(curve.density - exact).max() <= 0.01 * exact.max()


def assert_qq_plot_matches(points, values):
    points, values, n = points.sort_values("first_rank"), np.sort(values), len(values)
    positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    z = np.array([NormalDist().inv_cdf(position) for position in positions])
    assert list(np.repeat(points.x, points.last_rank - points.first_rank + 1)) == list(
        values
    )
    assert np.allclose(points.z_first, z[points.first_rank - 1], rtol=0, atol=1e-9)
    assert np.allclose(points.z_last, z[points.last_rank - 1], rtol=0, atol=1e-9)
    assert np.allclose(
        points[["slope", "intercept"]], np.polyfit(z, values, 1), rtol=1e-9
    )


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-12, 1e-9, 0.01, 0.074, 0.076, 0.5, 0.6, 0.93, 1 - 1e-13]
    df = create_local_df(spark, [(p,) for p in probabilities], "p double")
    for p, z in with_normal_quantile(df, "z", col("p")).collect():
        assert z == pytest.approx(NormalDist().inv_cdf(p), rel=1e-13)


def test_density_curves_match_exact_kde(spark, compared_tables):
    train = read_train(compared_tables)
    curves = dict(
        list(
            charts.density_curve(spark, compared_tables)
            .toPandas()
            .groupby(["column_name", "segment"])
        )
    )
    for name in fd.NUMERIC_COLUMNS:
        for segment in ("all", fd.LEFT, fd.STAYED):
            values = get_finite_values(
                (train if segment == "all" else train[train[fd.STATUS] == segment])[
                    name
                ]
            )
            if len(set(values)) > 1:
                assert_density_matches(
                    curves.pop((name, segment)), values, 200, overhang=0
                )
    assert not curves


def test_density_is_accurate_when_mass_lies_between_grid_points(spark):
    values = np.array(
        [0.0, 199.0, *np.random.default_rng(3).normal(100.5, 0.001, 30_000)]
    )
    curve = distributions.density_curves(
        spark.createDataFrame(pd.DataFrame({"kind": "a", "value": values})), ["kind"]
    )
    assert_density_matches(curve.toPandas(), values, 200, overhang=0)


def test_violin_stats_have_exact_quartiles_and_approximate_densities(
    spark, compared_tables
):
    group_cols = [fd.SATISFACTION, fd.STATUS]
    violins = dict(
        list(charts.violin_stats(spark, compared_tables).toPandas().groupby(group_cols))
    )
    for (level, status), group in read_train(compared_tables).groupby(group_cols):
        values = get_finite_values(group[fd.REVENUE])
        if (
            level in charts.VIOLIN_LEVELS
            and status in fd.TARGET_CODES
            and len(set(values)) > 1
        ):
            violin = violins.pop((level, status))
            assert_density_matches(violin, values, 100, overhang=2)
            assert np.allclose(
                violin[["q1", "median", "q3"]], np.quantile(values, [0.25, 0.5, 0.75])
            )
    assert not violins


def test_qq_points_cover_skewed_columns(spark, compared_tables):
    train = read_train(compared_tables)
    plots = dict(
        list(charts.qq_points(spark, compared_tables).toPandas().groupby("column_name"))
    )
    assert set(plots) == {
        name
        for name in fd.NUMERIC_COLUMNS
        if abs(pd.Series(get_finite_values(train[name])).skew()) > 1
    }
    for name, points in plots.items():
        assert_qq_plot_matches(points, get_finite_values(train[name]))


def test_qq_line_includes_every_rank_of_tied_values(spark, many_partitions):
    values = np.array([0.0] * 30_000 + list(range(1, 500)))
    points = distributions.qq_points(
        spark.createDataFrame(pd.DataFrame({"kind": "a", "value": values})), ["kind"]
    )
    assert_qq_plot_matches(points.toPandas(), values)


def test_chart_report_overwrites_tables_on_rerun(
    spark, small_tables, odd_tables, tmp_path
):
    charts.chart_tables_report(spark, small_tables, tmp_path)
    counts = dict(
        charts.chart_tables_report(
            spark, [tmp_path / "absent", odd_tables], tmp_path
        ).collect()
    )
    assert len(counts) == 8
    assert counts == {name: len(pd.read_parquet(tmp_path / name)) for name in counts}
    assert counts["histogram"] == charts.histogram(spark, odd_tables).count()
    box_stats = pd.read_parquet(tmp_path / "box_stats")
    assert (
        len(pd.read_parquet(tmp_path / "box_outliers"))
        == box_stats.n_below.sum() + box_stats.n_above.sum()
    )
