import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col

from tabwright import founders as fd
from tabwright.operators import association, profile
from tabwright.plans import encoding, profiling
from tabwright.runtime import create_local_df
from tests.helpers import read_report


def read_sorted_finite_values(input_dir, column_name):
    values = pd.read_parquet(f"{input_dir}/founders_train.parquet")[
        column_name
    ].to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def assert_within_rank_tolerance(estimate, sorted_values, quantile):
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.001) * n), 1)
    max_rank = min(math.ceil((quantile + 0.001) * n + 1), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_skewness_and_kurtosis_are_bias_corrected(spark):
    columns = {
        "tail": [1.0, 2.0, 3.0, 4.0, 10.0, 50.0],
        "shifted": [1e9 + x for x in (1, 2, 3, 4, 10, 50)],
        "constant": [0.1] * 6,
        "two": [1.0, 2.0, None, float("nan"), float("inf"), None],
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    report = {
        row.column_name: row for row in profile.skew_report(df, list(columns)).collect()
    }
    for name in ("tail", "shifted"):
        assert report[name][2:5] == (
            pytest.approx(2.306746),
            pytest.approx(5.405650),
            "transform",
        )
    assert report["constant"][1:] == (0, 0.0, 0.0, "near_normal", 3)
    assert report["two"][1:] == (4, None, None, "near_normal", 4)


@pytest.mark.parametrize(
    ("counts", "chi_square", "cramers_v"),
    [
        ([[30, 10], [15, 25]], 9.955556, 0.336481),
        ([[20, 0], [10, 10], [5, 15]], 24.0, 0.610257),
        ([[5, 0], [0, 5]], 6.4, 0.771362),
        ([[4, 3]], 0.0, 0.0),
        ([[1]], 0.0, 0.0),
    ],
)
def test_chi_square_and_cramers_v_match_known_values(
    spark, counts, chi_square, cramers_v
):
    rows = [
        (str(i), str(j))
        for i, row in enumerate(counts)
        for j, count in enumerate(row)
        for _ in range(count)
    ]
    result = association.pair_associations(
        create_local_df(spark, rows, "x string, y string"), [("x", "y")]
    ).first()
    assert (result.chi_square, result.cramers_v) == pytest.approx(
        (chi_square, cramers_v), abs=1e-6
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    df = create_local_df(
        spark,
        [(1, 1, 5), (2, 2, 5), (3, 3, 5), (None, 9, 5)],
        "x int, y int, constant int",
    )
    result = {
        row[:2]: row[2:]
        for row in association.correlation_matrix(df, df.columns).collect()
    }
    assert result == {
        ("y", "x"): (3, pytest.approx(1)),
        ("constant", "x"): (3, None),
        ("constant", "y"): (4, None),
    }


def test_reports_list_every_column_for_empty_table(spark):
    empty_df = create_local_df(spark, [], "x double, text string")
    health_rows = profile.health_report(empty_df).collect()
    assert {row[:4] for row in health_rows} == {
        ("x", "double", 0, 0),
        ("text", "string", 0, 0),
    }
    assert profile.numeric_summary(empty_df, ["x"]).first() == ("x", 0, *[None] * 7)
    assert profile.approx_numeric_summary(empty_df, ["x"]).first() == (
        "x",
        0,
        *[None] * 5,
    )
    assert set(profile.approx_cardinality(empty_df).collect()) == {
        ("x", 0, 0),
        ("text", 0, 0),
    }


def test_approximate_quartiles_are_within_rank_tolerance(spark, medium_tables):
    rows = profiling.approx_numeric_summary(spark, medium_tables).collect()
    assert {row.column_name for row in rows} == set(fd.NUMERIC_COLUMNS)
    for row in rows:
        values = read_sorted_finite_values(medium_tables, row.column_name)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_within_rank_tolerance(estimate, values, quantile)


def test_imputes_all_missing_values_with_same_approximate_median(
    spark, compared_tables
):
    result = encoding.approx_median_impute(spark, compared_tables).toPandas()
    (fill_value,) = result[result.was_missing][fd.REVENUE].unique()
    values = read_sorted_finite_values(compared_tables, fd.REVENUE)
    assert_within_rank_tolerance(fill_value, values, 0.5)
    assert sorted(
        result[~result.was_missing & (result.is_train == 1)][fd.REVENUE]
    ) == list(values)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approximate_cardinality_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    input_pdfs = {
        table.name: pd.read_parquet(f"{input_dir}/{table.name}.parquet")
        for table in (fd.TRAIN, fd.SCORE_LOG)
    }
    rows = profiling.approx_cardinality(spark, input_dir).collect()
    assert len(rows) == sum(len(pdf.columns) for pdf in input_pdfs.values())
    for row in rows:
        column = input_pdfs[row.table_name][row.column_name]
        assert row.n_present == column.count()
        assert abs(row.approx_distinct - column.nunique()) <= 0.03 * column.nunique()


def test_column_counts_supports_array_boolean_and_decimal_types(spark):
    df = spark.range(6).select(
        array(col("id") % 2).alias("list"),
        (col("id") > 0).alias("flag"),
        col("id").cast("decimal(5,1)"),
    )
    counts_df = profile.column_counts(df).select("column_name", "n_distinct")
    assert dict(counts_df.collect()) == {"list": 2, "flag": 2, "id": 6}


def test_reports_are_written_to_same_output_dir(spark, small_tables, tmp_path):
    profiling.data_health_report(spark, small_tables, tmp_path)
    skew_rows = (
        profiling.skew_report(spark, small_tables, tmp_path).orderBy("place").collect()
    )
    for name in (
        "data_health_report",
        "class_balance",
        "numeric_summary",
        "top_categories",
        "skew_report",
    ):
        assert len(pd.read_parquet(tmp_path / name))
    skewed_columns = [row.column_name for row in skew_rows if abs(row.skewness) > 1]
    assert read_report(tmp_path, "columns_to_transform") == {"columns": skewed_columns}
