"""Sparse one-hot encoding using a lookup table of category levels."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from tabwright.preparation.level_table import CategoryIndex
from tabwright.runtime import create_local_df
from tests.helpers import assert_same_rows

SCHEMA = "`a.b` string, level int, row string"


@pytest.mark.parametrize("max_broadcast_levels", [0, 100], ids=["salted", "broadcast"])
def test_levels_sort_nulls_last_and_unseen_values_are_not_indexed(
    spark, tmp_path, max_broadcast_levels
):
    train_df = create_local_df(
        spark, [("b", 10, "x"), ("B", 9, "x"), (None, 9, "x"), ("", 9, "x")], SCHEMA
    )
    CategoryIndex.fit(train_df, ["a.b", "level"]).levels.write.parquet(
        str(tmp_path / "levels")
    )
    encoder = CategoryIndex(
        spark.read.parquet(str(tmp_path / "levels")), max_broadcast_levels
    )
    assert [row.value for row in encoder.levels.orderBy("position").collect()] == [
        "",
        "B",
        "b",
        None,
        "10",
        "9",
    ]

    expected = [("b", 9, "x", [2, 5])] * 50 + [
        (None, None, "y", [3]),
        ("new", 10, None, [4]),
        ("b ", 0, "z", []),
    ]
    df = create_local_df(spark, [row[:3] for row in expected], SCHEMA)
    assert_same_rows(encoder.with_positions(df).collect(), expected)
    vectors = {row.features for row in encoder.with_vector(df).collect()}
    assert vectors == {SparseVector(6, dict.fromkeys(row[3], 1.0)) for row in expected}


def test_encoded_row_size_is_independent_of_cardinality(spark):
    for n_levels in (10, 100_000):
        df = spark.range(200_000).selectExpr(
            f"id % {n_levels} as shop", "id % 3 as day", "int(hash(shop) > 0) label"
        )
        encoder = CategoryIndex.fit(df, ["shop", "day"])
        encoded_df = encoder.with_vector(df)
        assert {
            (row.features.size, len(row.features.values))
            for row in encoded_df.take(500)
        } == {(n_levels + 3, 2)}
        plan = encoded_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Python" not in plan
            and "hashpartitioning" not in plan
            and len(plan) < 10_000
        )
        assert LogisticRegression(maxIter=5).fit(encoded_df).summary.accuracy > 0.99


def test_fit_on_empty_table_learns_no_levels(spark):
    encoder = CategoryIndex.fit(create_local_df(spark, [], SCHEMA), ["a.b"])
    assert encoder.with_positions(
        create_local_df(spark, [("b", 1, "x")], SCHEMA)
    ).collect() == [("b", 1, "x", [])]
