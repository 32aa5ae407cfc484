import pandas as pd
import pytest
from pyspark.ml import Pipeline

from tabwright import founders as fd
from tabwright.plans import recipes, recipes_sql
from tabwright.plans.inputs import read_test
from tabwright.preparation.recipe import FittedRecipe
from tabwright.preparation.steps import Assembler, Imputer, CategoryEncoder, Scaler
from tabwright.runtime import create_local_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_report,
    read_rows,
    write_table,
)


def create_single_column_df(spark, values, data_type):
    return create_local_df(spark, [(value,) for value in values], f"x {data_type}")


def test_scaler_uses_population_stddev(spark):
    assert Scaler().fit(
        create_single_column_df(spark, [1, 2, 3, 4, 10, 50], "int")
    ).moments["x"][1] == pytest.approx(17.384540)
    assert (
        Scaler()
        .fit(create_single_column_df(spark, [0.1] * 7, "double"))
        .moments["x"][1]
        == 1
    )


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    assert Imputer(modes=["x"]).fit(
        create_single_column_df(spark, [3, 3, 1, 1, 2, None, None, None], "int")
    ).fills == {"x": 1}
    assert Imputer(modes=["x"]).fit(
        create_single_column_df(spark, ["b", "a", "B"], "string")
    ).fills == {"x": "B"}
    assert Imputer(modes=["x"]).fit(
        create_single_column_df(spark, [None], "string")
    ).fills == {"x": None}


@pytest.mark.parametrize(
    ("drop_first", "names", "rows"),
    [
        (True, ["x_b", "x_c"], [(0, 0), (0, 1), (0, 0), (0, 0)]),
        (
            False,
            ["x_a", "x_b", "x_c", "x_<null>"],
            [(1, 0, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)],
        ),
    ],
)
def test_encoder_sorts_categories_and_encodes_unseen_values_as_zeros(
    spark, drop_first, names, rows
):
    encoder = CategoryEncoder(["x"], drop_first).fit(
        create_single_column_df(spark, ["b", "a", None, "c"], "string")
    )
    assert encoder.labels("x") == names
    encoded_df = encoder.transform(
        create_single_column_df(spark, ["a", "c", None, "new"], "string")
    )
    assert [tuple(row.x) for row in encoded_df.collect()] == rows


def test_encoder_raises_when_max_levels_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 levels in x"):
        CategoryEncoder(["x"], max_levels=2).fit(
            create_single_column_df(spark, list("abc"), "string")
        )


def test_steps_compose_in_spark_ml_pipeline_with_arbitrary_schema(spark):
    df = create_local_df(
        spark,
        [(1, 2.0, "u"), (2, None, "v"), (3, 4.0, "u")],
        "id int, `a.b` double, `c d` string",
    )
    stages = [
        Imputer(medians=["a.b"]),
        Scaler(["id"]),
        CategoryEncoder(["c d"]),
        Assembler(["id"]),
    ]
    assert Pipeline(stages=stages).fit(df).transform(df).collect()[1] == (
        2,
        [0.0, 0.0, 1.0],
    )


def test_holdout_features_match_sql_for_same_split(spark, compared_tables, tmp_path):
    features_df = recipes.recipe_clean_holdout(spark, compared_tables, tmp_path)
    features_pdf = features_df.toPandas()
    holdout_flags = features_pdf[[fd.ID, "is_holdout"]]
    assert_matches_sql(
        features_df,
        recipes_sql.CLEAN_HOLDOUT_FEATURES,
        compared_tables,
        holdout_flags=holdout_flags,
    )
    assert all(
        group.is_holdout.sum() == round(len(group) / 5)
        for _, group in features_pdf.groupby("target")
    )
    assert (
        len(pd.read_parquet(tmp_path / "holdout_features"))
        == features_pdf.is_holdout.sum()
    )
    assert len(read_report(tmp_path, "feature_names")["names"]) == len(
        features_pdf.features[0]
    )


def test_reloaded_recipe_reproduces_test_features(spark, odd_tables, tmp_path):
    expected_df = recipes.recipe_train_fitted(spark, odd_tables, tmp_path).where(
        "is_train = 0"
    )
    actual_df = FittedRecipe.load(
        spark, str(tmp_path / recipes.PREPARATION_FILE)
    ).transform(read_test(spark, odd_tables))
    assert_same_rows(
        actual_df.collect(), expected_df.select(fd.ID, "features").collect()
    )


def test_empty_training_set_keeps_only_fixed_rating_encodings(
    spark, odd_tables, tmp_path
):
    write_table(tmp_path, fd.TRAIN, [])
    feature_rows = recipes.recipe_train_fitted(spark, [tmp_path, odd_tables]).collect()
    assert {len(row.features) for row in feature_rows} == {len(fd.RATING_COLUMNS)}


def test_drops_numeric_column_that_is_all_null_in_training_set(
    spark, odd_tables, tmp_path
):
    write_table(
        tmp_path,
        fd.TRAIN,
        [{**row, fd.DEPENDENTS: None} for row in read_rows(odd_tables, fd.TRAIN)],
    )
    write_table(tmp_path, fd.TEST, read_rows(odd_tables, fd.TEST))
    features_df = recipes.recipe_train_fitted(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(features_df, recipes_sql.TRAIN_FITTED_FEATURES, tmp_path)
    assert fd.DEPENDENTS not in read_report(tmp_path / "out", "feature_names")["names"]
