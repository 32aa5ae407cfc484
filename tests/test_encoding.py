"""Test encodings and recipes against hand-computed results."""

import math

import numpy as np
import pandas as pd
import pytest

from tabwright import founders as fd
from tabwright.plans import encoding, recipes
from tests.helpers import assert_same_rows, read_report, write_table

# Two training founders and one test founder.
VALUES = {
    fd.ID: (1, 2, 3),
    fd.AGE: (16, 40, 30),
    fd.TENURE: (2, 10, 4),
    fd.REVENUE: (0.0, math.e**2 - 1, None),
    fd.STARTUP_AGE: (1.0, 3.0, None),
    fd.WORK_LIFE: ("Poor", "Good", None),
    fd.SATISFACTION: ("Medium", "Very High", None),
    fd.PERFORMANCE: ("Below Average", "Low", "Average"),
    fd.REPUTATION: ("Moderate", "Excellent", "High"),
    fd.VISIBILITY: (None, "High ", "Low"),
    fd.GENDER: ("Male", "Female", "Other"),
    fd.OVERTIME: ("Yes", "No", "Yes"),
    fd.REMOTE: ("yes", "Yes", None),
    fd.STAGE: (None, "Growth", "Established"),
    fd.STATUS: (fd.LEFT, fd.STAYED, None),
}
MEDIAN_LOG_REVENUE = math.log((math.e**2 + 1) / 2)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("three")
    founders = [dict(zip(VALUES, row)) for row in zip(*VALUES.values())]
    write_table(data_dir, fd.TRAIN, founders[:2])
    write_table(data_dir, fd.TEST, founders[2:])
    return data_dir


@pytest.mark.parametrize(
    "job, rows",
    [
        (
            encoding.encode_ratings,
            [(1, 1, 3, 2, 0, 0, 0, 2, 1, 2, 2), (2, 4, 5, 1, 5, 0, 3, 4, 0, 4, 2)],
        ),
        (encoding.encode_ordinal, [(1, 0, 1, 0, 1, -1), (2, 2, 3, 1, 3, -1)]),
        (
            encoding.encode_flags_stage,
            [(1, 1, None, None, None, 1, 1), (2, 0, 1, None, None, 3, 0)],
        ),
        (
            encoding.derived_features,
            [
                (1, 1, 15.0, 2 / 1.000001, 0.5, 18, 16),
                (2, 1, 37.0, 10 / 3.000001, 0.0, 40, 30),
                (3, 0, None, None, None, 30, 26),
            ],
        ),
        (
            encoding.interaction_features,
            [
                (1, 1, 0.0, 0.0, 14, 2, 1 / 3),
                (2, 1, 2.0, 0.5, 30, 4, 0.0),
                (3, 0, MEDIAN_LOG_REVENUE, MEDIAN_LOG_REVENUE / 3, 26, 2, 1 / 3),
            ],
        ),
    ],
)
def test_encodings_and_derived_features(spark, tables, job, rows):
    assert_same_rows(job(spark, tables).collect(), rows)


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            recipes.recipe_keep_all_rows,
            {fd.AGE: 1 / 11, "start_age": 3 / 7, fd.REVENUE: 0, fd.WORK_LIFE: -5 / 3},
        ),
        (
            recipes.recipe_pruned,
            {fd.REVENUE: MEDIAN_LOG_REVENUE - 1, fd.STAGE: 2, f"{fd.GENDER}_Other": 1},
        ),
        (
            recipes.recipe_interactions,
            {fd.AGE: 1 / 6, "burnout_index": 1, "prior_experience": 1 / 2},
        ),
        (
            recipes.recipe_log_revenue,
            {fd.WORK_LIFE: 1 / 3, fd.REMOTE: -1, f"{fd.GENDER}_Male": -1},
        ),
    ],
)
def test_recipes_scale_test_data_with_training_statistics(
    spark, tables, tmp_path, job, expected
):
    values = job(spark, tables, tmp_path).where("is_train = 0").first().features
    features = dict(
        zip(read_report(tmp_path, "feature_names")["names"], values, strict=True)
    )
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_writes_fitted_parameters(spark, tables, tmp_path):
    for job in (encoding.one_hot, encoding.dummies_drop_first, encoding.standard_scale):
        job(spark, tables, tmp_path)
    levels = read_report(tmp_path, "levels")
    assert tuple(levels) == fd.NOMINAL_COLUMNS and (
        levels[fd.REMOTE],
        levels[fd.STAGE],
    ) == (["Yes", "yes"], ["Growth", None])
    dummies = pd.read_parquet(tmp_path / "dummies").itertuples(index=False)
    assert sorted(dummies) == [(1, f"{fd.GENDER}_Male"), (2, f"{fd.GENDER}_Other")]
    scales = read_report(tmp_path, "scales")
    assert (scales[fd.AGE], scales[fd.DEPENDENTS]) == (
        {"mean": 28, "deviation": 12},
        None,
    )


def test_encodes_high_cardinality_column(spark, tmp_path):
    write_table(
        tmp_path, fd.TRAIN, [{fd.ID: i, fd.ROLE: f"role{i:04}"} for i in range(5000)]
    )
    write_table(tmp_path, fd.TEST, [{fd.ID: -1, fd.ROLE: "role4321"}])

    (encoded,) = encoding.one_hot(spark, tmp_path).collect()
    assert (
        np.flatnonzero(encoded.indicators).tolist() == [0, 4322, *range(5001, 5009)]
        and encoded.n_unseen == 0
    )
    dummies = (
        encoding.dummies_drop_first(spark, tmp_path).where(f"{fd.ID} <= 0").collect()
    )
    assert sorted(dummies) == [(-1, 0, [f"{fd.ROLE}_role4321"], 4999), (0, 1, [], 4999)]
    values = (
        recipes.recipe_keep_all_rows(spark, tmp_path, tmp_path / "out")
        .where("is_train = 0")
        .first()
        .features
    )
    features = dict(
        zip(
            read_report(tmp_path / "out", "feature_names")["names"], values, strict=True
        )
    )
    assert (
        features[f"{fd.ROLE}_role4321"],
        features[f"{fd.ROLE}_role0001"],
    ) == pytest.approx((4999**0.5, -(4999**-0.5)))
