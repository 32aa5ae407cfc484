import math

from tabwright.operators.drift import compare_tables
from tabwright.runtime import create_local_df
from tests.helpers import assert_same_rows

SCHEMA = "value double, side string, large bigint"
COLUMN_NAMES = ["value", "side", "large"]
TRAIN = [
    (-0.0, "a", 2**60),
    (1.0, "a", 2**60),
    (2.0, "", 2**60),
    (math.nan, None, 2**60),
]
TEST = [(0.0, "A", 2**60 + 1), (3.0, "a", None)]


def test_distances_match_hand_computed_values(spark, many_partitions):
    report = compare_tables(
        create_local_df(spark, TRAIN, SCHEMA),
        create_local_df(spark, TEST, SCHEMA),
        COLUMN_NAMES,
    )
    expected = [
        ("value", 3, 2, 25.0, 0.0, 0.5),
        ("side", 3, 2, 25.0, 0.0, 0.5),
        ("large", 4, 1, 0.0, 50.0, 1.0),
    ]
    assert_same_rows(report.collect(), expected)


def test_identical_distributions_have_zero_distance(spark):
    report = compare_tables(
        create_local_df(spark, TRAIN, SCHEMA),
        create_local_df(spark, TRAIN * 3, SCHEMA),
        COLUMN_NAMES,
    )
    assert [row.distance for row in report.collect()] == [0, 0, 0]


def test_reports_every_column_when_a_table_is_empty(spark):
    test_df = create_local_df(spark, TEST, SCHEMA)
    one_empty, both_empty = (
        compare_tables(test_df.limit(0), df, COLUMN_NAMES[:2])
        for df in (test_df, test_df.limit(0))
    )
    assert_same_rows(
        one_empty.collect(),
        [(name, 0, 2, None, 0.0, None) for name in COLUMN_NAMES[:2]],
    )
    assert_same_rows(
        both_empty.collect(),
        [(name, 0, 0, None, None, None) for name in COLUMN_NAMES[:2]],
    )
