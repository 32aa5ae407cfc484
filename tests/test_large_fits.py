"""Training work scales in proportion to the row count."""

from tabwright.learning.examples import MAX_ROWS_PER_TASK, get_fit_task_count
from tests.test_learners import TRAIN, create_examples


def test_partition_size_grows_before_partition_count(spark):
    expanded_df = create_examples(spark, TRAIN.assign(weight=100)).copies()
    assert (expanded_df.count(), expanded_df.rdd.getNumPartitions()) == (300_000, 24)
    assert (
        get_fit_task_count(5_000_000) == 24
        and get_fit_task_count(1000 * MAX_ROWS_PER_TASK) == 1000
    )
