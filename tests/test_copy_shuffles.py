"""Test that replicating weighted rows takes one shuffle, or two if the replication work must be rebalanced first."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tabwright.learning import examples as examples_module
from tabwright.learning.examples import MIN_ROWS_PER_TASK, get_fit_task_count
from tabwright.runtime import materialize
from tests.test_learners import generate_rows, create_examples

ROWS = generate_rows(MIN_ROWS_PER_TASK + 1000, seed=5)


@pytest.mark.parametrize(
    "weight, n_shuffles",
    [(ROWS.weight, 1), (3, 2), (np.where(ROWS.id == 0, MIN_ROWS_PER_TASK + 1, 1), 2)],
    ids=["few repeats", "mostly repeats", "one heavy example"],
)
def test_partition_layout_is_identical_with_one_or_two_shuffles(
    spark, monkeypatch, capsys, weight, n_shuffles
):
    examples = create_examples(spark, ROWS.assign(weight=weight))
    monkeypatch.setattr(
        examples_module, "materialize", lambda df: df.explain() or materialize(df)
    )
    actual = (
        examples.copies().select(spark_partition_id(), "label", "features").collect()
    )
    assert capsys.readouterr().out.count("Exchange") == n_shuffles

    exploded_df = examples.rows.withColumn(
        "copy_no", expr("explode(sequence(0, weight - 1))")
    )
    repartitioned_df = exploded_df.repartition(
        get_fit_task_count(examples.weight()), "id", "copy_no"
    ).sortWithinPartitions("id", "copy_no")
    expected = repartitioned_df.select(
        spark_partition_id(), "target", "features"
    ).collect()
    assert [
        (partition_id, label, list(vector)) for partition_id, label, vector in actual
    ] == expected
