"""Rows sampled by ``max_fit_rows`` are partitioned according to the sample size."""

from pyspark.sql.functions import expr

from tabwright.operators.splits import SEED
from tests.test_learners import TRAIN, create_examples


def test_sample_is_deterministic_and_partitioned_by_sample_size(spark):
    examples = create_examples(spark, TRAIN.assign(weight=20))
    sampled_df = examples.without_fold(0).copies(max_rows=2000)
    exploded_df = examples.rows.filter("fold != 0").withColumn(
        "copy_no", expr("explode(sequence(0, weight - 1))")
    )
    expected_df = exploded_df.filter(
        f"pmod(xxhash64({SEED}, id, copy_no), 40000) < 2000"
    ).select("target", "features")
    assert sorted(
        (label, list(vector)) for label, vector in sampled_df.collect()
    ) == sorted(map(tuple, expected_df.collect()))
    assert sampled_df.rdd.getNumPartitions() == 1
