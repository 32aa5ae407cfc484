"""Check that boosters share category encodings while each depends only on its own training folds."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import spark_partition_id

from tabwright.learning import categories, newton_boosting
from tabwright.learning.newton_boosting import NewtonBoosting
from tabwright.learning.spark_ml import VECTOR
from tests.test_learners import TRAIN, create_examples

# Three indicator features that are mutually exclusive except for one row in fold 0.
ROWS = TRAIN[:90].assign(
    features=[[1.0, 1.0, 0.0], *np.eye(3)[np.arange(1, 90) // 30].tolist()]
)
SETTINGS = {"n_trees": 1, "max_depth": 1, "trees_per_grove": 1}


def test_folds_with_same_one_hot_groups_share_encoding_without_holdout_leakage(
    spark, monkeypatch
):
    examples = create_examples(spark, ROWS)
    encoding_calls = []
    original_with_categories = categories.with_categories

    def spy_with_categories(df, run_lengths):
        encoding_calls.append(list(run_lengths))
        return original_with_categories(df, run_lengths)

    for module in (categories, newton_boosting):
        monkeypatch.setattr(module, "with_categories", spy_with_categories)
    models = [
        NewtonBoosting(**SETTINGS).fit(examples.without_fold(fold))
        for fold in (0, 1, None)
    ]
    assert [model.run_lengths for model in models] == [[3], [1, 2], [1, 2]]
    assert encoding_calls == [[3], [1, 2]]


def test_shared_encoding_matches_partitioning_and_metadata_of_direct_encoding(spark):
    examples = create_examples(spark, ROWS.assign(weight=150)).without_fold(0)
    run_lengths, encoded_df = categories.get_category_encoded_rows(examples, 31)
    unencoded_df = examples.copies().withColumn("features", vector_to_array("features"))
    expected_df = categories.with_categories(unencoded_df, run_lengths)
    columns = spark_partition_id(), "label", VECTOR
    assert (
        encoded_df.select(*columns).collect() == expected_df.select(*columns).collect()
    )
    assert (
        encoded_df.schema[VECTOR].metadata == expected_df.schema[VECTOR].metadata != {}
    )


def test_row_limited_fit_detects_one_hot_groups_from_sampled_rows(spark):
    examples = create_examples(
        spark, ROWS.assign(weight=np.where(ROWS.id == 0, 1, 100))
    )
    assert NewtonBoosting(**SETTINGS, max_fit_rows=50).fit(examples).run_lengths == [3]
