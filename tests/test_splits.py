import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tabwright.operators.splits import stratified_folds, stratified_split
from tabwright.plans import cleaning
from tabwright.plans.inputs import read_labels


def test_holdout_is_20_percent_of_each_class(spark, compared_tables):
    split_pdf = cleaning.stratified_split(spark, compared_tables).toPandas()
    assert sorted(zip(split_pdf.founder_id, split_pdf.target)) == sorted(
        read_labels(spark, compared_tables).collect()
    )
    for _, group in split_pdf.groupby("target"):
        assert group.is_holdout.sum() == round(len(group) / 5)


def test_fold_sizes_are_balanced_within_each_class(spark, compared_tables):
    folds_pdf = cleaning.stratified_kfold(spark, compared_tables).toPandas()
    assert folds_pdf.founder_id.is_unique
    for _, group in folds_pdf.groupby("target"):
        fold_sizes = np.bincount(group.fold)
        assert len(fold_sizes) == 5 and np.ptp(fold_sizes) <= 1


@pytest.mark.parametrize("assign", [stratified_split, stratified_folds])
def test_assignment_depends_on_seed_but_not_partitioning_or_key_order(spark, assign):
    df = spark.range(3000).withColumn("target", (col("id") % 10 == 0).cast("int"))
    baseline = sorted(assign(df, "id").collect())
    assert baseline == sorted(
        assign(df.orderBy(desc("id")).repartition(3), "id").collect()
    )
    assert baseline != sorted(assign(df, "id", seed=43).collect())
    assert (
        abs(
            np.corrcoef([row[0] for row in baseline], [row[2] for row in baseline])[
                0, 1
            ]
        )
        < 0.06
    )
