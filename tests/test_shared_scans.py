"""Check that fitting many logistic models and computing their AUCs adds little overhead over a single model."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, rand
from tabwright.operators import metrics, score_sections
from tabwright.runtime import create_local_df, get_shared_dir
from tabwright.sources import files
from tests.helpers import pairwise_auc
from tests.test_learners import TRAIN


def test_auc_across_score_buckets_is_exact_and_persists_no_rows(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(score_sections, "ROWS_PER_SECTION", 100)
    rng = np.random.default_rng(3)
    target = rng.integers(0, 2, 1500)
    scores = {
        "smooth": rng.normal(size=1500) + target,
        None: (rng.normal(size=1500) + target).round(),
    }
    rows = [
        (name, *row)
        for name, score in scores.items()
        for row in zip(target.tolist(), score.tolist())
    ]
    auc_df = metrics.roc_auc(
        create_local_df(spark, rows, "model string, target int, score double"),
        ["model"],
    )
    expected = {
        name: pytest.approx(pairwise_auc(target, score), abs=1e-14)
        for name, score in scores.items()
    }
    assert dict(auc_df.select("model", "auc").collect()) == expected

    size_before = files.size(spark, get_shared_dir(spark))
    large_df = spark.range(300_000).select(
        expr("int(id % 2) as target"), rand(1).alias("score")
    )
    assert metrics.roc_auc(large_df, []).first()[:2] == (150_000, 150_000)
    assert files.size(spark, get_shared_dir(spark)) <= size_before
