import math

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import jobs
from tabwright.llm.neighbours import (
    PermutationIndex,
    count_query_blocks,
    search_by_dimension,
)
from tabwright.llm.tables import EMBEDDINGS
from tabwright.runtime import create_local_df
from tests.helpers import read_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(results, vectors, query_stride, k):
    """Return recall@k against a brute-force search, asserting that the reported scores and ranks are exact."""
    assert sorted(set(results.query_id)) == list(range(0, len(vectors), query_stride))
    hits = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.to_numpy() == pytest.approx(
            scores[neighbours.vec_id], rel=1e-12
        )
        hits.extend(np.isin(np.argsort(-scores, kind="stable")[:k], neighbours.vec_id))
    return np.mean(hits)


@pytest.mark.parametrize("norm_spread", [0, 0.5])
def test_recall_on_random_vectors_with_one_third_duplicates(spark, norm_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9000, 48))
    vectors *= rng.lognormal(0, norm_spread, (9000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[::3] = vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    results = (
        PermutationIndex.build(df)
        .search(df.where("vec_id % 50 = 0"), 20, block_size=100)
        .toPandas()
    )
    assert recall(results, vectors, 50, 20) >= 0.95


@pytest.mark.parametrize(
    "dimension, spread",
    [(64, "normal"), (384, "normal"), (768, "normal"), (64, "random")],
)
def test_recall_on_high_dimensional_and_non_negative_vectors(spark, dimension, spread):
    vectors = getattr(np.random.default_rng(3), spread)(size=(12_000, dimension))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    ).checkpoint()
    results = search_by_dimension(df, df.where("vec_id % 80 = 0"), 20).toPandas()
    assert recall(results, vectors, 80, 20) >= 0.93


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    df = create_local_df(
        spark, enumerate([[1, 0], [2, 1], [3, 0], [1, 1, 1], [0, 0, 2]]), SCHEMA
    )
    results = search_by_dimension(df, df.where("vec_id in (0, 3)"), 5)
    assert sorted(results.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (3, 1, 4, 2.0)]
    assert search_by_dimension(df, df.limit(0), 5).collect() == []


def test_large_duplicate_group_does_not_mask_near_duplicates_with_different_norms(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 48))
    vectors[:1200] = vectors[0]
    vectors[1200:1240] = vectors[0] + rng.normal(0, 0.05, (40, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1200:1240] *= rng.uniform(0.998, 1.004, (40, 1))
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    results = PermutationIndex.build(df).search(df.where("vec_id = 0"), 20).toPandas()
    assert recall(results, vectors, len(vectors), 20) == 1


def test_duplicates_fill_top_k_when_query_is_a_duplicate(spark):
    df = create_local_df(spark, enumerate([[1.0, 0.0]] * 9 + [[0.0, 1.0]]), SCHEMA)
    results = (
        PermutationIndex.build(df)
        .search(df.where("vec_id in (1, 8)"), 3, step=1)
        .collect()
    )
    assert [(row.query_id, row.vec_id) for row in sorted(results)] == [
        (1, 0),
        (1, 2),
        (1, 3),
        (8, 0),
        (8, 1),
        (8, 2),
    ]


def test_search_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    df = create_local_df(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    df = df.selectExpr("*", "1 as pivots", "2 as shard", "3 as score")
    results = PermutationIndex.build(df).search(
        df.where("vec_id not between 3 and 5"), 20
    )
    assert sorted(results.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1e-200),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    assert PermutationIndex.build(df).search(df, 3).collect() == []


def test_index_reports_correct_recall_and_results_are_independent_of_block_size(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 32))
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = PermutationIndex.build(df, n_pivots=64, prefix_length=8)
    queries = df.where("vec_id % 30 = 0")
    results = index.search(queries, 10, step=20)
    assert sorted(results.collect()) == sorted(
        index.search(queries, 10, step=20, block_size=7).collect()
    )
    expected = recall(results.toPandas(), vectors, 30, 10)
    assert expected < 1 and index.recall(queries, 10, step=20) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "n_queries, n_shards, n_blocks",
    [(0, 1, 1), (3000, 2, 3), (100_000, 100, 20), (5_000_000, 3000, 153)],
)
def test_query_block_count_balances_index_replication_and_parallelism(
    n_queries, n_shards, n_blocks
):
    assert count_query_blocks(n_queries, 32768, n_shards, n_tasks=2000) == n_blocks


def test_job_recall(spark, small_tables):
    rows = sorted(read_rows(small_tables, EMBEDDINGS), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(jobs.nearest_neighbours(spark, small_tables).toPandas(), vectors, 20, 20)
        >= 0.95
    )
