"""Approximate maximum inner product search with a permutation index (Amato and Savino 2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is added to the posting lists of its nearest
pivots, along with the pivot's position in its ranking. A query reads the posting lists of its own nearest pivots,
ranks the candidates by Spearman footrule distance, and reranks the top candidates by exact score.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.llm.batches import Columns, map_batches
from tabwright.runtime import collect_bounded, get_shuffle_partitions, stored, union_all

VECTOR_BATCH_SIZE = 1024
RERANK_STEP = 400
N_TRIAL_QUERIES, TARGET_RECALL = 64, 0.97
MAX_DISTINCT_DIMENSIONS = 1000
# Smaller query blocks do not justify the cost of replicating the index.
MIN_BLOCK_SIZE = 1024


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("bigint"), "embedding").where(is_valid)


def _to_matrix(
    lists: pa.ListArray | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(lists), -1 if len(lists) else 0)
    )


def _scale_by_max_abs(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its maximum absolute value so that its squared norm cannot overflow or underflow."""
    return matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)


def _with_permutations(
    vectors: DataFrame, pivots: Broadcast, prefix_length: int
) -> DataFrame:
    """Deduplicate vectors by id and add each one's nearest pivots, ordered by angular distance."""

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                rows = batch[start : start + VECTOR_BATCH_SIZE]
                distances = (
                    -_scale_by_max_abs(_to_matrix(rows["embedding"])) @ pivots.value.T
                )
                nearest = np.argpartition(distances, prefix_length - 1)[
                    :, :prefix_length
                ]
                nearest = np.take_along_axis(
                    nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
                )
                yield *rows.columns, list(nearest.astype(np.int32))

    same_dimension_df = vectors.where(size("embedding") == pivots.value.shape[1])
    deduped_df = same_dimension_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    return stored(
        map_batches(
            deduped_df,
            rank_pivots,
            StructType([*deduped_df.schema, *StructType.fromDDL("pivots array<int>")]),
        )
    )


class _IndexShard:
    """An inverted index over one shard of vectors, which must be sorted by id. Duplicate vectors share one row."""

    def __init__(self, rows: pa.Table, n_pivots: int):
        # Adding zero normalizes -0.0 to 0.0, so that equal vectors have identical bytes.
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["embedding"]) + 0.0
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        self.copy_ids = ids[np.argsort(first_indices[inverse], kind="stable")]
        first_indices, self.n_copies = np.unique(
            first_indices[inverse], return_counts=True
        )
        self.copy_starts = np.cumsum(self.n_copies) - self.n_copies
        self.ids = ids[first_indices]
        self.vectors = vectors[first_indices]
        self.squared_norms = np.square(self.vectors / np.abs(self.vectors).max()).sum(
            axis=1
        )
        pivots = _to_matrix(rows["pivots"], np.int32)[first_indices]
        self.prefix_length = pivots.shape[1]
        postings = np.sort(
            pivots.ravel().astype(np.int64) << 32 | np.arange(pivots.size)
        ).astype(np.int32)
        ends = np.cumsum(np.bincount(pivots.ravel(), minlength=n_pivots))
        self.rows_of_pivot, self.places_of_pivot = (
            np.split(part, ends) for part in divmod(postings, pivots.shape[1])
        )

    def ranking(self, query_pivots: np.ndarray) -> np.ndarray:
        """Rank rows by ascending footrule distance, giving pivots outside a prefix the position ``prefix_length``.

        The distance is a constant minus twice ``similarity``, to which only shared pivots contribute. Similarity grows
        roughly with the squared cosine, so it is weighted by the squared norm to rank high-norm vectors first.
        """
        rows = np.concatenate([self.rows_of_pivot[pivot] for pivot in query_pivots])
        max_positions = [
            np.maximum(self.places_of_pivot[pivot], pos)
            for pos, pivot in enumerate(query_pivots)
        ]
        similarity = np.bincount(
            rows, self.prefix_length - np.concatenate(max_positions), len(self.ids)
        )
        # Positive floats sort like their bit patterns, so a single integer sort ranks the rows and breaks ties by id.
        score_bits = (
            ((similarity + self.prefix_length) * self.squared_norms)
            .astype(np.float32)
            .view(np.int32)
        )
        return (
            np.sort(-score_bits.astype(np.int64) << 32 | np.arange(len(self.ids)))
            & 0xFFFFFFFF
        )

    def copies(self, rows: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand each deduplicated row to its ``limit`` smallest ids. Return the flattened ids and per-row counts."""
        counts = np.minimum(self.n_copies[rows], limit)
        offsets = np.repeat(
            self.copy_starts[rows] - (np.cumsum(counts) - counts), counts
        )
        return self.copy_ids[offsets + np.arange(len(offsets))], counts

    def needed_depth(self, trial_queries: Iterable[tuple], k: int) -> int:
        """Return the rerank depth at which the trial queries reach ``TARGET_RECALL`` on their exact top ``k``."""
        positions = []
        for query_id, vector, pivots in trial_queries:
            ranking = self.ranking(pivots)
            scores = np.where(self.ids == query_id, -np.inf, self.vectors @ vector)[
                ranking
            ]
            positions.extend(np.argsort(-scores, kind="stable")[:k])
        return math.ceil(np.quantile(positions, TARGET_RECALL)) + 1

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        pivots: np.ndarray,
        k: int,
        depth: int,
        step: int,
    ) -> tuple:
        """Rerank ``depth`` distinct vectors, then batches of ``step`` until a batch leaves the top ``k`` unchanged."""
        ranking = self.ranking(pivots)
        ranking = ranking[((self.ids != query_id) | (self.n_copies > 1))[ranking]]
        top_ids, top_scores = self.ids[:0], np.empty(0)
        for batch in filter(len, np.split(ranking, range(depth, len(ranking), step))):
            # Ties go to the smaller id, so k duplicates are enough, plus one in case the query is among them.
            batch_ids, counts = self.copies(batch, k + 1)
            batch_scores = np.repeat((self.vectors[batch] * vector).sum(axis=1), counts)
            not_self = batch_ids != query_id
            ids = np.append(top_ids, batch_ids[not_self])
            scores = np.append(top_scores, batch_scores[not_self])
            top_indices = np.lexsort((ids, -scores))[:k]
            if top_indices.max() < len(top_ids):
                break
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
        return np.full(len(top_ids), query_id), top_ids, top_scores


def _iter_queries(queries: pa.Table) -> Iterator[tuple]:
    return zip(
        queries["vec_id"].to_numpy(),
        _to_matrix(queries["embedding"]),
        _to_matrix(queries["pivots"], np.int32),
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def count_query_blocks(
    n_queries: int, block_size: int, n_shards: int, n_tasks: int
) -> int:
    """Return the number of query blocks.

    Each block shuffles a copy of the index, so full blocks are preferred unless they would leave tasks idle.
    """
    blocks_for_parallelism = min(
        math.ceil(n_tasks / n_shards), math.ceil(n_queries / MIN_BLOCK_SIZE)
    )
    return max(math.ceil(n_queries / block_size), blocks_for_parallelism, 1)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of the nearest pivots for each valid row of a DataFrame with ``vec_id`` and ``embedding``.

    Rows are excluded from both the index and the queries if the id is null, or if the vector is null, is zero, has a
    null or non-finite component, or differs from the most common indexed dimension. Use ``search_by_dimension`` for
    mixed dimensions. Duplicate ids keep the lexicographically largest vector. Other columns are ignored, and empty
    input produces no neighbours.
    """

    pivots: Broadcast
    prefix_length: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 2048, prefix_length: int = 96
    ) -> PermutationIndex:
        """Build the index, using a deterministic sample of at most ``n_pivots`` distinct vectors as pivots."""
        valid_df = _filter_valid_vectors(vectors)
        sample_hash = pmod(xxhash64("embedding"), lit(1 << 40))
        by_dimension = valid_df.groupBy(size("embedding").alias("length"))
        dimension_counts = by_dimension.agg(
            approx_count_distinct(sample_hash), count("*").alias("n")
        )
        dim, n_distinct, _ = dimension_counts.orderBy(desc("n"), "length").first() or (
            0,
            1,
            0,
        )
        # Prefilter to about 2 * n_pivots candidates to keep the shuffle small.
        candidates = valid_df.where(
            (size("embedding") == dim)
            & (sample_hash < (2 * n_pivots << 40) // n_distinct)
        )
        sample = (
            candidates.select("embedding")
            .distinct()
            .orderBy(sample_hash, "embedding")
            .limit(n_pivots)
            .toArrow()
        )
        directions = _scale_by_max_abs(_to_matrix(sample["embedding"]))
        pivots = vectors.sparkSession.sparkContext.broadcast(
            directions / np.linalg.norm(directions, axis=1)[:, None]
        )
        prefix_length = min(prefix_length, len(directions))
        return cls(
            pivots, prefix_length, _with_permutations(valid_df, pivots, prefix_length)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        step: int | None = None,
        shard_size: int = 32768,
        block_size: int = 32768,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the double-precision inner product of the original vectors; ties go to the smaller id. A query
        never matches its own id. Blocks of up to ``block_size`` queries are cogrouped with shards of ``shard_size``
        vectors. Both are hash-partitioned by id, so hot pivots and duplicate vectors cause no skew. The number of
        candidates is unbounded: reranking stops when ``step`` distinct vectors yield no improvement, so a larger
        ``step`` searches more thoroughly.

        Ranking quality depends on the data. If ``step`` is omitted, each shard first runs an exact search on a
        deterministic sample of ``N_TRIAL_QUERIES`` queries to calibrate the minimum rerank depth.
        """
        query_df = _with_permutations(
            _filter_valid_vectors(queries), self.pivots, self.prefix_length
        )
        n_shards = self.entries.count() // shard_size + 1
        n_tasks = get_shuffle_partitions(queries.sparkSession)
        n_blocks = count_query_blocks(query_df.count(), block_size, n_shards, n_tasks)
        schema = StructType.fromDDL("query_id bigint, vec_id bigint, score double")
        arrow_schema = to_arrow_schema(schema)
        n_pivots = len(self.pivots.value)
        trial_queries = (
            query_df.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(0 if step else N_TRIAL_QUERIES)
            .toArrow()
        )

        def search_shard(block: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(block) or not len(rows):
                return arrow_schema.empty_table()
            shard = _IndexShard(rows.sort_by("vec_id"), n_pivots)
            depth = step or max(
                RERANK_STEP, shard.needed_depth(_iter_queries(trial_queries), k)
            )
            results = [
                shard.nearest(*query, k, depth, step or RERANK_STEP)
                for query in _iter_queries(block)
            ]
            return pa.table(
                [np.concatenate(values) for values in zip(*results)], arrow_schema
            )

        def group_by_block_and_shard(rows: DataFrame, block: Column, shard: Column):
            keyed_df = rows.select("*", block.alias("block"), shard.alias("shard"))
            return keyed_df.repartition(n_tasks, "block", "shard").groupBy(
                "block", "shard"
            )

        blocks = group_by_block_and_shard(
            query_df, _hash_partition_id(n_blocks), _explode_partition_ids(n_shards)
        )
        shards = group_by_block_and_shard(
            self.entries, _explode_partition_ids(n_blocks), _hash_partition_id(n_shards)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        candidates = blocks.cogroup(shards).applyInArrow(search_shard, schema)
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    def recall(self, queries: DataFrame, k: int, step: int | None = None) -> float:
        """Return recall@k against an exact search, or 1 if the queries have no neighbours.

        The exact search scores every row, so pass no more than a few hundred queries.
        """
        approx_df = self.search(queries, k, step).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        exact_df = self.search(queries, k, step=sys.maxsize).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        n_hits, n_exact = exact_df.agg(count("hit"), count("*")).first()
        return n_hits / n_exact if n_exact else 1.0


def search_by_dimension(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run ``PermutationIndex.search`` with one index per query dimension, as inner products need equal dimensions."""
    dim_col = size("embedding")
    dims = collect_bounded(
        _filter_valid_vectors(queries).select(dim_col).distinct(),
        MAX_DISTINCT_DIMENSIONS,
        "lengths of vectors",
    ) or [(0,)]
    return union_all(
        PermutationIndex.build(vectors.where(dim_col == dim)).search(queries, k)
        for (dim,) in dims
    )
