"""Count pairs of frequency-ranked ids in a co-occurrence matrix partitioned into square tiles.

Frequency ranking concentrates most occurrences near the top-left corner. Tiles there are dense arrays indexed
directly by a pair's ids. All other tiles are sparse and are stored in sorted coordinate (COO) format.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.llm.batches import Columns, map_batches
from tabwright.llm.packed_counts import (
    MAX_KEYS_IN_MEMORY,
    RUN_SCHEMA,
    SortedCounts,
    count_shards,
    encode_shard_runs,
    map_shards,
    encode_run,
    assign_shards,
)

TASKS_PER_SALT = 256

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tiling:
    """A layout of square tiles with ``2 ** side_bits`` ids per side.

    By Zipf's law, a tile's share of the pairs decreases with the product of its 1-based row and column indices, so a
    tile is dense if that product is at most ``dense_reach``. The defaults give 50 dense tiles, 26 MB in total.
    """

    side_bits: int = 8
    dense_reach: int = 16

    def frequent_pairs(
        self,
        blocks: DataFrame,
        extract_pairs: Callable[[Iterable[pa.RecordBatch]], Pairs],
        width: int,
        n_pairs: int,
        min_count: int,
    ) -> DataFrame:
        """Return ``(key, n)`` for pairs that occur at least ``min_count`` times; the key is ``left * width + right``.

        ``n_pairs`` is an upper bound on total occurrences, used to size the shards. Every task contributes to every
        dense tile, so those use a two-stage salted aggregation: first per ``TASKS_PER_SALT`` tasks, then per cell.
        """
        n_shards = count_shards(blocks.sparkSession, n_pairs)
        runs = map_batches(
            blocks,
            lambda batches: self._count(extract_pairs(batches), width, n_shards),
            RUN_SCHEMA,
        )
        aggregate_shard = partial(self._add_up, width=width, min_count=min_count)
        counts_df = map_shards(runs, aggregate_shard, "key bigint, n bigint", n_shards)
        return (
            counts_df.groupBy("key")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= min_count)
        )

    def dense_tiles(self) -> np.ndarray:
        """Return the row and column index of each dense tile."""
        ranks = np.arange(1, self.dense_reach + 1)
        return np.argwhere(np.outer(ranks, ranks) <= self.dense_reach)

    def _count(self, pairs: Pairs, width: int, n_shards: int) -> Iterator[Columns]:
        """Compute partial counts for one task. Dense tiles are assigned negative shard ids."""
        bits = self.side_bits
        tiles = self.dense_tiles()
        sparse = SortedCounts()
        tile_ids = np.full((self.dense_reach + 1, self.dense_reach + 1), -1)
        tile_ids[*tiles.T] = range(len(tiles))
        dense = np.zeros(len(tiles) << 2 * bits, np.int64)
        offset_mask = (1 << bits) - 1
        for left, right in pairs:
            tile_id = tile_ids[
                np.minimum(left >> bits, self.dense_reach),
                np.minimum(right >> bits, self.dense_reach),
            ]
            is_dense = tile_id >= 0
            indices = (
                (tile_id[is_dense] << bits | left[is_dense] & offset_mask) << bits
            ) | right[is_dense] & offset_mask
            dense += np.bincount(indices, minlength=len(dense))
            sparse.add(
                *np.unique(
                    left[~is_dense] * width + right[~is_dense], return_counts=True
                )
            )
            if sparse.n_entries >= MAX_KEYS_IN_MEMORY:
                yield _shard_sparse_counts(sparse, n_shards)
                sparse = SortedCounts()
        yield _shard_sparse_counts(sparse, n_shards)

        salt = TaskContext.get().partitionId() // TASKS_PER_SALT
        for tile_id, counts in enumerate(dense.reshape(len(tiles), 1 << 2 * bits)):
            if len(cells := np.flatnonzero(counts)):
                yield [~(salt * len(tiles) + tile_id)], [
                    encode_run(cells, counts[cells])
                ]

    def _add_up(
        self, shard: int, rows: Iterator[dict], width: int, min_count: int
    ) -> Iterator[Columns]:
        """Sum a shard's partial counts. Sparse shards hold all counts for their keys, so can apply ``min_count``."""
        side = 1 << self.side_bits
        tiles = self.dense_tiles()
        if shard >= 0:
            sparse = SortedCounts()
            for row in rows:
                sparse.add(*row["run"])
            keys, counts = sparse.merged()
            yield keys[counts >= min_count], counts[counts >= min_count]
        else:
            dense, (top, left) = (
                np.zeros(side * side, np.int64),
                tiles[~shard % len(tiles)] * side,
            )
            for cells, counts in (row["run"] for row in rows):
                dense[cells] += counts
            cells = np.flatnonzero(dense)
            yield (top + cells // side) * width + left + cells % side, dense[cells]


def _shard_sparse_counts(sparse: SortedCounts, n_shards: int) -> Columns:
    keys, counts = sparse.merged()
    return encode_shard_runs(assign_shards(keys, n_shards), keys, counts)
