"""Shuffle 64-bit keys as sorted, compressed runs, so that each key takes a few bytes instead of a full row."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.batches import Columns, map_batches
from tabwright.runtime import get_shuffle_partitions

MAX_KEYS_IN_MEMORY = 1 << 21
SHARDS_PER_TASK = 16
RUN_SCHEMA = "shard bigint, run binary"
# By default, Parquet only checks page and row group sizes every 100 rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

KeyCounts = tuple[np.ndarray, np.ndarray]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes since high bytes vary little or can be dropped."""
    byte_matrix = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    width = max(1, (int(byte_matrix.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(byte_matrix.T[:width]).ravel(), 1
    )


def decompress_ints(data: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints``."""
    planes = np.frombuffer(
        zstandard.decompress(memoryview(data)[1:]), np.uint8
    ).reshape(data[0], -1)
    byte_matrix = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<i8").ravel()


def argsort_by_high_bits(hashes: np.ndarray) -> np.ndarray:
    """Stably argsort 64-bit hashes by their high bits. This is faster than an exact sort and compresses as well."""
    n_bits = len(hashes).bit_length()
    return (
        np.sort(hashes >> n_bits << n_bits | np.arange(len(hashes))) & (1 << n_bits) - 1
    )


class SortedCounts:
    """Sparse counts in coordinate (COO) format: parallel arrays of sorted distinct keys and their counts."""

    def __init__(self):
        self._parts: list[KeyCounts] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.n_entries = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Buffer a sorted run. Merge once the total exceeds twice both the merged size and ``MAX_KEYS_IN_MEMORY``."""
        self._parts.append((keys, counts))
        self.n_entries += len(keys)
        if self.n_entries > 2 * max(MAX_KEYS_IN_MEMORY, len(self._parts[0][0])):
            self.merged()

    def merged(self) -> KeyCounts:
        """Merge all runs and return the distinct keys with their total counts."""
        keys, counts = map(np.concatenate, zip(*self._parts))
        self._parts.clear()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        )
        self._parts, self.n_entries = [
            (keys[starts], np.add.reduceat(counts[order], starts))
        ], len(starts)
        return self._parts[0]


def encode_run(keys: np.ndarray, *value_columns: np.ndarray) -> bytes:
    """Delta-encode keys and compress them with their integer value columns. Sorted keys give small deltas."""
    return compress_ints(
        np.concatenate([[len(keys)], np.diff(keys, prepend=0), *value_columns])
    )


def decode_run(data: bytes) -> np.ndarray:
    """Decode the output of ``encode_run`` into a matrix with one row per input array, keys first."""
    values = decompress_ints(data)
    columns = values[1:].reshape(-1, values[0])
    columns[0] = np.cumsum(columns[0])
    return columns


def count_shards(spark: SparkSession, n_keys: int) -> int:
    """Return a shard count that is at least the shuffle partition count and lets each shard fit in memory."""
    return max(get_shuffle_partitions(spark), math.ceil(n_keys / MAX_KEYS_IN_MEMORY))


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition keys evenly and return each key's shard id."""
    return ((keys.view(np.uint64) * _HASH_MULTIPLIER >> 32) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )


def encode_shard_runs(
    shards: np.ndarray, keys: np.ndarray, *value_columns: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Return the ``RUN_SCHEMA`` columns, with one ``encode_run`` result per non-empty shard, ordered by shard id."""
    order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    columns = [column[order] for column in (keys, *value_columns)]
    return shard_ids.tolist(), [
        encode_run(*[col[a:b] for col in columns])
        for a, b in pairwise([*starts, len(keys)])
    ]


def map_shards(
    runs: DataFrame,
    func: Callable[[int, Iterator[dict]], Iterator[Columns]],
    schema: str,
    n_shards: int,
    *sort_columns: str,
) -> DataFrame:
    """Repartition by shard and stream each shard's rows through ``func``, with ``run`` decoded."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row | {"run": decode_run(row["run"])}
            for batch in batches
            for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield from func(shard, shard_rows)

    n_tasks = max(
        get_shuffle_partitions(runs.sparkSession), n_shards // SHARDS_PER_TASK
    )
    return map_batches(
        runs.repartition(n_tasks, "shard").sortWithinPartitions("shard", *sort_columns),
        process_partition,
        schema,
    )
