"""Store large training sets as blocks of NumPy arrays, which tasks scan hundreds of times.

Spark ML caches several objects per row and iterates over them one at a time. A block is a fraction of that size and
lets a task process all its rows with vectorized operations.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.examples import to_matrix
from tabwright.runtime import distribute_library

Item = TypeVar("Item")

MIN_ROWS_PER_SCAN = 100_000
MAX_ROWS_PER_SCAN = 1_000_000
MAX_COLLECTED_TASKS = 64
FIXED_POINT_SCALE = 1 << 24
MALLOC_WARMUP_BYTES = 31 << 20


def get_scan_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for scanning ``n_rows`` rows: a multiple of the core count, or fewer for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            n_rows // MIN_ROWS_PER_SCAN,
            cores * math.ceil(n_rows / cores / MAX_ROWS_PER_SCAN),
        ),
    )


def warm_up_allocator() -> None:
    """Prevent a worker from requesting new pages for every block: glibc retains twice the largest freed array."""
    np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def _to_fixed_point(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    warm_up_allocator()
    return (np.rint(array * FIXED_POINT_SCALE) for array in arrays)


def sum_fixed_point(arrays: RDD) -> np.ndarray:
    """Sum the per-block arrays in fixed point, so that the result does not depend on the reduction order."""
    scaled_rdd = arrays.mapPartitions(_to_fixed_point)
    reduce_fn = (
        scaled_rdd.treeReduce
        if scaled_rdd.getNumPartitions() > MAX_COLLECTED_TASKS
        else scaled_rdd.reduce
    )
    return reduce_fn(np.add) / FIXED_POINT_SCALE


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items totaling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size(item)
    if batch:
        yield batch


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``size`` rows. The last batch holds any remainder."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            combined = pa.concat_batches(buffer)
            remainder_start = len(combined) - len(combined) % size
            buffer = [combined.slice(remainder_start)]
            yield from (
                combined.slice(start, size) for start in range(0, remainder_start, size)
            )
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def build_matrix_blocks(
    rows: DataFrame,
    vector_col: str,
    size: int,
    encode: Callable[[tuple[int, int], np.ndarray, np.ndarray], object],
) -> RDD:
    """Apply ``encode(block_id, labels, features)`` per ``size`` rows. ``block_id`` is (partition ID, block index)."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(rebatch(batches, size)):
            block_id = TaskContext.get().partitionId(), index
            block = encode(
                block_id,
                batch["label"].to_numpy().astype(np.int8),
                to_matrix(batch["features"]),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    distribute_library(rows.sparkSession)
    blocks_df = rows.select(
        "label", vector_to_array(vector_col).alias("features")
    ).mapInArrow(serialize_blocks, "block binary")
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))
