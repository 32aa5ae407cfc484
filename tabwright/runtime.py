"""Runtime utilities for all jobs: shared storage, checkpointing and size-checked collects and broadcasts."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from importlib import resources
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 << 20

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_library_upload_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return sc.getCheckpointDir()


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    _ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpointed(spark: SparkSession, items: RDD) -> RDD:
    """Eagerly checkpoint an RDD to the shared directory."""
    _ensure_checkpoint_dir(spark)
    # Persist first: Spark writes the checkpoint in a second job, which would otherwise recompute the RDD.
    items.persist(StorageLevel.DISK_ONLY).checkpoint()
    try:
        items.count()
    finally:
        items.unpersist()
    return items


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return files.join(get_shared_dir(spark), "scratch", uuid.uuid4().hex)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, which provides compression, size statistics and column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class ScratchTables:
    """A context manager that tracks an operator's intermediate tables and deletes them on exit.

    Each table gets a unique path, and no other path is ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark)
        self._paths: dict[DataFrame | RDD, str] = {}
        self._cached: list[RDD] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in self._cached:
            rdd.unpersist()
        for path in (*self._paths.values(), self._folder):
            files.delete(self.spark, path)

    def new_path(self) -> str:
        """Return a unique path that is deleted on exit."""
        return files.join(self._folder, uuid.uuid4().hex)

    def store(
        self, frame: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write ``frame`` to a scratch Parquet table with the given writer options and read it back."""
        path = self.new_path()
        frame.write.options(**(options or {})).parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self._paths[table] = path
        return table

    def materialize(self, frame: DataFrame) -> DataFrame:
        """Checkpoint ``frame``, preserving its partitioning, and register it for cleanup."""
        table = materialize(frame)
        self._paths[table] = table._jdf.logicalPlan().rdd().getCheckpointFile().get()
        return table

    def checkpointed(self, items: RDD) -> RDD:
        """Checkpoint an RDD and register it for cleanup."""
        self._paths[items] = checkpointed(self.spark, items).getCheckpointFile()
        return items

    def cached(self, items: RDD) -> RDD:
        """Cache an RDD on the executors until exit. Lost partitions are recomputed."""
        self._cached.append(items.persist(StorageLevel.MEMORY_AND_DISK))
        return items

    def free(self, table: DataFrame | RDD) -> None:
        """Delete one of this context's tables without waiting for exit."""
        files.delete(self.spark, self._paths.pop(table))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like ``skew_safe_join``, for lookup tables of any width: size is checked in storage, without collecting."""
        lookup_df = self.store(lookup_df)
        if _is_broadcastable(lookup_df, self._paths[lookup_df]):
            return rows.join(broadcast(lookup_df), list(keys))
        return salted_join(self.store(rows), lookup_df, keys)


def _is_broadcastable(table: DataFrame, path: str) -> bool:
    return (
        files.size(table.sparkSession, path) <= MAX_BROADCAST_BYTES
        and table.count() <= MAX_BROADCAST_ROWS
    )


def materialize_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per join key, adding a broadcast hint if it is small enough.

    Larger tables use a shuffle join. Because the table is then a plain scan, Spark can split skewed partitions on
    the other side, which it cannot do when the join reads directly from an aggregation.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    return broadcast(table) if _is_broadcastable(table, path) else table


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable in tasks, even if it is not installed on the executors."""
    with _library_upload_lock:
        if spark.sparkContext not in _contexts_with_library:
            _add_library(spark)
            _contexts_with_library.add(spark.sparkContext)


def _add_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.get_uri(spark, path))


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. The optimizer knows its size, and it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows; otherwise return it unchanged."""
    rows = frame.limit(max_rows + 1).collect()
    return (
        frame
        if len(rows) > max_rows
        else broadcast(create_local_df(frame.sparkSession, rows, frame.schema))
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join distinct rows to a narrow lookup table with one row per key, handling skewed join keys.

    ``lookup_df`` is broadcast if it is small enough. Otherwise the join is salted.
    """
    if (
        broadcast_df := broadcast_if_small(lookup_df, MAX_BROADCAST_ROWS)
    ) is not lookup_df:
        return rows.join(broadcast_df, list(keys))
    return salted_join(rows, lookup_df, keys)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Salt a join to spread each key's distinct rows across tasks, replicating lookup rows only for salts in use."""
    salted = rows.withColumn(
        "_salt", pmod(xxhash64("*"), lit(get_shuffle_partitions(rows.sparkSession)))
    )
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
