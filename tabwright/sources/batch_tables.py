"""Parquet tables written incrementally in numbered batches.

Each batch has its own partition directory and is visible only after Spark commits it. An interrupted write
therefore leaves earlier batches readable, and retrying a batch number is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tabwright.operators.reshape import get_latest_records
from tabwright.runtime import create_local_df
from tabwright.sources import files

BATCH_COLUMN = "batch_no"


class AppendTable:
    """An append-only table made up of all its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folder(self, batch_no: int) -> str:
        """Return the partition directory for a batch."""
        return files.join(self.path, f"{BATCH_COLUMN}={batch_no}")

    def has(self, batch_no: int) -> bool:
        """Return whether a batch has been committed."""
        return files.is_complete(self.spark, self.folder(batch_no))

    def batches(self, before: int | None = None) -> Iterator[int]:
        """Iterate over committed batch numbers, newest first. Commit status is checked lazily."""
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        numbers = sorted((int(name.partition("=")[2]) for name in names), reverse=True)
        return (
            number
            for number in numbers
            if (before is None or number < before) and self.has(number)
        )

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_no):
            writer = (
                df.select(self.schema.names)
                .write.mode("overwrite")
                .options(**files.SUCCESS_MARKER_OPTIONS)
            )
            writer.parquet(self.folder(batch_no))

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch."""
        self.write(next(self.batches(), -1) + 1, df)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        return self._scan(list(self.batches())).drop(BATCH_COLUMN)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single committed batch."""
        return self._scan([batch_no]).drop(BATCH_COLUMN)

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(BATCH_COLUMN, "long")
        if not batches:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, batches))
        )


class UpsertTable(AppendTable):
    """A merge-on-read table that keeps the row from the latest batch for each key.

    Each batch stores only changed rows, so a small update does not rewrite a large table. Every
    ``snapshot_every``-th batch stores a full snapshot instead, which bounds how many batches a reader must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        if batch_no and batch_no % self.snapshot_every == 0:
            existing_df = self._scan(self._live_batches(before=batch_no))
            df = get_latest_records(
                existing_df.unionByName(df.withColumn(BATCH_COLUMN, lit(batch_no))),
                self.keys,
                [BATCH_COLUMN],
            )
        super().write(batch_no, df)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to batches preceding ``before`` and to the given ``keys``."""
        batches = self._live_batches(before)
        df = self._scan(batches)
        if keys is not None:
            df = df.join(keys.select(self.keys), self.keys, "left_semi")
        merged = (
            get_latest_records(df, self.keys, [BATCH_COLUMN])
            if len(batches) > 1
            else df
        )
        return merged.select(self.schema.names)

    def _live_batches(self, before: int | None) -> list[int]:
        """Return the latest snapshot and subsequent batches. Older batches are no longer read and can be archived."""
        live_batches = []
        for batch_no in self.batches(before):
            live_batches.append(batch_no)
            if batch_no % self.snapshot_every == 0:
                break
        return live_batches
