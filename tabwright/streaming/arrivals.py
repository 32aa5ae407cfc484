"""Streaming sources for input tables.

Spark's streaming CSV source reads a multiline file in a single task, rewrites its line endings, and merges the records
after an unclosed quote into that field. For CSV, only the file paths are therefore streamed. Each micro-batch of files
is loaded with the batch reader into a Parquet staging table, which the job then streams from.
"""

from __future__ import annotations

import re

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tabwright.sources.batch_tables import AppendTable
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import (
    Source,
    Table,
    locate,
    read_csv,
    stream_parquet,
    create_stream_reader,
)
from tabwright.streaming.runner import run_available_now

MAX_FILES_PER_BATCH = 10_000


def ingest_new_csv_files(
    path: str, table: Table, out: JobOutput, max_files_per_batch: int | None = None
) -> AppendTable:
    """Append the records of CSV files added since the last run to a table in ``out``, exactly once.

    Files must arrive atomically. A malformed file raises the ``read_csv`` error and nothing from its batch is written.
    The next run retries that batch, so the file can be fixed in place.
    """
    spark, failures = out.spark, []
    sink = AppendTable(spark, out.path(table.name), table.ddl)
    # Write an empty batch so that the table exists for readers before the first record arrives.
    sink.write(-1, sink.read().limit(0))

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
            for file in files_df.collect()
        ]
        try:
            if paths and not sink.has(batch_id):
                sink.write(batch_id, read_csv(spark, paths, table.columns))
        except Exception as error:
            failures.append(error)
            raise

    reader, pattern = create_stream_reader(
        spark,
        path,
        min(max_files_per_batch or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH),
    )
    listing_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    paths_df = (
        reader.format("binaryFile").schema(listing_schema).load(pattern).select("path")
    )
    try:
        run_available_now(
            paths_df.writeStream.foreachBatch(ingest_batch),
            JobOutput(spark, out.path(f"{table.name}_arrivals")),
        )
    except StreamingQueryException as error:
        raise (failures or [error])[0] from None
    return sink


def read_stream(
    source: Source, table: Table, out: JobOutput, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet or CSV table with the same rows as ``read_table``, for one ``run_available_now`` call."""
    path = locate(out.spark, source, table)
    if path.endswith(".csv"):
        path = ingest_new_csv_files(path, table, out, max_files_per_batch).path
    return stream_parquet(out.spark, path, table, max_files_per_batch)
