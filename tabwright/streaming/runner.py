"""Run streaming queries until all available input has been processed."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.runtime import materialize
from tabwright.session import STATE_STORE_CONFIG
from tabwright.sources.output import JobOutput

_query_start_lock = threading.Lock()


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with the RocksDB state store unless the session overrides it. The query copies the config."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(writer: DataStreamWriter, out: JobOutput) -> None:
    """Process all available input, then stop. The next run with this output directory resumes from the checkpoint."""
    writer = writer.option("checkpointLocation", out.path("checkpoint")).trigger(
        availableNow=True
    )
    _start_query(writer, out.spark).awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    out: JobOutput,
    write_batch: Callable[[int, DataFrame], None],
    has_state: bool = True,
) -> None:
    """Run the stream with ``run_available_now``, passing each micro-batch's new or updated rows to ``write_batch``.

    After an interruption Spark replays the last batch with the same ID, so ``write_batch`` must be idempotent. With
    ``has_state``, each batch is materialized first, which commits the state even if ``write_batch`` skips the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_id, materialize(batch_df) if has_state else batch_df)

    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), out
    )
