"""Spark session defaults tuned for these jobs. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Use RocksDB because Spark's default state store keeps all streaming state on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_STORE_CONFIG,
    "spark.scheduler.mode": "FAIR",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("tabwright").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
