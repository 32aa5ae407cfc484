"""Streaming ingestion of founder exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright import founders as fd
from tabwright.operators import ingest
from tabwright.plans.ingestion import TEXT_EXPORTS
from tabwright.runtime import materialize
from tabwright.sources.batch_tables import AppendTable
from tabwright.sources.csv_lines import numbered, stream_csv_lines
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source, Table, locate_csv_files
from tabwright.streaming.arrivals import ingest_new_csv_files
from tabwright.streaming.runner import run_foreach_batch


def stream_csv_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Append new exports to ``founders`` and ``quarantine``, and return the ``ledger`` of all files ingested so far.

    The stream is stateless, so each export must arrive complete, as a CSV file or in one file of the line table.
    """
    lines = stream_csv_lines(spark, source, fd.CSV_LINES, max_files_per_batch)
    out = JobOutput(spark, output)
    founders = AppendTable(
        spark, out.path("founders"), f"line_id bigint, {fd.TRAIN.ddl}"
    )
    quarantine = AppendTable(spark, out.path("quarantine"), ingest.QUARANTINE_SCHEMA)
    ledger = AppendTable(spark, out.path("ledger"), ingest.LEDGER_SCHEMA)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = numbered(batch_df)
        validated_df = materialize(
            ingest.check_lines(batch_df, fd.TRAIN.columns, fd.ID)
        )
        founders.write(batch_id, ingest.accepted_rows(validated_df))
        quarantine.write(batch_id, ingest.rejected_lines(validated_df))
        ledger.write(batch_id, ingest.ledger(batch_df, validated_df))

    run_foreach_batch(lines, out, write_batch)
    return ledger.read()


def stream_csv_multiline_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_files_per_batch: int | None = None,
    table: Table = TEXT_EXPORTS,
) -> DataFrame:
    """Append new free-text exports to a typed table. The result matches a single batch load of all exports."""
    exports_path = locate_csv_files(spark, source, table)
    return ingest_new_csv_files(
        exports_path, table, JobOutput(spark, output), max_files_per_batch
    ).read()
