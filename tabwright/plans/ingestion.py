"""Jobs that ingest raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright import founders as fd
from tabwright.operators import ingest
from tabwright.runtime import materialize
from tabwright.sources.csv_lines import read_csv_lines
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source, Table, locate_csv_files, read_csv

TEXT_EXPORTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)


def _read_checked_lines(spark: SparkSession, source: Source) -> DataFrame:
    return ingest.check_lines(
        read_csv_lines(spark, source, fd.CSV_LINES), fd.TRAIN.columns, fd.ID
    )


def csv_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load CSV exports into the typed table ``founders`` and write malformed lines to ``quarantine``."""
    checked_df = materialize(_read_checked_lines(spark, source))
    job_output = JobOutput(spark, output)
    job_output.table("quarantine", ingest.rejected_lines(checked_df))
    return job_output.table("founders", ingest.accepted_rows(checked_df))


def csv_multiline_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: Table = TEXT_EXPORTS,
) -> DataFrame:
    """Load free-text CSV exports with multiline quoted fields into a typed table.

    Text is preserved, except that missing-value tokens become null. Record boundaries cannot be recovered after a
    malformed record, so extra fields or an unclosed quote fail the load.
    """
    exports_df = read_csv(spark, locate_csv_files(spark, source, table), table.columns)
    return JobOutput(spark, output).table(table.name, exports_df)


def csv_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the ingestion and return the lines it would reject, each with its rejection reason."""
    return ingest.rejected_lines(
        materialize(_read_checked_lines(spark, source).drop("record"))
    )


def csv_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each export's schema from all its values to find files where a numeric column drifted to string."""
    return ingest.infer_file_schemas(read_csv_lines(spark, source, fd.CSV_LINES))
