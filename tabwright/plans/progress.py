"""Support for resuming long-running jobs: input fingerprints and a store of completed trials per input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabwright import founders as fd
from tabwright.learning.ledger import TrialStore
from tabwright.sources import files
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source, Table, locate

TRAIN_TEST_TABLES = (fd.TRAIN, fd.TEST)


def compute_input_fingerprint(
    spark: SparkSession,
    source: Source,
    settings: str,
    tables: Sequence[Table] = TRAIN_TEST_TABLES,
) -> str:
    """Return a fingerprint that changes when the tables' files or ``settings`` change."""
    return files.compute_fingerprint(
        spark, *[locate(spark, source, table) for table in tables], salt=settings
    )


def open_ledger(
    out: JobOutput,
    source: Source,
    feature_set: str,
    tables: Sequence[Table] = TRAIN_TEST_TABLES,
) -> TrialStore:
    """Open the trial store for this input. ``feature_set`` identifies how the job builds its examples and folds."""
    fingerprint = compute_input_fingerprint(out.spark, source, feature_set, tables)
    return TrialStore(
        out.spark, files.join(out.path("ledger"), f"{feature_set}_{fingerprint}")
    )


def open_ledger_if_resumable(
    spark: SparkSession, source: Source, output: str | None, feature_set: str
) -> TrialStore | None:
    """Open the trial store in ``output``, or return None if ``output`` is not set.

    Without an output path, each run writes to a new directory and cannot be resumed.
    """
    return (
        None
        if output is None
        else open_ledger(JobOutput(spark, output), source, feature_set)
    )
