"""Write a job's results to its output directory."""

from __future__ import annotations

import json
import logging
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime import get_shared_dir
from tabwright.sources import files
from tabwright.sources.tables import CSV_DIALECT

log = logging.getLogger(__name__)

VERBATIM_CSV_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class JobOutput:
    """A writer for named outputs under one directory. Reusing a name overwrites only that output."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            output_dir or files.join(get_shared_dir(spark), "outputs", uuid.uuid4().hex)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join(self.folder, name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation downstream."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` has input files and all of them are under the output directory."""
        prefix = files.get_uri_path(self.spark, self.folder) + "/"
        input_files = df.inputFiles()
        return bool(input_files) and all(
            urlparse(uri).path.startswith(prefix) for uri in input_files
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV with a header, as a directory with one part file per task."""
        df.write.mode("overwrite").options(
            **VERBATIM_CSV_OPTIONS, **files.SUCCESS_MARKER_OPTIONS
        ).csv(self.path(name))

    def report(self, name: str, **metrics: object) -> None:
        """Log metrics and save them as ``<name>.json``."""
        text = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s: %s", name, text)
        files.write_text(self.spark, self.path(f"{name}.json"), text + "\n")

    def mark_done(self, name: str, fingerprint: str) -> None:
        """Write a completion marker for the given input fingerprint. Overwriting the output clears the marker."""
        files.write_text(self.spark, self._mark(name, fingerprint), "")

    def is_done(self, name: str, fingerprint: str) -> bool:
        """Return whether the output is complete for this input fingerprint, so a restarted job can reuse it."""
        return files.exists(
            self.spark, self._mark(name, fingerprint)
        ) and files.is_complete(self.spark, self.path(name))

    def _mark(self, name: str, fingerprint: str) -> str:
        return files.join(self.path(name), f"_done_{fingerprint}")
