"""Helpers for loading a tokenizer's JSON definition so that it can be broadcast to executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tabwright.sources import files

MAX_DEFINITION_BYTES = 64 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return files.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(spark: SparkSession, path: str) -> str:
    """Read the definition from a local file if one exists, otherwise from any filesystem that Spark supports."""
    location = f"file:{Path(path).resolve()}" if os.path.isfile(path) else path
    if files.size(spark, location) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer definition.")
    return files.read_text(spark, location)
