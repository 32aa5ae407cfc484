"""Helpers for keying, filtering and resampling rows in DataFrames whose ids may be null or duplicated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, struct, xxhash64

from tabwright.functions.values import column
from tabwright.runtime import materialize_lookup_table


def content_key(*names: str) -> Column:
    """Build a deterministic, non-null key from ``doc_id`` and a hash of the named columns."""
    cols = [F.col(name) for name in names]
    digest = xxhash64(*cols, *[col.isNull() for col in cols])
    return struct("doc_id", digest.alias("digest")).alias("key")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's working columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_row(
    df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, which replace any columns of the same name."""
    new_columns = new_columns or {}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in names],
        *[col.alias(name) for name, col in new_columns.items()],
    )


def exclude_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``keys``. No text is shuffled if ``keys`` is small enough to broadcast."""
    return unpack_row(
        docs.select(pack_row(docs), key).join(
            materialize_lookup_table(keys.distinct()), "key", "left_anti"
        )
    )


def resample_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Drop or replicate rows so that each ``key`` in ``copy_counts`` goes from ``n_rows`` to ``n_copies`` rows."""
    changes = materialize_lookup_table(
        copy_counts.select("key", "n_rows", "n_copies").filter("n_rows != n_copies")
    )
    rows = (
        docs.select(pack_row(docs), key)
        .join(changes, "key", "left")
        .fillna(1, ["n_rows", "n_copies"])
    )
    rows = rows.filter("n_copies > 0")
    if not changes.filter("n_rows > 1 and n_copies > 0").isEmpty():
        rows = rows.filter("n_rows = 1").unionByName(
            rows.filter("n_rows > 1").dropDuplicates(["key"])
        )
    return unpack_row(rows.select("row", explode(sequence(lit(1), "n_copies"))))
