"""Helpers for processing text with NumPy inside Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.runtime import distribute_library

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Iterable]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at ``SLICE_BYTES`` unless a limit is already configured.

    By default a batch holds 10,000 rows, and both the JVM and the Python worker keep several copies of it.
    """
    distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield sequences of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values: Iterable, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def map_texts(
    df: DataFrame, func: Callable[[pa.StringArray], Columns], added_schema: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``added_schema`` columns computed by the vectorized ``func``."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield [
                *(batch[field.name] for field in passthrough_fields),
                *func(batch["text"]),
            ]

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``distinct``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts into the words that ``WORD_PATTERN`` matches."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces empty tokens.
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment ``offsets[i]:offsets[i + 1]``. Segments may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
