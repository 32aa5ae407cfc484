"""Read complete CSV records from files whose quoted fields contain line breaks.

Spark's multi-line reader uses one task per file, normalizes line endings inside quotes and merges subsequent records
into an unclosed quoted field. This reader keeps files splittable. A line ends a record if and only if the file's
cumulative quote count is even at that point, so each split only needs the quote count of the preceding splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
)

from tabwright.runtime import ScratchTables, materialize_lookup_table, stored

_SPLIT_KEYS = ["file", "split_start"]


class UnclosedQuoteError(ValueError):
    """Raised when a CSV file ends inside a quoted field."""


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines, splitting only on line feeds so that carriage returns are preserved."""
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("text"),
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "n_open"
        ),
    )


def _splits_with_open_quotes(lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Find splits with multi-line records. ``n_before`` counts the file's preceding lines with an odd quote count."""
    splits = scratch.store(
        lines.groupBy(*_SPLIT_KEYS).agg(F.sum("n_open").alias("n_open"))
    )
    if (
        unclosed := splits.groupBy("file")
        .agg(F.sum("n_open").alias("n"))
        .filter("n % 2 = 1")
        .orderBy("file")
        .first()
    ):
        raise UnclosedQuoteError(f"{unclosed.file} has a quote that is never closed.")
    n_before = F.sum("n_open").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - col("n_open")
    return materialize_lookup_table(
        splits.withColumn("n_before", n_before)
        .filter("n_open > 0 or n_before % 2 = 1")
        .drop("n_open")
    )


def _concat_lines_in_order(order_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, "text")))["text"], "\n"
    ).alias("text")


def _lines_as_records(lines: DataFrame) -> DataFrame:
    sort_key = struct("split_start", col("arrival").alias("piece_no")).alias("place")
    return lines.select(
        "file", sort_key, "text", lit(True).alias("begins"), lit(True).alias("ends")
    )


def _pieces(lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return one fragment per record and split, flagging whether the record ``begins`` and ``ends`` in that split."""
    multiline_splits = _splits_with_open_quotes(lines, scratch)
    if multiline_splits.isEmpty():
        return _lines_as_records(lines)
    running_window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fragments = (
        lines.join(multiline_splits, _SPLIT_KEYS)
        .withColumn("n_through", col("n_before") + F.sum("n_open").over(running_window))
        .selectExpr(
            "*", "(n_through - n_open) % 2 = 0 as begins", "n_through % 2 = 0 as ends"
        )
        .withColumn("piece_no", count_if("begins").over(running_window))
        .groupBy(*_SPLIT_KEYS, "piece_no")
        .agg(
            _concat_lines_in_order("arrival"),
            bool_or("begins").alias("begins"),
            bool_or("ends").alias("ends"),
        )
        .select(
            "file",
            struct("split_start", "piece_no").alias("place"),
            "text",
            "begins",
            "ends",
        )
    )
    return fragments.unionByName(
        _lines_as_records(lines.join(multiline_splits, _SPLIT_KEYS, "left_anti"))
    )


def read_records(
    spark: SparkSession, paths: str | list[str], multi_line: bool = True
) -> DataFrame:
    """Return ``(file, place, text)`` for every record, including headers. ``place`` is the sort key within a file.

    Records may end in LF or CRLF, which is stripped from ``text``. Empty lines between records are skipped. Only
    splits with a line break inside quotes are shuffled. If ``multi_line`` is false, each line is treated as a record.
    """
    lines = _read_lines(spark, paths)
    with ScratchTables(spark) as scratch:
        fragments = stored(
            _pieces(lines, scratch) if multi_line else _lines_as_records(lines)
        )
    # Only the first and last fragments of a split can be partial records.
    reassembled = (
        fragments.filter("not (begins and ends)")
        .withColumn(
            "record_no",
            count_if("begins").over(Window.partitionBy("file").orderBy("place")),
        )
        .groupBy("file", "record_no")
        .agg(F.min("place").alias("place"), _concat_lines_in_order("place"))
    )
    records = (
        fragments.filter("begins and ends")
        .drop("begins", "ends")
        .unionByName(reassembled.drop("record_no"))
    )
    stripped_text = expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return records.withColumn("text", stripped_text).filter("text != ''")
