"""Locate input tables and read them with a declared schema, from Parquet or CSV with a header."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tabwright.functions.csv_text import null_if_missing, split_fields
from tabwright.functions.values import column, quoted
from tabwright.runtime import materialize_lookup_table
from tabwright.sources import files
from tabwright.sources.csv_records import read_records

Paths = str | os.PathLike | Sequence[str | os.PathLike]
Source = Paths | Mapping[str, Paths]
"""Input location: a directory or file, a sequence of them to search in order, or either of these per table name."""

FORMATS = (".parquet", ".csv")
CSV_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}


class MissingInputError(FileNotFoundError):
    """Raised when a required input is not found in any search path."""


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class Table:
    """A named input table and its SQL column types. ``short_name`` is an alternative name for its file."""

    name: str
    columns: Mapping[str, str] | None = None
    short_name: str | None = None

    @property
    def ddl(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the column(s) {', '.join(missing)}."
        )


def get_search_paths(source: Source, table: Table) -> list[str]:
    """Return the paths in ``source`` to search for a table, in order."""
    paths = source.get(table.name, ()) if isinstance(source, Mapping) else source
    if isinstance(paths, (str, os.PathLike)):
        paths = [paths]
    return [str(path).rstrip("/") for path in paths]


def find_table_path(spark: SparkSession, path: str, table: Table) -> str | None:
    """Find the table under ``path``, or at ``path`` itself if it is named like a table. Return None if not found."""
    if path.endswith((*FORMATS, f"/{table.name}")):
        candidates = [path]
    else:
        names = [
            name + suffix
            for name in (table.name, table.short_name)
            if name
            for suffix in FORMATS
        ]
        candidates = [files.join(path, name) for name in (*names, table.name)]
    return next(
        (candidate for candidate in candidates if files.exists(spark, candidate)), None
    )


def locate(spark: SparkSession, source: Source, table: Table) -> str:
    """Return the first existing location of a table."""
    paths = get_search_paths(source, table)
    for path in paths:
        if table_path := find_table_path(spark, path, table):
            return table_path
    raise MissingInputError(f"Cannot find the table {table.name}; looked in {paths}.")


def find_csv_files(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a CSV file, otherwise a glob for the CSV files in it, or None if there are none."""
    if path.endswith(".csv") and files.is_file(spark, path):
        return path
    pattern = files.join(path, "*.csv")
    return pattern if files.has_glob_match(spark, pattern) else None


def locate_csv_files(spark: SparkSession, source: Source, table: Table) -> str:
    """Return the ``find_csv_files`` result for the first search path that has CSV files."""
    paths = get_search_paths(source, table)
    for path in paths:
        if csv_path := find_csv_files(spark, path):
            return csv_path
    raise MissingInputError(
        f"Cannot find any CSV file of {table.name}; looked in {paths}."
    )


def _cast_field(name: str, data_type: str) -> Column:
    text = null_if_missing(column(name))
    if data_type == "string":
        return text.alias(name)
    if data_type in ("int", "bigint"):
        # Many tools write integer columns that contain nulls as floats, e.g. 41.0.
        text = regexp_replace(text, r"\.0*$", "")
    error_message = format_string(
        "Column %s holds '%s', which is no %s.", lit(name), text, lit(data_type)
    )
    value = coalesce(text.try_cast(data_type), raise_error(error_message))
    return when(text.isNotNull(), value).alias(name)


def _validate_or_raise(is_valid: Column, file_path: Column, record: Column) -> Column:
    template = "A CSV record (%s) has more fields than its header, or broken quotes (stray or never closed): %.200s"
    return when(is_valid, True).otherwise(
        raise_error(format_string(template, file_path, record))
    )


def _parse_csv_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """Parse the named fields as strings using each file's own header. ``names`` falls back to the first file's header.

    Short records are padded with nulls, but a record that would misalign the columns fails the job.
    """
    first_records = records.groupBy("file").agg(
        F.min(struct("place", "text")).alias("head")
    )
    header = split_fields(col("head.text")).alias("header")
    headers = materialize_lookup_table(
        first_records.select("file", col("head.place").alias("header_place"), header)
    )
    headers = headers.filter(
        _validate_or_raise(
            col("header").isNotNull(), col("file"), lit("the header itself")
        )
    )
    names = names or [
        name
        for first_row in headers.orderBy("file").take(1)
        for name in first_row.header
    ]
    missing = array_except(lit(names), "header")
    if (
        invalid_header := headers.select("file", missing.alias("names"))
        .filter("size(names) > 0")
        .first()
    ):
        raise MissingColumnsError(
            f"{invalid_header.file} lacks the column(s) {', '.join(invalid_header.names)}."
        )

    # Wrapping the split in a generator (explode) evaluates it once, rather than once per filter and column.
    rows = (
        records.join(headers, "file")
        .filter("place > header_place")
        .withColumn("fields", explode(array(split_fields(col("text")))))
        .filter(
            _validate_or_raise(
                array_size("fields") <= array_size("header"), col("file"), col("text")
            )
        )
    )
    positions = {name: array_position("header", name).cast("int") - 1 for name in names}
    return rows.select(
        [get("fields", position).alias(name) for name, position in positions.items()]
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Mapping[str, str] | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with headers, matching each file's columns by name and converting missing-value tokens to null.

    Without ``columns``, the schema is inferred from all values, at the cost of an extra scan. A record with too many
    fields or malformed quotes, or a value that cannot be cast to its type, fails the job; ``operators.ingest``
    quarantines such lines instead.

    An initial scan detects line breaks inside quotes. ``multi_line=False`` skips that scan and treats them as errors.
    """
    raw_df = _parse_csv_fields(
        read_records(spark, path, multi_line is not False), list(columns or ())
    )
    columns = columns or _infer_types(raw_df)
    return raw_df.select(
        [_cast_field(name, data_type) for name, data_type in columns.items()]
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    types = ("bigint", "double", "string")

    def infer_type_index(value: Column) -> Column:
        bigint_case = when(value.isNull() | value.try_cast("bigint").isNotNull(), 0)
        return bigint_case.when(value.try_cast("double").isNotNull(), 1).otherwise(2)

    type_indices = df.agg(
        *[F.max(infer_type_index(null_if_missing(column(name)))) for name in df.columns]
    ).first()
    return {name: types[index or 0] for name, index in zip(df.columns, type_indices)}


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared columns, in their declared order and types."""
    path = locate(spark, source, table)
    if path.endswith(".csv"):
        return read_csv(spark, path, table.columns)
    df = spark.read.parquet(path)
    if table.columns is None:
        return df
    require_columns(df, table.columns, path)
    return df.selectExpr(
        *[
            f"cast({quoted(name)} as {data_type}) as {quoted(name)}"
            for name, data_type in table.columns.items()
        ]
    )


def create_stream_reader(
    spark: SparkSession, path: str, max_files_per_batch: int | None
) -> tuple[DataStreamReader, str]:
    """Return a file stream reader and the path or glob it should use to load ``path``."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    parent_dir, separator, name = path.rpartition("/")
    return reader, (
        f"{parent_dir}{separator}{{{name}}}" if files.is_file(spark, path) else path
    )


def stream_parquet(
    spark: SparkSession, path: str, table: Table, max_files_per_batch: int | None
) -> DataFrame:
    """Read Parquet files as a stream with the table's declared columns. Files added later are picked up too."""
    reader, pattern = create_stream_reader(spark, path, max_files_per_batch)
    return reader.schema(table.ddl).parquet(pattern).select(*map(column, table.columns))
