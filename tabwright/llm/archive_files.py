"""Read and write archive record files through Spark, so any Spark-supported storage backend works."""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.llm.batches import SLICE_BYTES, Columns, map_batches
from tabwright.sources import files

GZIP_MAGIC = b"\x1f\x8b"
MAX_BATCH_ROWS = 256


class ArchiveError(ValueError):
    """Raised when an archive is corrupt. The read fails rather than silently dropping records."""


def read_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line without its line ending, or empty bytes at EOF."""
    while (line := stream.readline()) and not line.strip():
        pass
    return line.rstrip(b"\r\n")


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` raw bytes, raising ``ArchiveError`` if the record is truncated."""
    block = stream.read(length)
    if len(block) != length:
        raise ArchiveError(
            f"A record declares {length} bytes, but only {len(block)} are left."
        )
    return block


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_ends = [
        block.find(delimiter) + len(delimiter)
        for delimiter in (b"\n\r\n", b"\n\n")
        if delimiter in block
    ]
    payload_start = min(header_ends, default=len(block))
    return block[:payload_start], block[payload_start:]


def _to_column_batches(records: Iterable[tuple]) -> Iterator[Columns]:
    """Group records into size-bounded columnar batches, assuming the last field dominates each record's size."""
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += 1024 + len(record[-1])
        if n_bytes >= SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def read_records(
    spark: SparkSession,
    path: str,
    pattern: str,
    parse: Callable[[BinaryIO], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Parse plain or gzipped files at ``path`` that match ``pattern``, adding ``file`` and ``record_no`` columns.

    Each file is processed by a single task and decompressed as a stream. Spark limits files to 2 GB.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(GZIP_MAGIC):
                    stream = gzip.GzipFile(fileobj=stream)
                try:
                    yield from (
                        (file_path, record_no, *record)
                        for record_no, record in enumerate(parse(stream))
                    )
                except (ArchiveError, EOFError, gzip.BadGzipFile) as error:
                    raise ArchiveError(f"{file_path} is damaged. {error}") from error

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(path)
        .select("path", "content")
    )
    schema = f"file string, record_no bigint, {schema}"
    return map_batches(
        files_df, lambda batches: _to_column_batches(iter_records(batches)), schema
    )


def _compress_unterminated_member(record: bytes, compression_level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, first appending an empty member if the last byte is nonzero."""
    member = gzip.compress(record, compression_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _chunk_members(members: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Concatenate unterminated gzip members into one row per ``chunk_bytes``.

    A row that spans several chunks is followed by empty members to keep the row count proportional to the size.
    """
    buffer, n_bytes = [], 0
    for member in members:
        buffer.append(member)
        n_chunks, n_bytes = divmod(n_bytes + len(member) + 1, chunk_bytes)
        if n_chunks:
            yield b"\0".join(buffer)
            yield from [_compress_unterminated_member(b"", 1)] * (n_chunks - 1)
            buffer = []
    if buffer:
        yield b"\0".join(buffer)


def write_records(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    serialize: Callable[[Iterator[dict]], Iterator[bytes]],
    compression_level: int,
    target_file_bytes: int | None = None,
) -> None:
    """Write archive files to a new directory, with one gzip member per record as replay tools expect.

    Each task rolls over to a new file after the record that reaches ``target_file_bytes``, or writes a single file
    if no target is set.

    Spark has no raw binary writer, but its text writer passes bytes through unchanged and commits files safely. It
    appends a line separator to each row, so the gzip member's trailing zero byte doubles as that separator. It can
    only limit files by row count, so each row represents a fixed number of bytes.
    """
    chunk_bytes = min(SLICE_BYTES, target_file_bytes or SLICE_BYTES)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            batch[i : i + MAX_BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), MAX_BATCH_ROWS)
        )
        records = serialize(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        )
        return _to_column_batches(
            (row,)
            for row in _chunk_members(
                (
                    _compress_unterminated_member(record, compression_level)
                    for record in records
                ),
                chunk_bytes,
            )
        )

    lines_df = map_batches(df, compress_batches, "member binary").select(
        col("member").cast("string")
    )
    lines_df.write.option(
        "maxRecordsPerFile", (target_file_bytes or 0) // chunk_bytes
    ).text(output_dir, compression="none", lineSep="\0")
    for name in files.list_names(df.sparkSession, output_dir):
        if name.endswith(".txt"):
            path = files.join(output_dir, name)
            files.rename(df.sparkSession, path, path.removesuffix(".txt") + suffix)
