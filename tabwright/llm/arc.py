"""Read versions 1 and 2 of ARC, the web archive format that preceded WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.archive_files import (
    ArchiveError,
    read_nonblank_line,
    read_block,
    read_records,
    split_http_response,
)

# Record header patterns by version. Old crawlers left spaces in URLs and content types, so anchor on the date.
_LEADING_FIELDS = r"(?P<url>.*) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.*)"
HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + r" (?P<length>\d+)", re.ASCII),
    2: re.compile(
        _LEADING_FIELDS
        + r" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d+)",
        re.ASCII,
    ),
}
HEADER_FIELDS = ("url", "ip", "date", "content_type", "status", "checksum", "location")
SCHEMA = f"version int, {', '.join(f'{name} string' for name in HEADER_FIELDS)}, http_headers binary, payload binary"


def _parse_record_length(line: str) -> int:
    length = line.rpartition(" ")[2]
    if not (length.isascii() and length.isdigit()):
        raise ArchiveError(f"Expected a header line, but found {line[:80]!r}.")
    return int(length)


def _parse_version(block: bytes) -> int:
    for version in HEADER_PATTERNS:
        if block.startswith(b"%d " % version):
            return version
    raise ArchiveError(
        f"The version block starts with {block[:20]!r}, which names no known version."
    )


def parse_arc(stream: BinaryIO) -> Iterator[tuple]:
    """Yield records as tuples matching ``SCHEMA``. Each version block sets the format of subsequent headers."""
    version = None
    while line := read_nonblank_line(stream).decode(errors="replace"):
        block = read_block(stream, _parse_record_length(line))
        if line.startswith("filedesc://"):
            version = _parse_version(block)
        elif version is None:
            raise ArchiveError("The file does not start with a version block.")
        elif stream.readline().strip():
            raise ArchiveError(f"The record {line[:80]!r} is longer than it declares.")
        if not (header := HEADER_PATTERNS[version].fullmatch(line)):
            raise ArchiveError(f"{line[:80]!r} is no header line of version {version}.")
        fields = map(header.groupdict().get, HEADER_FIELDS)
        yield version, *(
            None if field == "-" else field for field in fields
        ), *split_http_response(block)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.arc`` and ``.arc.gz`` files at ``path`` into one row per record, including version blocks.

    Fields that are ``-`` or not defined in that version are null. ``http_headers`` and ``payload`` together hold the
    record's bytes. Empty files and directories produce no rows; a corrupt file fails the job with an error naming it.
    """
    return read_records(spark, path, "*.{arc,arc.gz}", parse_arc, SCHEMA)
