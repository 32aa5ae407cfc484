"""Read and write WARC (ISO 28500) files, and convert ARC archives to WARC."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    rpad,
    struct,
    substring_index,
    when,
)

from tabwright.llm.arc import read_arc
from tabwright.llm.archive_files import (
    ArchiveError,
    read_nonblank_line,
    read_block,
    read_records,
    split_http_response,
    write_records,
)
from tabwright.runtime import materialize_lookup_table, salted_join, stored

# Maps DataFrame column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
SCHEMA = f"{', '.join(f'{name} string' for name in FIELDS)}, http_headers binary, payload binary"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _digest_to_hex(digest: str | None) -> str | None:
    algorithm, _, value = (digest or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def _serialize(rows: Iterator[dict]) -> Iterator[bytes]:
    for row in rows:
        block = (row["http_headers"] or b"") + (row["payload"] or b"")
        row["payload_digest"] = row["payload_digest"] and _format_digest(
            bytes.fromhex(row["payload_digest"])
        )
        header = {field: row[name] for name, field in FIELDS.items() if row[name]}
        header |= {
            "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
            "Content-Length": len(block),
        }
        lines = [
            f"{field}: {value}".replace("\r", "%0D").replace("\n", "%0A")
            for field, value in header.items()
        ]
        yield "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _read_header(stream: BinaryIO) -> dict[str, str]:
    header, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            header[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            header[name := name.lower()] = value.strip()
    return header


def parse_warc(stream: BinaryIO) -> Iterator[tuple]:
    """Yield records as tuples matching ``SCHEMA``, validating each record's length and block digest."""
    while line := read_nonblank_line(stream):
        header = _read_header(stream)
        if (
            not line.startswith(b"WARC/")
            or not header.get("content-length", "").isdecimal()
        ):
            raise ArchiveError(
                f"Expected a WARC header with a length, but found {line[:80]!r}."
            )
        block = read_block(stream, int(header["content-length"]))
        if _digest_to_hex(header.get("warc-block-digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ArchiveError(
                f"The record {header.get('warc-record-id')} does not match its digest."
            )
        parts = (
            split_http_response(block)
            if header.get("content-type", "").startswith("application/http")
            else (b"", block)
        )
        row = {name: header.get(field.lower()) for name, field in FIELDS.items()}
        row["payload_digest"] = _digest_to_hex(row["payload_digest"])
        yield *row.values(), *parts


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, one row per record, with digests as hexadecimal SHA-1.

    Missing fields are null. Empty files and directories produce no rows; a corrupt file fails the job with an error
    naming the file.
    """
    return read_records(spark, path, "*.{warc,warc.gz}", parse_warc, SCHEMA)


def write_warc(
    records: DataFrame,
    output_dir: str,
    compression_level: int = 3,
    file_bytes: int = 10**9,
) -> None:
    """Write records as ``.warc.gz`` files to a new directory. Null fields are omitted; null payloads are written empty.

    Files roll over after the record that reaches ``file_bytes``, which defaults to the WARC standard's recommendation.
    """
    write_records(
        records.select(*FIELDS, "http_headers", "payload"),
        output_dir,
        ".warc.gz",
        _serialize,
        compression_level,
        file_bytes,
    )


def _deterministic_uuid(*parts: Column | str) -> Column:
    """Derive a UUID from the SHA-1 of ``parts``, so record IDs are stable across task retries."""
    digest = F.sha1(concat_ws("\n", *parts))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def as_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert ARC records to the WARC schema, adding a record ID, timestamp, record type and payload digest.

    Version blocks become ``warcinfo``, HTTP and DNS responses become ``response``, and all others ``resource``.
    """
    url = coalesce(col("url"), lit("about:blank"))
    is_version_block = url.startswith("filedesc://")
    is_http = length("http_headers") > 0
    record_type = when(is_version_block, "warcinfo").when(
        is_http | url.startswith("dns:"), "response"
    )
    timestamp = regexp_replace(
        rpad("date", 14, "0"), "(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    declared_type = coalesce(
        nullif("content_type", lit("no-type")), lit("application/octet-stream")
    )
    return arc_records.withColumn("digest", F.sha1("payload")).select(
        record_type.otherwise("resource").alias("record_type"),
        _deterministic_uuid(
            substring_index("file", "/", -1), "record_no", url, "date", "digest"
        ).alias("record_id"),
        timestamp.alias("date"),
        when(~is_version_block, replace(url, lit(" "), lit("%20"))).alias("url"),
        when(~is_version_block, nullif("ip", lit("0.0.0.0"))).alias("ip"),
        when(~is_version_block, col("digest")).alias("payload_digest"),
        *[
            lit(None).cast("string").alias(name)
            for name in FIELDS
            if name.startswith(("profile", "refers_to"))
        ],
        when(is_http, HTTP_RESPONSE).otherwise(declared_type).alias("content_type"),
        "http_headers",
        "payload",
    )


def with_revisits(
    records: DataFrame, min_bytes: int, precedence: Column | None = None
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes`` by converting duplicates to revisit records.

    The response with the lowest ``precedence`` (the date by default) is kept; ties go to the lowest record ID.
    Duplicates are detected by digest only and retain their HTTP headers. ``records`` is read twice.
    """
    precedence = col("date") if precedence is None else precedence
    capture = struct(
        precedence.isNull().alias("is_last"),
        precedence.alias("place"),
        "record_id",
        "url",
        "date",
    )
    is_large_response = (col("record_type") == "response") & (
        length("payload") >= min_bytes
    )
    captures = stored(
        records.filter(is_large_response).select(
            "payload_digest", capture.alias("capture")
        )
    )
    originals = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), count("*").alias("n")
    )
    revisits = (
        captures.join(
            materialize_lookup_table(originals.filter("n > 1")), "payload_digest"
        )
        .filter("capture.record_id != original.record_id")
        .select("capture.record_id", "original")
    )
    is_revisit = col("original").isNotNull()
    overrides = {
        "record_type": lit("revisit"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": col("original.record_id"),
        "refers_to_url": col("original.url"),
        "refers_to_date": col("original.date"),
        "payload": lit(b""),
    }
    return (
        records.select(*FIELDS, "http_headers", "payload")
        .join(materialize_lookup_table(revisits.distinct()), "record_id", "left")
        .withColumns(
            {
                name: when(is_revisit, value).otherwise(col(name))
                for name, value in overrides.items()
            }
        )
        .drop("original")
    )


def convert_arc(
    spark: SparkSession,
    path: str,
    output_dir: str,
    min_revisit_bytes: int | None = None,
    precedence: Column | None = None,
) -> None:
    """Convert the ARC files at ``path`` to WARC files in a new ``output_dir``, one WARC record per ARC record.

    If ``min_revisit_bytes`` is set, payloads of at least that size are deduplicated (see ``with_revisits``). Empty
    payloads, very large payloads and duplicate records are preserved. A missing URL becomes ``about:blank``, and
    empty input produces empty files.
    """
    records = as_warc_records(read_arc(spark, path))
    write_warc(
        (
            records
            if min_revisit_bytes is None
            else with_revisits(records, min_revisit_bytes, precedence)
        ),
        output_dir,
    )


def resolve_captures(records: DataFrame, name: Column) -> DataFrame:
    """Return ``name``, ``payload_bytes``, ``payload_digest`` and ``record_type`` per capture in ``read_warc`` output.

    A revisit takes its original record's size, and that record's name as ``refers_to``; both are null if the original
    is missing. To limit join skew, identical revisits are pre-aggregated and hot keys are salted.
    """
    is_revisit = col("record_type") == "revisit"
    digest = (
        when(is_revisit, col("payload_digest"))
        .otherwise(F.sha1("payload"))
        .alias("payload_digest")
    )
    original_id = (
        when(is_revisit, col("refers_to")).otherwise(col("record_id")).alias("original")
    )
    capture_cols = (
        name.alias("name"),
        length("payload").cast("bigint").alias("payload_bytes"),
        digest,
        "record_type",
    )
    captures = stored(
        records.filter("record_type != 'warcinfo'").select(*capture_cols, original_id)
    )

    full_captures = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit).drop("payload_bytes")
    originals = full_captures.groupBy("original").agg(
        F.max("name").alias("refers_to"), F.max("payload_bytes").alias("size")
    )
    resolved = salted_join(
        revisits.groupBy(revisits.columns).count(), originals, ["original"], "left"
    )
    resolved = resolved.selectExpr(
        "*", "size as payload_bytes", "explode(sequence(1, count))"
    )
    return full_captures.unionByName(resolved, allowMissingColumns=True).select(
        *captures.columns[:-1], "refers_to"
    )
