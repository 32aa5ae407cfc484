"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import uuid
import zlib

import pytest
from pyspark.sql.functions import col

from tabwright.llm.arc import parse_arc, read_arc
from tabwright.llm.archive_files import ArchiveError
from tabwright.llm.warc import (
    as_warc_records,
    convert_arc,
    parse_warc,
    read_warc,
    resolve_captures,
    with_revisits,
    write_warc,
)
from tabwright.runtime import create_local_df
from tests.helpers import assert_same_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE_BODY = (
    b"\nhttp://not.a/record 1.1.1.1 19990101000000 text/html 3\n\r\n\r\n"
    + bytes(range(256)) * 5
)
OVERSIZED_BODY = b"0123456789abcdef" * (1 << 20) + b"!"


def record(header, block):
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address Archive-date\n",
    ),
    record(
        "http://a.test/late 10.0.0.1 19981104142103 text/html", HTTP_HEADER + PAGE_BODY
    ),
    record(
        "http://a.test/with blank 10.0.0.1 199611041421 text/html; charset=x",
        b"HTTP/1.0 204 Empty\n\n",
    ),
    record("dns:a.test 10.0.0.9 19961104142105 text/dns", b"a.test. IN A 10.0.0.1"),
    record("ftp://a.test/huge 10.0.0.1 19961104142106 no-type", OVERSIZED_BODY),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL IP-address\n\n",
    ),
    record(
        "http://b.test/early 10.0.0.2 19971104142103 text/html 200 abc http://c.test/ 99 two.arc",
        HTTP_HEADER + PAGE_BODY,
    ),
    *[
        record(
            "- 0.0.0.0 19991104142103 text/html 200 - - 123456789012 two.arc",
            HTTP_HEADER + b"small",
        )
    ]
    * 2,
]


@pytest.fixture(scope="module")
def arc_folder(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    (arc_dir / "one.arc.gz").write_bytes(
        b"".join(gzip.compress(member, 1) for member in ARC_V1_RECORDS)
    )
    (arc_dir / "two.arc").write_bytes(b"".join(ARC_V2_RECORDS))
    (arc_dir / "empty.arc").touch()
    return str(arc_dir)


def test_version_block_determines_header_format():
    records = list(parse_arc(io.BytesIO(b"".join(ARC_V1_RECORDS[:3] + ARC_V2_RECORDS))))
    assert [row[0] for row in records] == [1, 1, 1, 2, 2, 2, 2]
    assert records[2][1:5] == (
        "http://a.test/with blank",
        "10.0.0.1",
        "199611041421",
        "text/html; charset=x",
    )
    assert records[4][5:] == ("200", "abc", "http://c.test/", HTTP_HEADER, PAGE_BODY)
    assert records[5][1:4] == (None, "0.0.0.0", "19991104142103")


@pytest.mark.parametrize(
    "content, complaint",
    [
        (ARC_V1_RECORDS[1], "does not start with a version block"),
        (ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1][:-9], "only"),
        (
            ARC_V1_RECORDS[0] + ARC_V1_RECORDS[3][:-1] + b"more\n",
            "longer than it declares",
        ),
        (ARC_V2_RECORDS[0] + ARC_V1_RECORDS[3], "no header line of version 2"),
        (ARC_V1_RECORDS[0].replace(b"\n1 0", b"\n3 0"), "no known version"),
    ],
    ids=["headless", "cut", "overlong", "mixed", "unknown"],
)
def test_corrupt_archive_raises_error(content, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        list(parse_arc(io.BytesIO(content)))


def test_conversion_preserves_records_and_deduplicates_payloads(
    spark, arc_folder, tmp_path
):
    convert_arc(spark, arc_folder, str(tmp_path / "warc"), min_revisit_bytes=1000)
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    assert (
        len({uuid.UUID(row.record_id.strip("<>")) for row in records})
        == len(records)
        == 9
    )
    captures = sorted(
        (row for row in records if row.record_type != "warcinfo"),
        key=lambda row: row.date,
    )
    assert [(row.date, row.record_type, row.url) for row in captures] == [
        ("1996-11-04T14:21:00Z", "response", "http://a.test/with%20blank"),
        ("1996-11-04T14:21:05Z", "response", "dns:a.test"),
        ("1996-11-04T14:21:06Z", "resource", "ftp://a.test/huge"),
        ("1997-11-04T14:21:03Z", "response", "http://b.test/early"),
        ("1998-11-04T14:21:03Z", "revisit", "http://a.test/late"),
        *[("1999-11-04T14:21:03Z", "response", "about:blank")] * 2,
    ]
    empty, _, huge, original, revisit, *_ = captures
    assert [empty.payload, original.payload, revisit.payload, revisit.http_headers] == [
        b"",
        PAGE_BODY,
        b"",
        HTTP_HEADER,
    ]
    assert (
        huge.payload_digest
        == hashlib.sha1(huge.payload).hexdigest()
        == hashlib.sha1(OVERSIZED_BODY).hexdigest()
    )
    assert revisit.payload_digest == hashlib.sha1(PAGE_BODY).hexdigest()
    assert (revisit.refers_to, revisit.refers_to_date) == (
        original.record_id,
        original.date,
    )

    members = []
    for path in (tmp_path / "warc").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert (
        sum(
            member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
            for member in members
        )
        == 9
    )
    page_record = next(member for member in members if PAGE_BODY in member)
    assert (
        b"WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(PAGE_BODY).digest())
        in page_record
    )
    with pytest.raises(ArchiveError, match="digest"):
        list(parse_warc(io.BytesIO(page_record.replace(b"Server", b"server"))))


def test_record_ids_are_deterministic_and_extra_columns_do_not_collide(
    spark, arc_folder
):
    records = as_warc_records(read_arc(spark, f"{arc_folder}/two.arc"))
    deduplicated = with_revisits(
        records.selectExpr("*", "1 as original", "2 as capture"), 1
    ).collect()
    assert {row.record_id for row in deduplicated} == {
        row.record_id for row in records.collect()
    }
    (revisit,) = [row for row in deduplicated if row.record_type == "revisit"]
    assert revisit.refers_to < revisit.record_id


def test_converting_empty_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    convert_arc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc"), min_revisit_bytes=1
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_resolves_duplicate_and_orphaned_revisits(spark):
    digest = hashlib.sha1(b"page").hexdigest()
    records = [
        ("warcinfo", None, "0", None, None, b"about"),
        ("response", "a", "1", None, digest, b"page"),
    ]
    records += [("revisit", "b", "2", "1", digest, b"")] * 3 + [
        ("revisit", None, "3", "lost", digest, b"")
    ]
    schema = "record_type string, url string, record_id string, refers_to string, payload_digest string, payload binary"
    expected = [
        ("a", 4, digest, "response", None),
        (None, None, digest, "revisit", None),
    ]
    captures = resolve_captures(create_local_df(spark, records, schema), col("url"))
    assert_same_rows(
        captures.collect(), expected + [("b", 4, digest, "revisit", "a")] * 3
    )


@pytest.mark.parametrize(
    "file_bytes, sizes",
    [(20_000, [3000] * 40 + [70_000, 0, 5]), (8 << 20, [1 << 20] * 20)],
)
def test_single_task_rolls_over_files_by_size(spark, tmp_path, file_bytes, sizes):
    payloads = [random.Random(seed).randbytes(size) for seed, size in enumerate(sizes)]
    captures = [
        record("ftp://a.test/ 10.0.0.1 19961104142106 no-type", payload)
        for payload in payloads
    ]
    (tmp_path / "one.arc").write_bytes(b"".join([ARC_V1_RECORDS[0], *captures]))
    records = as_warc_records(read_arc(spark, str(tmp_path)))
    warc_dir = tmp_path / "warc"
    write_warc(
        records.filter("record_type != 'warcinfo'"),
        str(warc_dir),
        file_bytes=file_bytes,
    )

    file_sizes = [path.stat().st_size for path in warc_dir.glob("part-*.warc.gz")]
    assert len(file_sizes) > 2 and max(file_sizes) < file_bytes + max(sizes) + 1000
    assert [
        row.payload
        for row in read_warc(spark, str(warc_dir))
        .orderBy("file", "record_no")
        .collect()
    ] == payloads
