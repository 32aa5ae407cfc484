"""Test loading CSV files with multiline quoted fields. All edge-case and malformed inputs are synthetic."""

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tabwright.plans.ingestion import csv_multiline_ingest
from tabwright.sources.csv_records import UnclosedQuoteError, read_records
from tabwright.sources.tables import (
    MissingColumnsError,
    MissingInputError,
    Table,
    read_table,
)
from tests.helpers import assert_same_rows

NOTES = Table("notes", {"id": "bigint", "text": "string"})
TEXTS = [
    "plain",
    "two\nlines",
    "carriage\rreturn, both\r\nand last\r",
    "\n\nid,text\n7,looks like a record\n\n",
    '"',
    '""\n","\n',
    'back\\slash\\" and \\',
    "  padded\t ",
    "\u00e9 e\u0301 \u2028 \x85 \x00 \ufeff",
    'a "long" one,\n' * 300,
    "x" * 3000,
]


def quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text


def test_values_round_trip_across_line_endings_column_orders_and_splits(
    spark, tmp_path, tiny_splits
):
    id_first_lines = [
        "id,text",
        *(f"{i},{quote_csv_field(text)}" for i, text in enumerate(TEXTS)),
        '90,""',
        '91,"NA"',
        "92,",
        "93",
    ]
    id_last_lines = [
        "",
        "text,extra,id",
        *(f"{quote_csv_field(text)},,{i}" for i, text in enumerate(TEXTS)),
        "",
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(id_first_lines).encode("utf-8-sig"))
    (tmp_path / "b.csv").write_bytes("\r\n\r\n".join(id_last_lines).encode())
    (tmp_path / "only_header.csv").write_text("id,text\n")
    (tmp_path / "empty.csv").write_text("")
    loaded_df = csv_multiline_ingest(spark, tmp_path, tmp_path / "out", NOTES)
    assert_same_rows(
        loaded_df.collect(),
        [*enumerate(TEXTS), *enumerate(TEXTS), *((i, None) for i in range(90, 94))],
    )
    assert (
        read_records(spark, str(tmp_path / "a.csv"))
        .select("place.split_start")
        .distinct()
        .count()
        > 2
    )


def test_read_table_preserves_quoted_carriage_returns(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'id,text\r\n1,"a\r\nb\nc\r"\r\n')
    assert read_table(spark, tmp_path, NOTES).collect() == [(1, "a\r\nb\nc\r")]


def test_rerun_overwrites_partial_output(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,text\n1,"a\nb"\n')
    (tmp_path / "out" / "notes").mkdir(parents=True)
    (tmp_path / "out" / "notes" / "part-0.parquet").write_text("torn")
    csv_multiline_ingest(spark, tmp_path, tmp_path / "out", NOTES)
    assert pd.read_parquet(tmp_path / "out" / "notes").values.tolist() == [[1, "a\nb"]]


@pytest.mark.parametrize(
    "content, error, message",
    [
        (
            'id,text\n1,"open\n2,b\n',
            UnclosedQuoteError,
            "a.csv has a quote that is never closed",
        ),
        (
            'id,text\n1,"open\n2,"open too\n',
            SparkRuntimeException,
            "a.csv.*never closed",
        ),
        (
            'id,text\n1,"a\nb",c\n',
            SparkRuntimeException,
            "a.csv.*more fields than its header",
        ),
        ("id,Text\n1,a\n", MissingColumnsError, r"a.csv lacks the column\(s\) text"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, content, error, message
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(error, match=message):
        csv_multiline_ingest(spark, tmp_path, tmp_path / "out", NOTES)


def test_directory_without_csv_files_raises_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="any CSV file"):
        csv_multiline_ingest(spark, tmp_path)
