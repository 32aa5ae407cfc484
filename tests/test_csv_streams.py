"""Test that streaming and batch CSV ingestion produce the same rows and errors. The malformed files are synthetic."""

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tabwright import founders as fd
from tabwright.plans import submissions_sql
from tabwright.plans.ingestion import csv_multiline_ingest
from tabwright.sources.csv_records import UnclosedQuoteError
from tabwright.sources.tables import MissingColumnsError, read_csv
from tabwright.streaming.ingestion import stream_csv_multiline_ingest
from tabwright.streaming.monitoring import stream_daily_predictions
from tabwright.streaming.monitoring_sql import DAILY_PREDICTIONS
from tabwright.streaming.predictions import stream_founder_scoring, stream_hard_vote
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.test_csv_records import NOTES, TEXTS, quote_csv_field
from tests.test_incremental import fail_after_writes, split_into_three_batches


def stream_notes(spark, input_dir, max_files_per_batch=None):
    return stream_csv_multiline_ingest(
        spark, input_dir, input_dir / "streamed", max_files_per_batch, NOTES
    )


def write_csv_batch(base_dir, table, batch_id, rows):
    """Write one batch as a CSV file, reversing the column order for odd batch IDs."""
    (base_dir / f"{table.name}.csv").mkdir(exist_ok=True)
    rows = pd.DataFrame(
        rows, columns=list(table.columns)[:: (-1) ** batch_id], dtype=object
    )
    rows.to_csv(base_dir / f"{table.name}.csv" / f"{batch_id}.csv", index=False)


def test_stream_preserves_line_endings_across_splits_and_restart(
    spark, tmp_path, monkeypatch, tiny_splits
):
    records = [f"{i},{quote_csv_field(text)}" for i, text in enumerate(TEXTS)]
    (tmp_path / "first.csv").write_bytes("\r\n".join(["id,text", *records]).encode())
    assert_same_rows(stream_notes(spark, tmp_path).collect(), enumerate(TEXTS))

    (tmp_path / "odd name [1]{2}%20+*.csv").write_text("text,id\nplain,20\n")
    (tmp_path / "third.csv").write_bytes(b'id,text\n21,"a\r\nb"\n')
    (tmp_path / "empty.csv").write_text("")
    fail_after_writes(monkeypatch, 2)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        stream_notes(spark, tmp_path, 1)
    streamed_rows = stream_notes(spark, tmp_path, 1).collect()
    assert_same_rows(streamed_rows, [*enumerate(TEXTS), (20, "plain"), (21, "a\r\nb")])
    assert_same_rows(
        streamed_rows, csv_multiline_ingest(spark, tmp_path, table=NOTES).collect()
    )


@pytest.mark.parametrize(
    "content, error",
    [
        ('id,text\n1,a\n2,"open\n3,c\n4,d\n', UnclosedQuoteError),
        ("id,text\n1,a,b\n", SparkRuntimeException),
        ("id,text\n1.5,a\n", SparkRuntimeException),
        ("id,note\n1,a\n", MissingColumnsError),
    ],
)
def test_malformed_file_raises_same_error_in_stream_and_batch_until_fixed(
    spark, tmp_path, content, error
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(error) as batch_exc:
        csv_multiline_ingest(spark, tmp_path, table=NOTES)
    with pytest.raises(error) as stream_exc:
        stream_notes(spark, tmp_path)
    assert str(stream_exc.value).splitlines()[0] == str(batch_exc.value).splitlines()[0]
    (tmp_path / "a.csv").write_text("id,text\n1,mended\n")
    assert stream_notes(spark, tmp_path).collect() == [(1, "mended")]


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_mixed_column_orders_load_with_or_without_multiline_values(
    spark, tmp_path, text
):
    (tmp_path / "a.csv").write_text(f"id,text\n1,{quote_csv_field(text)}\n")
    (tmp_path / "b.csv").write_text("text,id\nb,2\n")
    assert sorted(read_csv(spark, str(tmp_path), NOTES.columns).collect()) == [
        (1, text),
        (2, "b"),
    ]


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (stream_daily_predictions, fd.SCORE_LOG, DAILY_PREDICTIONS),
        (stream_hard_vote, fd.SUBMISSION_ROWS, submissions_sql.HARD_VOTE),
    ],
    ids=["daily", "votes"],
)
def test_stateful_jobs_ingest_csv_across_multiple_runs(
    spark, odd_tables, tmp_path, job, table, sql
):
    first_batch, *later_batches = split_into_three_batches(odd_tables, table)
    write_csv_batch(tmp_path, table, 0, first_batch)
    assert job(spark, tmp_path, tmp_path / "out").count() > 0
    for batch_id, rows in enumerate(later_batches, 1):
        write_csv_batch(tmp_path, table, batch_id, rows)
    assert_matches_sql(
        job(spark, tmp_path, tmp_path / "out", max_files_per_batch=1), sql, odd_tables
    )


def test_scoring_stream_raises_on_unclosed_quote(spark, odd_tables, tmp_path):
    (tmp_path / "test.csv").write_text(",".join(fd.TEST.columns) + '\n1\n2,"\n3\n4\n')
    with pytest.raises(UnclosedQuoteError, match="test.csv"):
        stream_founder_scoring(spark, [tmp_path, odd_tables], tmp_path / "out")
