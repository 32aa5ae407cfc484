"""Incremental jobs match the batch SQL results across restarts and replayed batches."""

import random

import pytest

from tabwright import founders as fd
from tabwright.plans import (
    evaluation_sql,
    ingestion_sql,
    score_store_sql,
    submissions_sql,
)
from tabwright.plans.ingestion import csv_ingest
from tabwright.plans.inputs import read_test
from tabwright.plans.score_store import ScoreStore, current_scores_upsert
from tabwright.sources.batch_tables import AppendTable
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import read_table
from tabwright.streaming.ingestion import stream_csv_ingest
from tabwright.streaming.ingestion_sql import INGESTION_LEDGER
from tabwright.streaming.monitoring import (
    stream_confusion_matrix,
    stream_daily_predictions,
)
from tabwright.streaming.monitoring_sql import DAILY_PREDICTIONS
from tabwright.streaming.predictions import (
    score_with_stored_model,
    stream_founder_scoring,
    stream_hard_vote,
)
from tests.helpers import assert_matches_sql, assert_same_rows, read_rows, write_rows
from tests.odd_tables import CSV_FILES


def split_into_three_batches(data_dir, table):
    rows = read_rows(data_dir, table)
    random.Random(3).shuffle(rows)
    if table is fd.CSV_LINES:
        return [[row for row in rows if row["file_name"] == name] for name in CSV_FILES]
    return [rows[start::3] for start in range(3)]


def write_parquet_batch(data_dir, table, batch_no, rows):
    write_rows(data_dir / f"{table.name}.parquet" / f"{batch_no}.parquet", table, rows)


def fail_after_writes(monkeypatch, n_writes):
    """Make a job fail after ``n_writes`` batch writes, before Spark can commit the last batch."""
    original_write = AppendTable.write
    written_batches = []

    def write_then_fail(table, batch_no, df):
        original_write(table, batch_no, df)
        written_batches.append(batch_no)
        if len(written_batches) == n_writes:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(AppendTable, "write", write_then_fail)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (stream_csv_ingest, fd.CSV_LINES, INGESTION_LEDGER),
        (stream_confusion_matrix, fd.SCORE_LOG, evaluation_sql.CONFUSION_COUNTS),
        (stream_daily_predictions, fd.SCORE_LOG, DAILY_PREDICTIONS),
        (stream_hard_vote, fd.SUBMISSION_ROWS, submissions_sql.HARD_VOTE),
    ],
    ids=["exports", "confusion", "daily", "votes"],
)
def test_restarted_stream_does_not_lose_or_duplicate_input(
    spark, odd_tables, tmp_path, monkeypatch, job, table, sql
):
    source = [tmp_path, odd_tables]
    output_dir = tmp_path / "out"
    first_batch, *later_batches = split_into_three_batches(odd_tables, table)
    write_parquet_batch(tmp_path, table, 0, first_batch)
    assert job(spark, source, output_dir).count() > 0

    for batch_no, rows in enumerate(later_batches, 1):
        write_parquet_batch(tmp_path, table, batch_no, rows)
    fail_after_writes(monkeypatch, 1)
    with pytest.raises(Exception, match="stopped by the test"):
        job(spark, source, output_dir, max_files_per_batch=1)
    assert_matches_sql(
        job(spark, source, output_dir, max_files_per_batch=1), sql, odd_tables
    )
    if job is stream_csv_ingest:
        sql_by_table = {
            "founders": ingestion_sql.ACCEPTED_ROWS,
            "quarantine": ingestion_sql.REJECTED_LINES,
        }
        for name, query in sql_by_table.items():
            assert_matches_sql(
                spark.read.parquet(str(output_dir / name)).drop("batch_no"),
                query,
                odd_tables,
            )


def test_streaming_csv_ingest_matches_batch_ingest(spark, odd_tables, tmp_path):
    for name, lines in CSV_FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    assert_matches_sql(
        stream_csv_ingest(spark, tmp_path, tmp_path / "out", max_files_per_batch=2),
        INGESTION_LEDGER,
        odd_tables,
    )
    streamed_df = spark.read.parquet(str(tmp_path / "out" / "founders")).drop(
        "batch_no"
    )
    assert_same_rows(streamed_df.collect(), csv_ingest(spark, tmp_path).collect())


def test_heavily_duplicated_event_is_counted_once_across_batches(
    spark, odd_tables, tmp_path
):
    batches = split_into_three_batches(odd_tables, fd.SCORE_LOG)
    for batch_no, rows in enumerate(batches):
        write_parquet_batch(
            tmp_path, fd.SCORE_LOG, batch_no, rows + batches[0][:1] * (len(rows) // 2)
        )
    daily_df = stream_daily_predictions(
        spark, tmp_path, tmp_path / "out", max_files_per_batch=2
    )
    assert_matches_sql(daily_df, DAILY_PREDICTIONS, odd_tables)


def test_stream_scores_each_founder_once_with_model_from_first_run(
    spark, odd_tables, tmp_path
):
    first_batch, *later_batches = split_into_three_batches(odd_tables, fd.TEST)
    write_parquet_batch(tmp_path, fd.TEST, 0, first_batch)
    assert stream_founder_scoring(
        spark, [tmp_path, odd_tables], tmp_path / "out"
    ).count() == len(first_batch)
    for batch_no, rows in enumerate(later_batches, 1):
        write_parquet_batch(tmp_path, fd.TEST, batch_no, rows)

    streamed_rows = stream_founder_scoring(
        spark, tmp_path, tmp_path / "out", max_files_per_batch=1
    ).collect()
    assert all(0 <= row.score <= 1 for row in streamed_rows)
    batch_scored_df = score_with_stored_model(
        read_test(spark, odd_tables), str(tmp_path / "out" / "scorer")
    )
    assert_same_rows(streamed_rows, batch_scored_df.collect())


def test_interrupted_upsert_leaves_store_readable_and_resumes(
    spark, odd_tables, tmp_path, monkeypatch
):
    store = ScoreStore(JobOutput(spark, tmp_path))
    log_df = read_table(spark, odd_tables, fd.SCORE_LOG)
    fail_after_writes(monkeypatch, 3)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        current_scores_upsert(spark, odd_tables, tmp_path)
    assert store.current.read().count() > 0
    assert_matches_sql(
        current_scores_upsert(spark, odd_tables, tmp_path),
        score_store_sql.STORED_SCORES,
        odd_tables,
    )

    batches_before = list(store.current.batches())
    rows_before = store.current.read().collect()
    current_scores_upsert(spark, odd_tables, tmp_path)
    assert list(store.current.batches()) == batches_before
    store.merge(log_df.filter("score_id % 2 = 0"))
    assert_same_rows(store.current.read().collect(), rows_before)
    invalid_df = log_df.filter("score is null or not score between 0 and 1").distinct()
    assert_same_rows(store.quarantine.read().collect(), invalid_df.collect())
