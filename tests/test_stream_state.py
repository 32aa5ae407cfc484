"""Check that streaming state is stored off-heap, even with Spark's default session configuration."""

import pytest

from tabwright import founders as fd
from tabwright.plans import evaluation_sql
from tabwright.session import STATE_STORE_CONFIG
from tabwright.sources.batch_tables import UpsertTable
from tabwright.streaming import monitoring
from tabwright.streaming.monitoring_sql import DAILY_PREDICTIONS
from tests.helpers import assert_matches_sql
from tests.test_incremental import write_parquet_batch, split_into_three_batches


@pytest.fixture
def default_settings(spark):
    for key in STATE_STORE_CONFIG:
        spark.conf.unset(key)
    yield
    for key, value in STATE_STORE_CONFIG.items():
        spark.conf.set(key, value)


def test_confusion_counts_handle_duplicates_and_snapshots_without_state_store(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        monitoring,
        "UpsertTable",
        lambda *args, snapshot_every=2: UpsertTable(*args, snapshot_every),
    )
    batches = split_into_three_batches(odd_tables, fd.SCORE_LOG)
    for batch_id, rows in enumerate([*batches, batches[0]]):
        write_parquet_batch(tmp_path, fd.SCORE_LOG, batch_id, rows)
    counts_df = monitoring.stream_confusion_matrix(
        spark, [tmp_path, odd_tables], tmp_path / "out", max_files_per_batch=1
    )
    assert_matches_sql(counts_df, evaluation_sql.CONFUSION_COUNTS, odd_tables)
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, odd_tables, tmp_path, default_settings
):
    assert_matches_sql(
        monitoring.stream_daily_predictions(spark, odd_tables, tmp_path),
        DAILY_PREDICTIONS,
        odd_tables,
    )
    suffixes = {path.suffix for path in (tmp_path / "checkpoint" / "state").rglob("*")}
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONFIG] == [None] * len(
        STATE_STORE_CONFIG
    )
