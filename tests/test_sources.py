from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from tabwright import runtime
from tabwright.operators.reshape import drop_columns, split_by_flag, tagged_union
from tabwright.plans import cleaning, ingestion, profiling, profiling_sql, submissions
from tabwright.plans.inputs import read_founders, read_train
from tabwright.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    get_shared_dir,
)
from tabwright.sources.batch_tables import UpsertTable
from tabwright.sources.tables import MissingColumnsError, MissingInputError, read_csv
from tests.helpers import (
    assert_matches_sql,
    get_labels_by_founder,
    read_label_file,
    read_report,
)


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'whole,real,text\n,NA,"a ""b"", c"\nNone,1.5,null\n7,2,3\n'
    )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert df.dtypes == [("whole", "bigint"), ("real", "double"), ("text", "string")]
    assert df.collect() == [(None, None, 'a "b", c'), (None, 1.5, None), (7, 2.0, "3")]
    with pytest.raises(
        SparkRuntimeException, match="Column real holds '1.5', which is no bigint"
    ):
        read_csv(spark, str(tmp_path / "t.csv"), {"real": "bigint"}).collect()


def test_read_csv_parses_multiline_records_and_pads_missing_fields(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'id,note,label\n1,"two\nlines, ""quoted""",a\n2,short\n'
    )
    assert read_csv(spark, str(tmp_path / "t.csv")).collect() == [
        (1, 'two\nlines, "quoted"', "a"),
        (2, "short", None),
    ]
    with pytest.raises(SparkRuntimeException, match="broken quotes"):
        read_csv(spark, str(tmp_path / "t.csv"), multi_line=False)


@pytest.mark.parametrize("multi_line", [None, True])
def test_read_csv_raises_on_extra_fields_despite_column_pruning(
    spark, tmp_path, multi_line
):
    # The record with an unquoted comma is synthetic test data.
    (tmp_path / "t.csv").write_text("id,role,label\n1,CEO,a\n2,VP, Sales,b\n")
    ids_df = read_csv(spark, str(tmp_path / "t.csv"), {"id": "bigint"}, multi_line)
    for action in (ids_df.collect, ids_df.count):
        with pytest.raises(
            SparkRuntimeException, match="more fields than its header.*2,VP, Sales,b"
        ):
            action()


def test_errors_identify_missing_inputs_and_columns(spark, small_tables, tmp_path):
    with pytest.raises(MissingInputError, match="founders_train"):
        read_train(spark, tmp_path)
    with pytest.raises(MissingInputError, match="any CSV file"):
        ingestion.csv_ingest(spark, tmp_path)
    with pytest.raises(MissingInputError, match="must be two tables"):
        read_founders(spark, f"{small_tables}/founders_train.parquet")
    with pytest.raises(MissingColumnsError, match="retention_status"):
        read_train(spark, {"founders_train": f"{small_tables}/founders_test.parquet"})


def test_hard_vote_skips_missing_and_partially_written_files(spark, tmp_path, caplog):
    with pytest.raises(MissingInputError, match="None of the label files"):
        submissions.hard_vote_submission(spark, tmp_path)
    boosting_path, forest_path, svm_path, neural_net_path = (
        tmp_path / name for name in submissions.VOTING_FILES
    )
    boosting_path.write_text("founder_id,retention_status\n1,Left\n2,Left\n")
    forest_path.write_text("retention_status,founder_id\nStayed,2\nLeft,1\n")
    svm_path.mkdir()
    (svm_path / "part-0.csv").write_text("founder_id,retention_status\n2,Left\n")

    votes_df = submissions.hard_vote_submission(spark, tmp_path, tmp_path / "out")
    assert sorted(votes_df.collect()) == [(1, 2, 2, "Left"), (2, 2, 1, "Stayed")]
    assert read_label_file(tmp_path / "out" / "submission.csv") == {
        1: "Left",
        2: "Stayed",
    }
    assert svm_path.name in caplog.text and neural_net_path.name in caplog.text


def test_submission_export_round_trips_and_matches_audit(spark, small_tables, tmp_path):
    (tmp_path / "submission.csv").mkdir()
    (tmp_path / "submission.csv" / "part-stale.csv").write_text(
        "founder_id,retention_status\n-1,Left\n"
    )
    exported_pdf = submissions.submission_export(
        spark, small_tables, tmp_path
    ).toPandas()
    n_unscored = exported_pdf.score.isna().sum()
    assert read_label_file(tmp_path / "submission.csv") == get_labels_by_founder(
        exported_pdf.fillna("")
    )
    assert read_report(tmp_path, "summary")["n_without_score"] == n_unscored
    audit_rows = submissions.submission_files_audit(
        spark, [tmp_path, small_tables]
    ).collect()
    assert audit_rows == [
        ("submission.csv", len(exported_pdf), 0, 0, n_unscored, 0, 0, n_unscored == 0)
    ]


def test_cleaning_summary_includes_shape_and_preview(spark, odd_tables, tmp_path):
    cleaned_df = cleaning.clean_founders(spark, odd_tables, tmp_path / "new" / "folder")
    summary = read_report(tmp_path / "new" / "folder", "summary")
    assert (summary["n_rows"], summary["n_columns"], len(summary["preview"])) == (
        cleaned_df.count(),
        25,
        5,
    )


def test_tagged_union_and_split_by_flag_round_trip(spark):
    train_df = create_local_df(
        spark, [(1, "a", "Unknown")], "id int, x string, label string"
    )
    test_df = create_local_df(spark, [("b", 2)], "x string, id int")
    split_dfs = split_by_flag(
        tagged_union(train_df, test_df, "label", "Unknown"), "label"
    )
    assert [df.collect() for df in split_dfs] == [[(1, "a", "Unknown")], [(2, "b")]]
    with pytest.raises(MissingColumnsError, match="x"):
        tagged_union(train_df, test_df.drop("x"), "label")
    with pytest.raises(MissingColumnsError, match="y"):
        drop_columns(train_df, ["x", "y"])
    assert drop_columns(train_df, ["x", "y"], strict=False).columns == ["id", "label"]


def test_upserts_handle_replays_snapshots_and_partial_writes(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id int, value string", ["id"], snapshot_every=2
    )
    assert table.read().collect() == []
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d")]]
    for batch_id in (0, 1, 1, 2, 3):
        table.write(batch_id, create_local_df(spark, batches[batch_id], table.schema))
    assert sorted(table.read().collect()) == [(1, "d"), (2, "b"), (3, "c")]
    assert sorted(table.read(before=2).collect()) == [(1, "a"), (2, "b")]

    Path(table.folder(4)).mkdir()
    Path(table.folder(4), "part-0.parquet").write_text("a made-up torn write")
    assert table.read().count() == 3
    table.append(create_local_df(spark, [(4, "e")], table.schema))
    assert sorted(table.read().collect()) == [(1, "d"), (2, "b"), (3, "c"), (4, "e")]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 3)
    lookup_dfs = [
        runtime.materialize_lookup_table(spark.range(n_rows)) for n_rows in (3, 4)
    ]
    assert [
        "broadcast" in df._jdf.queryExecution().analyzed().toString()
        for df in lookup_dfs
    ] == [True, False]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for df in lookup_dfs
        for path in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_association_ranking_matches_sql_with_salted_join(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        profiling.association_ranking(spark, odd_tables),
        profiling_sql.ASSOCIATION_RANKING,
        odd_tables,
    )
