import pandas as pd

from tabwright.cli import discover_jobs, main, parse_source


def test_every_discovered_job_has_a_docstring():
    jobs = discover_jobs()
    assert {"csv_ingest", "six_model_sweep", "stream_hard_vote"} < set(
        jobs
    ) and "read_train" not in jobs
    assert all(job.__doc__ for job in jobs.values())


def test_result_is_written_once_by_either_job_or_cli(spark, small_tables, tmp_path):
    for job in ("class_balance", "hard_vote_submission", "one_hot"):
        assert (
            main(
                [
                    job,
                    "--input",
                    str(tmp_path / "absent"),
                    small_tables,
                    "--output",
                    str(tmp_path / job),
                ]
            )
            == 0
        )
    assert (
        pd.read_parquet(tmp_path / "class_balance" / "class_balance").pct.sum().round()
        == 100
    )
    assert {path.name for path in (tmp_path / "hard_vote_submission").iterdir()} == {
        "predictions",
        "submission.csv",
    }
    assert (tmp_path / "one_hot" / "one_hot").is_dir() and (
        tmp_path / "one_hot" / "levels.json"
    ).is_file()


def test_parse_source_accepts_search_path_or_named_tables():
    assert parse_source(["data", "s3a://bucket/day=1"]) == [
        "data",
        "s3a://bucket/day=1",
    ]
    assert parse_source(["founders_train=day=1/a.csv"]) == {
        "founders_train": "day=1/a.csv"
    }


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(
            [
                "clean_founders",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 2
    )
    assert "Cannot find the table founders_train" in capsys.readouterr().err
