"""Check that scratch tables are deleted when their operator's scope exits, leaving other tables intact."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tabwright import runtime
from tabwright.runtime import ScratchTables, stored


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_tables(spark):
    with ScratchTables(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(spark.range(4))
        result_df = stored(first_df.union(second_df))
        scratch.free(first_df)
        assert (
            not get_table_dir(first_df).exists() and get_table_dir(second_df).exists()
        )
        with pytest.raises(KeyError):
            scratch.free(result_df)
    assert not get_table_dir(second_df).exists()
    assert result_df.count() == 7


@pytest.mark.parametrize("max_rows", [0, 100])
def test_broadcast_and_salted_joins_match_plain_join_on_skewed_key(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_rows)
    skewed_df = spark.range(300).selectExpr("id", "if(id < 200, 0, id % 7) as key")
    lookup_df = spark.range(5).selectExpr("id as key", "id * 10 as fact")
    with ScratchTables(spark) as scratch:
        assert sorted(scratch.join(skewed_df, lookup_df, ["key"]).collect()) == sorted(
            skewed_df.join(lookup_df, "key").collect()
        )
