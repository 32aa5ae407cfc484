"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables at several scale factors."""

import os
from pathlib import Path

import pytest

from tabwright.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Test packages that import this fixture share one SparkContext, so they must use the same checkpoint directory.
    checkpoint_dir = tmp_path_factory.getbasetemp() / "shared"
    checkpoint_dir.mkdir(exist_ok=True)
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(checkpoint_dir),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["small_tables", "odd_tables"])
def compared_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that even tiny tables are processed in multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def use_blocks(monkeypatch):
    """Once called, even a tiny fit is trained as the large ones are, on several blocks in several tasks."""

    def enable_block_training():
        monkeypatch.setattr("tabwright.learning.spark_ml.MAX_ESTIMATOR_ROWS", 0)
        monkeypatch.setattr("tabwright.learning.matrices.MIN_ROWS_PER_SCAN", 400)
        monkeypatch.setattr("tabwright.learning.tree_growth.MAX_COLLECTED_NODES", 1024)
        monkeypatch.setattr("tabwright.learning.bins.ROWS_PER_BLOCK", 1000)

    return enable_block_training
