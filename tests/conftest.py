from __future__ import annotations

import os

import pytest

from cytolake import build_session
from cytolake.operators.joins import HOT_KEY_ROWS_SETTING
from cytolake.operators.tuning import ROWS_PER_TASK_SETTING, TINY_TABLE_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces large-table code paths: broadcast joins are off and the hot-key threshold is ten rows.

    It also uses a non-default time zone and partition overwrite mode, since results must not depend on them.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TINY_TABLE_SETTING, "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "10")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """A session configured for twenty rows per task and a hot-key threshold of ten rows."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "20")
    session.conf.set(HOT_KEY_ROWS_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def trial_dir(data_root):
    """Path to a realistic dataset that is large enough for statistical tests."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["trial", "awkward"])
def case(request, spark, strained, trial_dir, awkward_dir):
    """Session and data directory for a named query: realistic data on ``spark``, then edge-case data on ``strained``."""
    return (spark, trial_dir) if request.param == "trial" else (strained, awkward_dir)
