from __future__ import annotations

import logging
import os
import uuid
from pathlib import Path

import pytest

from postflow.operators import joins
from postflow.schemas import DOCUMENTS_LAYOUT, WIDE_LAYOUT
from postflow.session import CHECKPOINT_DIR_KEY, build_session
from postflow.sources.log import FileLog
from postflow.sources.tables import ParquetTable
from postflow.streaming.runner import StreamSettings
from tests.brute_force import ExpectedResults
from tests.odd_data import write_edge_case_dataset
from tests.staging import SINGLE_FILE_BATCH_BYTES, ChunkedFileSource


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "postflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            # A UTC offset with a half hour exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs():
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_dir(sample_dirs):
    """Return the path of a sample dataset large enough to evaluate estimates and models."""
    return str(sample_dirs / "sf0.1")


@pytest.fixture(scope="session")
def large(large_dir):
    return ExpectedResults(large_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd(odd_dir):
    """Return the expected results for the edge-case dataset."""
    return ExpectedResults(odd_dir)


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory that creates a Parquet table with the given layout."""
    return lambda layout, seed=None: ParquetTable(
        spark, str(tmp_path / uuid.uuid4().hex), layout, seed
    )


@pytest.fixture
def odd_docs(new_table, odd_dir):
    return new_table(DOCUMENTS_LAYOUT, f"{odd_dir}/stored_docs.parquet")


@pytest.fixture
def odd_wide(new_table, odd_dir):
    return new_table(WIDE_LAYOUT, f"{odd_dir}/stored_posts.parquet")


@pytest.fixture
def odd_log(spark, tmp_path, odd_dir):
    """Return the edge-case dataset's log, which streams in three out-of-order batches."""
    return FileLog(
        spark,
        ChunkedFileSource(odd_dir, "topic_log", tmp_path / "odd_log", 3).land().path,
        batch_bytes=SINGLE_FILE_BATCH_BYTES,
    )


@pytest.fixture
def configured(spark):
    """Return a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def explained(capsys, configured):
    """Return a function that captures a DataFrame's physical plan as text."""
    configured("spark.sql.maxMetadataStringLength", "100000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcast(configured, monkeypatch):
    """Force every join onto the code path for inputs that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), until_caught_up=True)


@pytest.fixture
def reported(caplog):
    """Return a function that lists the metrics logged by jobs for a given event name."""
    caplog.set_level(logging.INFO, "postflow")
    return lambda event: [
        record.figures
        for record in caplog.records
        if getattr(record, "event", None) == event
    ]
