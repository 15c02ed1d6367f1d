"""Tests for the shared checkpoint directory and for concurrent actions and streams."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from postflow.operators.lineage import materialize
from postflow.session import (
    CHECKPOINT_DIR_KEY,
    meanwhile,
    new_work_dir,
    ensure_checkpoint_dir,
)
from postflow.streaming.runner import StreamSettings, await_all, start_foreach_batch
from tests.staging import Outage


def fail(*_):
    raise Outage


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert new_work_dir(spark).startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(mock_spark)


def test_background_action_inherits_job_group(spark):
    sc, job_group_ids = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "one batch")
    try:
        with meanwhile(
            spark,
            lambda: job_group_ids.append(sc.getLocalProperty("spark.jobGroup.id")),
        ):
            pass
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_group_ids == ["one batch"]


def test_background_action_failure_propagates(spark):
    with pytest.raises(Outage), meanwhile(spark, fail):
        pass


def test_await_all_stops_other_streams_on_failure(tmp_path, odd_log):
    healthy_query = start_foreach_batch(
        odd_log.stream(),
        lambda batch_df, batch: None,
        StreamSettings(str(tmp_path / "endless")),
    )
    failing_query = start_foreach_batch(
        odd_log.stream(), fail, StreamSettings(str(tmp_path / "failing"))
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive
