"""Spark session helpers for setup, the shared checkpoint directory and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from postflow.functions.json_values import REQUIRED_SETTINGS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on log time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs write many checkpoints; clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch runs more distinct queries than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression adds noticeable overhead to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for a job. Master, memory and connectors come from ``spark-submit``.

    Job results don't depend on the session configuration; UTC only makes displayed timestamps match
    the store keys.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if unset.

    Clusters must configure it through ``spark.checkpoint.dir``. Only local sessions fall back to
    a temporary directory.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or existing_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="postflow-")
    if existing_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique working directory path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action concurrently with the block, so one write's straggler tasks don't leave the cluster idle.

    Exiting the block waits for the action and propagates its failure. Stopping a stream cancels both.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
