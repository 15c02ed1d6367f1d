"""Ingest the live feed and its replays into the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.jobs import backfill
from postflow.plans.sandbox import Sandbox
from postflow.reports.feed import get_posts_in_replay_periods, summarize_ingest_runs
from postflow.schemas import REJECTED_FILES_LAYOUT
from postflow.sources.dataset import Dataset
from postflow.streaming.ingest import ingest_all_runs, ingest_live, ingest_replay
from postflow.streaming.repeats import ingest_deduplicated
from postflow.streaming.runner import await_all


def ingest_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live feed into an empty log and return its records."""
    sandbox = Sandbox(spark, data_dir)
    log = sandbox.empty_log()
    ingest_live(
        sandbox.data.stream_feed(), log, sandbox.settings("ingest")
    ).awaitTermination()
    return log.read().select("topic", "msg_key", "msg_value")


def ingest_replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress every valid replay file into an empty log and return its records."""
    sandbox = Sandbox(spark, data_dir)
    log = sandbox.empty_log()
    quarantine = sandbox.quarantine(REJECTED_FILES_LAYOUT)
    ingest_replay(
        sandbox.data.stream_replays(), log, quarantine, sandbox.settings("ingest")
    ).awaitTermination()
    return log.read().select("topic", "msg_key", "msg_value")


def ingest_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each live or replay ingest run in the run history and return the totals it logged."""
    sandbox = Sandbox(spark, data_dir)
    runs = sandbox.data.read("job_runs")
    log = sandbox.empty_log()
    quarantine = sandbox.quarantine(REJECTED_FILES_LAYOUT)
    feed = sandbox.data.stream_feed()
    replays = sandbox.data.stream_replays()
    await_all(
        ingest_all_runs(
            runs, feed, replays, log, quarantine, sandbox.settings("ingest")
        )
    )
    return summarize_ingest_runs(runs, log.read_with_headers())


def stream_drop_backfill_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed, deduplicating posts redelivered after a reconnect, and return the logged lines."""
    sandbox = Sandbox(spark, data_dir)
    log = sandbox.empty_log()
    ingest_deduplicated(
        sandbox.data.feed(), log, sandbox.settings("ingest")
    ).awaitTermination()
    return log.read_with_headers().selectExpr(
        "log_offset AS line_id", "post_id AS id", "msg_value AS line"
    )


def select_replay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each replay to its requested period and count the occurrences of each post."""
    dataset = Dataset(spark, data_dir)
    return get_posts_in_replay_periods(
        dataset.read("job_runs"), dataset.read("replay_files")
    )


def fill_log_from_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log from the replay files and return the posts that were missing."""
    sandbox = Sandbox(spark, data_dir)
    replays = sandbox.data.read("replay_files")
    quarantine = sandbox.quarantine(REJECTED_FILES_LAYOUT)
    return backfill.backfill_log_from_replay(
        replays, sandbox.log_copy(), quarantine
    ).withColumnRenamed("line", "msg_value")
