"""Streaming materialized views over the log. Each plan streams the entire log and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.plans.defaults import OUTAGE_HI_MS, OUTAGE_LO_MS
from postflow.plans.sandbox import Sandbox
from postflow.schemas import TableLayout
from postflow.streaming import aggregates, views
from postflow.streaming.deliveries import MaterializedView, maintain_view


def count_batch_stages(
    spark: SparkSession,
    data_dir: str,
    lo_ms: int = OUTAGE_LO_MS,
    hi_ms: int = OUTAGE_HI_MS,
) -> DataFrame:
    """Count log records, records in the recovery range and non-replies per ten-second window."""
    sandbox = Sandbox(spark, data_dir)
    return _run_aggregate(
        sandbox,
        aggregates.compute_stage_counts(sandbox.data.log().stream(), lo_ms, hi_ms),
        aggregates.STAGE_COUNTS_LAYOUT,
    )


def upsert_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profile for each author."""
    sandbox = Sandbox(spark, data_dir)
    return _run_aggregate(
        sandbox,
        aggregates.author_profiles(sandbox.data.log().stream()),
        aggregates.AUTHORS_LAYOUT,
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly post counts by event time, ignoring duplicates and including late-arriving posts."""
    return _run_view(Sandbox(spark, data_dir), views.HourlyCounts())


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hashtags whose usage has doubled, over one-hour windows sliding every 15 minutes."""
    return _run_view(Sandbox(spark, data_dir), views.TrendingHashtags())


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts with a maximum gap of 30 minutes."""
    return _run_view(Sandbox(spark, data_dir), views.AuthorSessions())


def stream_first_hour_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first-hour repost count for each original post."""
    return _run_view(Sandbox(spark, data_dir), views.EarlyReposts())


def stream_replies_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain reply counts for each stored document."""
    sandbox = Sandbox(spark, data_dir)
    return _run_view(sandbox, views.StoredPostReplies(sandbox.data.read("stored_docs")))


def _run_aggregate(
    sandbox: Sandbox, aggregate: DataFrame, layout: TableLayout
) -> DataFrame:
    target = sandbox.table("result", layout)
    aggregates.maintain_aggregate(
        aggregate, target, sandbox.settings("aggregate")
    ).awaitTermination()
    return target.read()


def _run_view(sandbox: Sandbox, view: MaterializedView) -> DataFrame:
    target = sandbox.table("result", view.layout)
    maintain_view(
        sandbox.data.log().stream(), view, target, sandbox.settings("view")
    ).awaitTermination()
    return target.read()
