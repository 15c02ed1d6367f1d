"""Analytical queries on posts, handles and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.jobs.sketches import update_author_sketches
from postflow.plans.defaults import SPAN_HI_MS, SPAN_LO_MS
from postflow.plans.sandbox import Sandbox
from postflow.reports import authors, content, networks, tracked
from postflow.reports.wide_table import filter_rows_by_time_range
from postflow.schemas import ROW_KEY
from postflow.sources.dataset import Dataset


def scan_stored_span(
    spark: SparkSession, data_dir: str, lo_ms: int = SPAN_LO_MS, hi_ms: int = SPAN_HI_MS
) -> DataFrame:
    """Read a time range from the hour-keyed wide table with millisecond precision."""
    rows = filter_rows_by_time_range(
        Dataset(spark, data_dir).read("stored_posts"), lo_ms, hi_ms
    )
    return rows.select(*ROW_KEY, "timestamp_ms", "tweet_handle", "text")


def latest_posts_by_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest stored posts for each handle."""
    return content.get_latest_posts(Dataset(spark, data_dir).read("stored_posts"))


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags per day in the stored posts."""
    return content.get_top_hashtags(Dataset(spark, data_dir).read("stored_posts"))


def count_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and replies matched by each filter rule per day."""
    return content.summarize_rule_matches(Dataset(spark, data_dir).read("topic_log"))


def index_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index from hashtags, mentions and links to posts."""
    sandbox = Sandbox(spark, data_dir)
    index = sandbox.table("entity_index", content.ENTITY_INDEX_LAYOUT)
    index.upsert(content.build_entity_index(sandbox.data.read("stored_posts")))
    return index.read()


def report_tracked_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of posts, reposts received, mentions received and followers per tracked handle."""
    dataset = Dataset(spark, data_dir)
    return tracked.summarize_tracked_handles_by_day(
        dataset.read("stored_docs"), dataset.read("handle_meta")
    )


def enrich_with_handle_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each stored document's id and handle, enriched with the current handle metadata."""
    sandbox = Sandbox(spark, data_dir)
    enriched = sandbox.table("enriched", content.ENRICHED_DOCUMENTS_LAYOUT)
    enriched.upsert(
        content.with_handle_meta(
            sandbox.data.read("stored_docs"), sandbox.data.read("handle_meta")
        )
    )
    return enriched.read()


def track_handle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's handle history."""
    return authors.build_handle_history(Dataset(spark, data_dir).read("topic_log"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one author sketch per day and estimate daily and weekly distinct counts from the saved sketches."""
    sandbox = Sandbox(spark, data_dir)
    sketches = sandbox.table("author_sketches", authors.AUTHOR_SKETCHES_LAYOUT)
    update_author_sketches(sandbox.data.read("topic_log"), sketches)
    return authors.estimate_distinct_authors(sketches.read())


def resolve_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reply in the log to the root post of its thread."""
    return networks.build_reply_threads(Dataset(spark, data_dir).read("topic_log"))


def rank_reposted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by the influence of the accounts that repost them."""
    return networks.compute_author_influence(
        Dataset(spark, data_dir).read("stored_docs")
    )


def group_mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into connected components of the mutual mention graph."""
    return networks.find_mutual_mention_groups(
        Dataset(spark, data_dir).read("topic_log")
    )
