"""Read-only health checks for the feed, the log and the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.runs import get_last_consumer_stop
from postflow.reports import coverage, feed, log, wide_table
from postflow.reports.schema_census import profile_json_paths
from postflow.sources.dataset import Dataset


def check_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which replay files are valid and summarize their contents."""
    return feed.summarize_replay_files(Dataset(spark, data_dir).read("replay_files"))


def find_unsent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed lines that are missing from the log."""
    dataset = Dataset(spark, data_dir)
    return feed.find_unlogged_lines(
        dataset.read("feed_lines"), dataset.read("topic_log")
    )


def find_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages and the replay periods to request for them."""
    return feed.find_feed_outages(Dataset(spark, data_dir).read("feed_lines"))


def summarize_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed connection's delivered volume, withheld volume and disconnect reason."""
    return feed.build_connection_summaries(Dataset(spark, data_dir).read("feed_lines"))


def report_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List posts that are duplicated in the log."""
    return log.find_redeliveries(Dataset(spark, data_dir).read("topic_log"))


def check_log_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log partition's offset range, gaps and backlog since the consumer last stopped."""
    dataset = Dataset(spark, data_dir)
    return log.compute_partition_health(
        dataset.read("topic_log"), get_last_consumer_stop(dataset.read("job_runs"))
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from post creation to arrival in the log."""
    return log.compute_delivery_lag(Dataset(spark, data_dir).read("topic_log"))


def census_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the log, including how often and when it occurs."""
    return profile_json_paths(Dataset(spark, data_dir).read("topic_log"))


def find_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids that are in the log but not yet in the document store."""
    dataset = Dataset(spark, data_dir)
    return coverage.new_documents(
        dataset.read("topic_log"), dataset.read("stored_docs")
    )


def count_missing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the wide table's hourly completeness and freshness against the log."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_hourly_coverage(
        dataset.read("topic_log"), dataset.read("stored_posts")
    )


def plan_recovery_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges missing from the wide table, as bounds for the recovery job."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_recovery_spans(
        dataset.read("topic_log"), dataset.read("stored_posts")
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids with mismatches between the document store and the wide table."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_store_mismatches(
        dataset.read("stored_docs"), dataset.read("stored_posts")
    )


def audit_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List defects in wide rows whose key or columns are inconsistent with their raw JSON."""
    return wide_table.find_row_defects(Dataset(spark, data_dir).read("stored_posts"))


def check_migration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts for the time-based migration."""
    return wide_table.reconcile_migration_counts(
        Dataset(spark, data_dir).read("stored_posts")
    )


def profile_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and most active handle for each hour of the wide table."""
    return wide_table.profile_hours(Dataset(spark, data_dir).read("stored_posts"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the handles, hashtags and reposted posts that would be hot keys in a table keyed by them."""
    return wide_table.find_hot_keys(Dataset(spark, data_dir).read("stored_posts"))
