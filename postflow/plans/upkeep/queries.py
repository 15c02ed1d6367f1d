"""Maintenance queries: recovery, migration, repair and retention for the stores and the log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from postflow.jobs import backfill, export, migrate, repair, restore, retention
from postflow.plans.defaults import (
    ARCHIVE_BEFORE,
    CUT_OVER,
    OUTAGE_HI_MS,
    OUTAGE_LO_MS,
    RESTORE_FIRST,
    RESTORE_LAST,
)
from postflow.plans.sandbox import Sandbox
from postflow.reports.coverage import union_stores
from postflow.schemas import (
    BY_HANDLE_LAYOUT,
    BY_TIME_LAYOUT,
    BY_TIME_WITH_ORIGIN_LAYOUT,
    COUNT_COLUMNS,
    REJECTED_DOCUMENTS_LAYOUT,
    REJECTED_FILES_LAYOUT,
    REJECTED_LINES_LAYOUT,
    REJECTED_ROWS_LAYOUT,
    ROW_KEY,
    WIDE_LAYOUT,
)
from postflow.streaming.cutover import migrate_and_catch_up
from postflow.streaming.recover import recover


def recover_time_range(
    spark: SparkSession,
    data_dir: str,
    lo_ms: int = OUTAGE_LO_MS,
    hi_ms: int = OUTAGE_HI_MS,
) -> DataFrame:
    """Recover posts in a time range from the log into a new wide table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("recovered", WIDE_LAYOUT)
    recover(
        sandbox.data.log(),
        target,
        lo_ms,
        hi_ms,
        sandbox.quarantine(),
        sandbox.settings("recover"),
    ).awaitTermination()
    return target.read()


def recover_into_store(
    spark: SparkSession,
    data_dir: str,
    lo_ms: int = OUTAGE_LO_MS,
    hi_ms: int = OUTAGE_HI_MS,
) -> DataFrame:
    """Recover posts in a time range from the log into the existing wide table and return the full table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.wide_copy()
    recover(
        sandbox.data.log(),
        target,
        lo_ms,
        hi_ms,
        sandbox.quarantine(),
        sandbox.settings("recover"),
    ).awaitTermination()
    return target.read()


def recover_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill posts logged during consumer downtime and return the inserted rows."""
    sandbox = Sandbox(spark, data_dir)
    runs = sandbox.data.read("job_runs")
    records = sandbox.data.read("topic_log")
    inserted = backfill.backfill_downtime(
        runs, records, sandbox.wide_copy(), sandbox.quarantine()
    )
    return inserted.select(*ROW_KEY, "tweet_handle", "raw_tweet", "logged_at")


def recover_lossy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide table's incomplete hours from the log and return the inserted rows."""
    sandbox = Sandbox(spark, data_dir)
    inserted = backfill.backfill_incomplete_hours(
        sandbox.data.read("topic_log"), sandbox.wide_copy()
    )
    return inserted.select(*ROW_KEY, "tweet_handle", "raw_tweet")


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing documents from the wide table and return the inserted documents."""
    sandbox = Sandbox(spark, data_dir)
    return backfill.rebuild_documents(
        sandbox.data.read("stored_posts"),
        sandbox.docs_copy(),
        sandbox.quarantine(REJECTED_ROWS_LAYOUT),
    )


def rebuild_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing wide rows from the document store and return the inserted rows."""
    sandbox = Sandbox(spark, data_dir)
    quarantine = sandbox.quarantine(REJECTED_DOCUMENTS_LAYOUT)
    return backfill.rebuild_wide_rows(
        sandbox.data.read("stored_docs"), sandbox.wide_copy(), quarantine
    )


def migrate_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the wide table to a table keyed by exact timestamp and return the new table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("by_time", BY_TIME_LAYOUT)
    migrate.migrate_by_time(
        sandbox.data.read("stored_posts"),
        target,
        sandbox.quarantine(REJECTED_ROWS_LAYOUT),
    )
    return target.read()


def migrate_by_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the wide table to a table keyed by handle and time and return the new table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("by_handle", BY_HANDLE_LAYOUT)
    migrate.migrate_by_handle(
        sandbox.data.read("stored_posts"),
        target,
        sandbox.quarantine(REJECTED_ROWS_LAYOUT),
    )
    return target.read()


def migrate_with_catch_up(
    spark: SparkSession, data_dir: str, cut_over: datetime = CUT_OVER
) -> DataFrame:
    """Re-key the wide table, stream the log from the cutover onward, and return each row with its origin."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("by_time", BY_TIME_WITH_ORIGIN_LAYOUT)
    migrate_and_catch_up(
        sandbox.data.read("stored_posts"),
        sandbox.data.log(),
        cut_over,
        target,
        row_quarantine=sandbox.quarantine(REJECTED_ROWS_LAYOUT),
        record_quarantine=sandbox.quarantine(),
        settings=sandbox.settings("catch_up"),
    ).awaitTermination()
    return target.read().select(
        *BY_TIME_LAYOUT.key, "tweet_handle", "raw_tweet", "origin"
    )


def repair_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild corrupt wide rows from their raw payloads, delete stored replies, and return the table."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.wide_copy()
    repair.repair_rows(table, sandbox.quarantine(REJECTED_ROWS_LAYOUT))
    return table.read()


def refresh_engagement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update engagement counts where reposts report higher values and return the counts for all rows."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.wide_copy()
    repair.refresh_engagement(sandbox.data.read("topic_log"), table)
    return table.read().select(*ROW_KEY, *COUNT_COLUMNS)


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete posts referenced by delete notices from both stores and return the remaining rows."""
    sandbox = Sandbox(spark, data_dir)
    docs_table = sandbox.docs_copy()
    wide_table = sandbox.wide_copy()
    retention.apply_delete_notices(
        sandbox.data.read("topic_log"), {"docs": docs_table, "wide": wide_table}
    )
    return union_stores(docs_table.read(), wide_table.read(), "tweet_handle")


def archive_stored_days(
    spark: SparkSession, data_dir: str, before: date = ARCHIVE_BEFORE
) -> DataFrame:
    """Move wide rows older than ``before`` to a compressed JSON Lines archive and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    retention.archive_days(sandbox.wide_copy(), before, sandbox.path("archive"))
    return retention.read_archive(spark, sandbox.path("archive"))


def restore_archived_days(
    spark: SparkSession,
    data_dir: str,
    first: date = RESTORE_FIRST,
    last: date = RESTORE_LAST,
) -> DataFrame:
    """Restore a date range from the archive into the wide table and return the full table."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.wide_copy()
    quarantines = (
        sandbox.quarantine(REJECTED_FILES_LAYOUT),
        sandbox.quarantine(REJECTED_LINES_LAYOUT),
    )
    restore.restore_days(
        sandbox.data.read("archive_files"), first, last, table, *quarantines
    )
    return table.read()


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export documents as JSON Lines with the key, handle and repost flag embedded, and return the lines."""
    sandbox = Sandbox(spark, data_dir)
    export.export_documents(
        sandbox.data.read("stored_docs"),
        sandbox.path("export"),
        sandbox.quarantine(REJECTED_DOCUMENTS_LAYOUT),
    )
    return spark.read.text(sandbox.path("export")).toDF("document")


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the records that determine the state of the stores and return the result."""
    sandbox = Sandbox(spark, data_dir)
    retention.compact_log(sandbox.data.read("topic_log"), sandbox.path("compacted"))
    return (
        spark.read.schema(retention.COMPACTED_RECORDS)
        .parquet(sandbox.path("compacted"))
        .drop("topic", "msg_key")
    )
