"""Access to a Parquet export of one deployment: its feed, message log, stores and run history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postflow import schemas
from postflow.sources.feed import ParquetLandingZone
from postflow.sources.log import FileLog

TABLE_SCHEMAS = {
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "replay_files": schemas.REPLAY_FILES_SCHEMA,
    "topic_log": schemas.LOG_RECORDS_SCHEMA,
    "stored_posts": schemas.WIDE_LAYOUT.schema,
    "stored_docs": schemas.DOCUMENTS_LAYOUT.schema,
    "job_runs": schemas.JOB_RUNS_SCHEMA,
    "handle_meta": schemas.HANDLE_META_SCHEMA,
    "account_labels": schemas.ACCOUNT_LABELS_SCHEMA,
    "archive_files": schemas.ARCHIVE_FILES_SCHEMA,
    "wide_changes": schemas.WIDE_CHANGES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """An export in which each table in ``TABLE_SCHEMAS`` is a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = TABLE_SCHEMAS[table]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.fieldNames())
        )

    def log(self) -> FileLog:
        """Open the exported message log for batch or streaming reads."""
        return FileLog(self.spark, self.path("topic_log"))

    def feed(self) -> ParquetLandingZone:
        """Return the landing zone of the live feed."""
        return ParquetLandingZone(self.spark, self.path("feed_lines"))

    def stream_feed(self) -> DataFrame:
        """Read the live feed as a stream."""
        return self.feed().live_lines()

    def stream_replays(self) -> DataFrame:
        """Read the replay files as a stream."""
        return ParquetLandingZone(self.spark, self.path("replay_files")).replay_files()
