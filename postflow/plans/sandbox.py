"""Isolated working directory for a plan's outputs, checkpoints and store copies."""

from __future__ import annotations

from pyspark.sql import SparkSession

from postflow.schemas import (
    DOCUMENTS_LAYOUT,
    REJECTED_RECORDS_LAYOUT,
    WIDE_LAYOUT,
    TableLayout,
)
from postflow.session import new_work_dir
from postflow.sources.dataset import Dataset
from postflow.sources.log import FileLog
from postflow.sources.tables import ParquetTable
from postflow.streaming.runner import StreamSettings


class Sandbox:
    """A new working directory under the shared checkpoint directory, paired with a read-only dataset."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self._folder = new_work_dir(spark)

    def path(self, name: str) -> str:
        """Return a path inside the sandbox."""
        return f"{self._folder}/{name}"

    def settings(self, job_name: str) -> StreamSettings:
        """Return settings for a stream that stops once it has processed all available data."""
        return StreamSettings(
            self.path(f"checkpoints/{job_name}"), until_caught_up=True
        )

    def table(self, name: str, layout: TableLayout) -> ParquetTable:
        """Return an empty table with the given layout."""
        return ParquetTable(self.spark, self.path(name), layout)

    def quarantine(self, layout: TableLayout = REJECTED_RECORDS_LAYOUT) -> ParquetTable:
        """Return the quarantine table for rejects with the given layout."""
        return self.table(f"quarantine/by_{'_'.join(layout.key)}", layout)

    def wide_copy(self) -> ParquetTable:
        """Return a wide table seeded from the dataset."""
        return ParquetTable(
            self.spark,
            self.path("wide"),
            WIDE_LAYOUT,
            seed=self.data.path("stored_posts"),
        )

    def docs_copy(self) -> ParquetTable:
        """Return a document store seeded from the dataset."""
        return ParquetTable(
            self.spark,
            self.path("docs"),
            DOCUMENTS_LAYOUT,
            seed=self.data.path("stored_docs"),
        )

    def empty_log(self) -> FileLog:
        """Return an empty log."""
        return FileLog(self.spark, self.path("log"))

    def log_copy(self) -> FileLog:
        """Return a log seeded from the dataset."""
        return FileLog(self.spark, self.path("log"), seed=self.data.path("topic_log"))
