"""Landing zones for feed data written by a collector, either as Parquet tables or as raw files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.schemas import (
    BINARY,
    FEED_LINES_SCHEMA,
    LONG,
    REPLAY_FILES_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
)
from postflow.sources import files

# The window of recent data that the feed redelivers on each new connection.
BACKFILL_SECONDS = 300

_TEXT_FILES_SCHEMA = columns(value=STRING)
BINARY_FILES_SCHEMA = columns(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)


@dataclass(frozen=True)
class LandingZone(ABC):
    """A landing zone for either live lines or replay files. ``batch_bytes`` limits the micro-batch size."""

    spark: SparkSession
    path: str
    batch_bytes: int = files.DEFAULT_BATCH_BYTES

    @abstractmethod
    def live_lines(self) -> DataFrame:
        """Stream live feed lines with at least the ``received_at`` and ``line`` columns."""

    @abstractmethod
    def replay_files(self) -> DataFrame:
        """Stream replay files with the columns of ``REPLAY_FILES_SCHEMA``."""

    def _stream(self, file_format: str, schema: StructType) -> DataFrame:
        reader = files.stream_reader(self.spark, schema, self.batch_bytes)
        return reader.format(file_format).load(files.to_exact_glob(self.path))


class ParquetLandingZone(LandingZone):
    """A landing zone of Parquet files matching ``FEED_LINES_SCHEMA`` or ``REPLAY_FILES_SCHEMA``."""

    def live_lines(self) -> DataFrame:
        return self._stream("parquet", FEED_LINES_SCHEMA)

    def landed_lines(self) -> DataFrame:
        """Read all live lines landed so far as a batch DataFrame."""
        return files.recursive_reader(self.spark, FEED_LINES_SCHEMA).parquet(self.path)

    def replay_files(self) -> DataFrame:
        return self._stream("parquet", REPLAY_FILES_SCHEMA)


class JsonLinesLandingZone(LandingZone):
    """A landing zone of JSON Lines files, each moved into the directory once fully written."""

    def live_lines(self) -> DataFrame:
        """Stream lines from plain or ``.gz`` text files, using the file modification time as ``received_at``."""
        received_at = F.col("_metadata.file_modification_time").alias("received_at")
        return self._stream("text", _TEXT_FILES_SCHEMA).select(
            received_at, F.col("value").alias("line")
        )

    def replay_files(self) -> DataFrame:
        """Stream whole gzip files so corrupt ones can be quarantined. ``file_id`` is the ``xxhash64`` of the path."""
        return self._stream("binaryFile", BINARY_FILES_SCHEMA).select(
            F.xxhash64("path").alias("file_id"),
            F.lit(None).cast("bigint").alias("run_id"),
            F.col("modificationTime").alias("fetched_at"),
            F.col("content").alias("body"),
        )
