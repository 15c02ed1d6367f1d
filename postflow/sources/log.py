"""A Parquet-backed message log between the ingest job and its consumers."""

from __future__ import annotations

import uuid
from copy import copy
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schemas import LOG_RECORDS_SCHEMA, LONG, columns, empty_dataframe
from postflow.sources import files
from postflow.sources.interfaces import (
    DEFAULT_TOPIC,
    END,
    MicroBatch,
    StartPosition,
    Subscription,
)
from postflow.sources.start_offsets import (
    build_latest_offset_filter,
    build_timestamp_offset_filter,
)

# The log partition for lines that supply their own offset. It is purely logical and doesn't limit
# read or write parallelism.
FEED_PARTITION = -1

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_DAY_PREFIX = "appended-"
# The log's own files get their modification time when written, so a stream only needs to track them for this long.
_MAX_APPEND_DURATION = "7d"
_HEADERS_SCHEMA = columns(run_id=LONG, post_id=LONG)
_STORAGE_SCHEMA = columns(LOG_RECORDS_SCHEMA, _HEADERS_SCHEMA)


def today() -> date:
    """Return the current UTC date, which determines the daily directory for new appends."""
    return datetime.now(UTC).date()


class FileLog:
    """A file-based ``MessageLog`` with a directory per day and a subdirectory per append. Supports concurrent appends.

    Any Parquet data with the log schema can be read as a log. ``seed`` initializes a new log from such data
    without copying or modifying it. ``batch_bytes`` limits the micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: str = DEFAULT_TOPIC,
        seed: str | None = None,
        batch_bytes: int = files.DEFAULT_BATCH_BYTES,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.topic = topic
        self._seed = (
            None
            if files.is_file(spark, self.path)
            else files.remember(spark, f"{self.path}/_seed", seed)
        )
        self._batch_bytes = batch_bytes
        self._streamed = files.to_exact_glob(self.path)
        self._max_age = files.UNLIMITED_FILE_AGE

    def read(self) -> DataFrame:
        """Read all records currently in the log."""
        return self.read_with_headers().drop(*_HEADERS_SCHEMA.fieldNames())

    def read_with_headers(self) -> DataFrame:
        """Read all records, including their optional ``run_id`` and ``post_id`` headers."""
        paths = [
            path
            for path in (self._seed, self.path)
            if path and files.exists(self.spark, path)
        ]
        return (
            files.recursive_reader(self.spark, _STORAGE_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, _STORAGE_SCHEMA)
        )

    def consumed_before(self, day: date) -> FileLog:
        """Return a view of the log whose stream skips listing the directories before ``day``.

        The stream must already have consumed everything appended before that day. Externally written Parquet
        data has no daily directories, so it is listed in full.
        """
        names = (
            [self.path]
            if files.is_file(self.spark, self.path)
            else files.list_children(self.spark, self.path)
        )
        pruned_log = copy(self)
        if all(name.startswith(_DAY_PREFIX) for name in names):
            pruned_log._streamed = (
                f"{self.path}/{_DAY_PREFIX}{files.glob_numbers_from(f'{day:%Y%m%d}')}"
            )
            pruned_log._max_age = _MAX_APPEND_DURATION
        return pruned_log

    def stream(self) -> DataFrame:
        """Stream the log from its earliest records."""
        build_reader = partial(
            files.stream_reader, self.spark, LOG_RECORDS_SCHEMA, self._batch_bytes
        )
        records_df = build_reader(self._max_age).parquet(self._streamed)
        return (
            records_df.union(build_reader().parquet(files.to_exact_glob(self._seed)))
            if self._seed
            else records_df
        )

    def subscribe(self, start: StartPosition, checkpoint: str) -> Subscription:
        """Create a subscription. File streams can't seek, so each batch is filtered by the saved starting offsets."""
        if start is None:
            return Subscription(self.stream())
        offsets_dir = f"{checkpoint}/start_offsets"
        if start == END:
            return Subscription(
                self.stream(),
                build_latest_offset_filter(self.spark, self.read, offsets_dir),
            )
        return Subscription(
            self.stream(),
            build_timestamp_offset_filter(self.spark, self.read, offsets_dir, start),
        )

    def backlog(self, since: datetime) -> DataFrame:
        """Stream only the records logged at or after ``since``. The filter is pushed down to the scan."""
        return self.stream().where(F.col("logged_at") >= F.lit(since))

    def append(self, lines: DataFrame, batch: MicroBatch | None = None) -> None:
        """Atomically append each row's ``line``. The append is idempotent for a given streaming ``batch``.

        ``logged_at`` is set to ``received_at`` if that column is present, otherwise to the current time.
        """
        append_name = (
            f"job-{uuid.uuid4().hex}" if batch is None else f"stream-{batch.label}"
        )
        if files.glob_exists(self.spark, f"{self.path}/{_DAY_PREFIX}*/{append_name}"):
            return
        partition, offset = self._positions(lines)
        records_df = lines.select(
            partition.alias("log_partition"),
            offset.alias("log_offset"),
            (
                F.col("received_at")
                if "received_at" in lines.columns
                else F.current_timestamp()
            ).alias("logged_at"),
            F.lit(self.topic).alias("topic"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("line").alias("msg_value"),
            *(name for name in _HEADERS_SCHEMA.fieldNames() if name in lines.columns),
        )
        staging_path = files.write_draft(
            records_df.write, beside=f"{self.path}/{append_name}"
        )
        # Resolve the date at commit time, so a slow append can't land in a directory that consumers no longer list.
        files.commit(
            self.spark,
            staging_path,
            f"{self.path}/{_DAY_PREFIX}{today():%Y%m%d}/{append_name}",
        )

    def _positions(self, lines: DataFrame) -> tuple[Column, Column]:
        """Return expressions for each line's log partition and offset.

        The live feed uses ``line_id`` as the offset, which preserves feed order without a sort, regardless
        of batch boundaries. For other input, each task writes one log partition, with offsets that increase
        across appends. Sorted input therefore keeps its order.
        """
        if "line_id" in lines.columns:
            return F.lit(FEED_PARTITION), F.col("line_id")
        row_index = F.pmod(F.monotonically_increasing_id(), F.lit(1 << _ROW_BITS))
        return F.spark_partition_id(), row_index + (
            self._claim_append_number() << _ROW_BITS
        )

    def _claim_append_number(self) -> int:
        """Claim the next append number, starting high enough that new offsets exceed the log's initial offsets."""
        base_path = f"{self.path}/_appends/base"
        if not files.exists(self.spark, base_path):
            records_df = self.read().where(F.col("log_partition") != FEED_PARTITION)
            max_offset = (
                records_df.agg(F.max("log_offset")).first()[0]
                if records_df.inputFiles()
                else None
            )
            files.remember(
                self.spark,
                base_path,
                str(-1 if max_offset is None else max(max_offset >> _ROW_BITS, -1)),
            )
        return int(
            files.remember(self.spark, base_path, None)
        ) + files.claim_sequence_number(self.spark, f"{self.path}/_appends/")
