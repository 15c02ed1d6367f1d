"""Configure and run streaming queries that write through ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.sources import files
from postflow.sources import log as file_log
from postflow.sources.interfaces import END, MicroBatch, MessageLog, StartPosition

DEFAULT_INTERVAL_SECONDS = 10
_EARLIEST = "earliest"
_ONE_DAY = timedelta(days=1)

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger settings for a streaming query.

    A stream triggers a batch every ``interval_seconds`` until it is stopped. With ``until_caught_up`` it
    processes all available data and terminates. In both modes, restarting with the same ``checkpoint``
    resumes where it stopped.
    """

    checkpoint: str
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    until_caught_up: bool = False

    def bounded(self) -> StreamSettings:
        """Return a copy for a stream that terminates once it has caught up."""
        return replace(self, until_caught_up=True)

    def child(self, name: str) -> StreamSettings:
        """Return a copy with its own checkpoint subdirectory, for one of several streams."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint and trigger."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds")

    def first_start(self, spark: SparkSession, start: StartPosition) -> StartPosition:
        """Return the start position persisted on this checkpoint's first use, so that a restart can't change it."""
        saved_start = files.remember(
            spark, f"{self.checkpoint}/start_time", str(start or _EARLIEST)
        )
        return (
            None
            if saved_start == _EARLIEST
            else END if saved_start == END else datetime.fromisoformat(saved_start)
        )


def start_foreach_batch(
    stream: DataFrame,
    write_fn: Callable[[DataFrame, MicroBatch], object],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_fn`` for each micro-batch. A failed batch is retried with the same ``MicroBatch``."""
    # The query id is stable for the lifetime of the checkpoint, but is only available once the query starts.
    query_id_future: Future[str] = Future()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Posts are all distinct, so compressing a cached batch only adds overhead. The setting applies only
        # to the stream's cloned session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        write_fn(batch_df, MicroBatch(query_id_future.result(), batch_id))

    query = (
        settings.writer(stream)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .start()
    )
    query_id_future.set_result(str(query.id))
    return query


def start_update_stream(
    aggregate_df: DataFrame,
    write_fn: Callable[[DataFrame, MicroBatch], object],
    settings: StreamSettings,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode. ``write_fn`` must evaluate every row it receives.

    State is stored in RocksDB unless the session is configured otherwise. A query copies the session config at
    startup, so the config is only changed while the query starts.
    """
    conf = aggregate_df.sparkSession.conf
    with _QUERY_START_LOCK:
        unset_keys = [key for key in _ROCKSDB_STATE_CONF if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _ROCKSDB_STATE_CONF[key])
            return start_foreach_batch(
                aggregate_df, write_fn, settings, output_mode="update"
            )
        finally:
            for key in unset_keys:
                conf.unset(key)


def consume(
    log: MessageLog,
    start_query: Callable[[MessageLog, StreamSettings], StreamingQuery],
    settings: StreamSettings,
) -> None:
    """Run a consumer until it terminates. For a ``FileLog``, keep file listings bounded as the log grows.

    After catching up on a ``FileLog``, the consumer records the date and from then on lists only appends since the day
    before, to allow for clock skew. A long-running consumer repeats this daily.
    """
    if not isinstance(log, file_log.FileLog):
        start_query(log, settings).awaitTermination()
        return
    marker_dir = f"{settings.checkpoint}/caught_up"

    def get_pruned_log() -> MessageLog:
        caught_up_days = files.list_children(log.spark, marker_dir)
        return (
            log.consumed_before(date.fromisoformat(caught_up_days[-1]) - _ONE_DAY)
            if caught_up_days
            else log
        )

    while True:
        day = file_log.today()
        start_query(get_pruned_log(), settings.bounded()).awaitTermination()
        files.remember(log.spark, f"{marker_dir}/{day}", "")
        if settings.until_caught_up:
            return
        query = start_query(get_pruned_log(), settings)
        if query.awaitTermination(_ONE_DAY.total_seconds()):
            return
        query.stop()


def await_all(queries: list[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in queries:
            query.stop()
