"""Ingest the feed into the message log unparsed, so that a parsing bug can't cause data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import is_not_keepalive
from postflow.jobs.validate import handle_rejects
from postflow.metrics import count_where, log_metrics
from postflow.operators.joins import broadcast_if_small
from postflow.operators.lineage import cached
from postflow.operators.runs import (
    LIVE_MODE,
    REPLAY,
    get_ingest_runs,
    resolve_ingest_mode,
)
from postflow.operators.unpack import explode_lines, unpack_files, get_invalid_files
from postflow.sources.feed import LandingZone
from postflow.sources.interfaces import MicroBatch, MessageLog, Store
from postflow.streaming.runner import StreamSettings, start_foreach_batch


def ingest(
    source: LandingZone,
    stream_type: str | None,
    log: MessageLog,
    quarantine: Store | None,
    settings: StreamSettings,
) -> StreamingQuery:
    """Ingest ``source`` in replay mode if ``stream_type`` selects it, and in live mode otherwise."""
    if resolve_ingest_mode(stream_type) == REPLAY:
        return ingest_replay(source.replay_files(), log, quarantine, settings)
    return ingest_live(source.live_lines(), log, settings)


def ingest_live(
    feed: DataFrame, log: MessageLog, settings: StreamSettings
) -> StreamingQuery:
    """Append the live feed's lines to the log, filtering out keep-alives."""
    return start_foreach_batch(
        feed.where(is_not_keepalive("line")), log.append, settings
    )


def ingest_replay(
    replay_files: DataFrame,
    log: MessageLog,
    quarantine: Store | None,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append lines from replay files to the log, quarantine invalid files, and stop once all files are read."""
    bounded_settings = settings.bounded()
    return start_foreach_batch(
        replay_files,
        lambda batch_df, batch: append_replay(batch_df, log, quarantine, batch),
        bounded_settings,
    )


def append_replay(
    replay_files: DataFrame,
    log: MessageLog,
    quarantine: Store | None,
    batch: MicroBatch | None = None,
) -> None:
    """Append replay file lines in one write, timestamped with their fetch time. Sorted files keep their order."""
    with cached(unpack_files(replay_files)) as chunks:
        counts = count_where(
            chunks, n_usable=F.col("first_line") == 0, n_unusable=F.isnotnull("reason")
        )
        log_metrics("ingest_replay", batch=batch and batch.number, **counts)
        if counts["n_unusable"]:
            handle_rejects(get_invalid_files(chunks), quarantine, batch)
        if counts["n_usable"]:
            lines = explode_lines(chunks).where(is_not_keepalive("line"))
            log.append(lines.withColumnRenamed("fetched_at", "received_at"), batch)


def ingest_all_runs(
    job_runs: DataFrame,
    feed: DataFrame,
    replay_files: DataFrame,
    log: MessageLog,
    quarantine: Store | None,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Ingest each run's live lines or replay files, depending on the run's mode.

    Two streams handle any number of runs. Rows without a matching run of the same mode are dropped.
    """
    runs = get_ingest_runs(job_runs)
    n_runs = runs.count()

    def filter_by_mode(df: DataFrame, mode: str) -> DataFrame:
        run_ids = runs.where(F.col("mode") == mode).select("run_id")
        return df.join(broadcast_if_small(run_ids, n_runs), "run_id", "left_semi")

    return [
        ingest_live(filter_by_mode(feed, LIVE_MODE), log, settings.child(LIVE_MODE)),
        ingest_replay(
            filter_by_mode(replay_files, REPLAY),
            log,
            quarantine,
            settings.child(REPLAY),
        ),
    ]
