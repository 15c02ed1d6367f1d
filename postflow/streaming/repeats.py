"""Ingest the live feed, dropping the duplicate posts that it redelivers after each reconnect."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.activity import POST_FIELDS, field, is_post
from postflow.functions.instants import bucket_index
from postflow.functions.text import is_not_keepalive
from postflow.metrics import log_metrics
from postflow.operators.joins import broadcast_if_small
from postflow.operators.keyed import anti_join
from postflow.operators.lineage import cached, materialize_with_metrics
from postflow.operators.parsing import parse_activity
from postflow.operators.spans import any_of, compute_covering_ranges
from postflow.sources.feed import BACKFILL_SECONDS, ParquetLandingZone
from postflow.sources.interfaces import MicroBatch, MessageLog
from postflow.streaming.runner import StreamSettings, start_foreach_batch

DEFAULT_LANDING_SECONDS = 60
_SECOND_US = 1_000_000
_DAY_US = 86_400 * _SECOND_US


def ingest_deduplicated(
    feed: ParquetLandingZone,
    log: MessageLog,
    settings: StreamSettings,
    window_seconds: int = BACKFILL_SECONDS,
    landing_delay_seconds: float = DEFAULT_LANDING_SECONDS,
) -> StreamingQuery:
    """Append the feed's lines to the log, dropping posts whose id was seen within the preceding ``window_seconds``.

    Each batch is deduplicated against all landed lines in its time range and the lookback window, whichever batch they
    belong to, so batch boundaries and restarts don't affect the result. Because connections overlap and the log is
    append-only, a batch is delayed until it is ``landing_delay_seconds`` old, the longest a line may take to land.
    """
    window_us = window_seconds * _SECOND_US

    def write_batch(lines: DataFrame, batch: MicroBatch) -> None:
        with cached(_with_post_id(lines)) as lines_with_id:
            batch_occurrences = _get_post_occurrences(lines_with_id)
            time_ranges = compute_covering_ranges(
                batch_occurrences.select("received_us"), _DAY_US
            )
            if time_ranges:
                age_seconds = time.time() - time_ranges[-1][1] / _SECOND_US
                time.sleep(max(0, landing_delay_seconds - max(0, age_seconds)))
            bounds = (
                map(F.timestamp_micros, (F.lit(start_us - window_us), F.lit(end_us)))
                for start_us, end_us in time_ranges
            )
            lookback_df = feed.landed_lines().where(
                any_of([F.col("received_at").between(*pair) for pair in bounds])
            )
            first_occurrences = _get_first_occurrences_after_gap(
                _get_post_occurrences(_with_post_id(lookback_df)), window_us
            )
            duplicates = anti_join(
                batch_occurrences.select("line_id"), first_occurrences, ["line_id"]
            )
            duplicates, metrics = materialize_with_metrics(
                duplicates, n_repeats=F.count("*")
            )
            log_metrics("drop_repeats", batch=batch.number, **metrics)
            log.append(
                anti_join(
                    lines_with_id,
                    broadcast_if_small(duplicates, metrics["n_repeats"]),
                    ["line_id"],
                ),
                batch,
            )

    return start_foreach_batch(
        feed.live_lines().where(is_not_keepalive("line")), write_batch, settings
    )


def _with_post_id(lines: DataFrame) -> DataFrame:
    return parse_activity(lines, "line", POST_FIELDS).select(
        *lines.columns, F.when(is_post(), field("id")).alias("post_id")
    )


def _get_post_occurrences(lines_with_id: DataFrame) -> DataFrame:
    posts = lines_with_id.where(F.isnotnull("post_id"))
    return posts.select(
        "post_id", F.unix_micros("received_at").alias("received_us"), "line_id"
    )


def _get_first_occurrences_after_gap(
    occurrences: DataFrame, window_us: int
) -> DataFrame:
    """Return the ``line_id`` of each occurrence whose post was not seen in the preceding window.

    Only the first occurrence in a window-sized time bucket can qualify, so a heavily duplicated
    post is pre-aggregated to one row per bucket before sorting.
    """
    buckets = occurrences.groupBy(
        "post_id", bucket_index(F.col("received_us"), window_us)
    ).agg(
        F.min(F.struct("received_us", "line_id")).alias("first"),
        F.max("received_us").alias("last_us"),
    )
    gap_us = F.col("first.received_us") - F.lag("last_us").over(
        Window.partitionBy("post_id").orderBy("last_us")
    )
    is_after_gap = F.coalesce(gap_us > window_us, F.lit(True))
    return (
        buckets.withColumn("passes", is_after_gap)
        .where("passes")
        .select("first.line_id")
    )
