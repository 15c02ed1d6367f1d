"""Feed ingestion reports: runs, replays, connections, unlogged lines and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import ACTIVITY, POST_FIELDS, field, is_post
from postflow.functions.instants import MINUTE_MS, format_minute, bucket_index
from postflow.functions.text import sha256_digest, is_not_keepalive
from postflow.metrics import log_metrics
from postflow.operators.joins import broadcast_if_small
from postflow.operators.keyed import semi_join
from postflow.operators.parsing import parse_activity
from postflow.operators.runs import get_ingest_runs, get_replay_periods
from postflow.operators.spans import find_gaps
from postflow.operators.unpack import explode_lines, unpack_and_repartition
from postflow.sources.feed import BACKFILL_SECONDS


def summarize_ingest_runs(job_runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each ingest run's mode and logged record and byte counts. ``records`` must include ``run_id``."""
    run_totals = records.groupBy("run_id").agg(
        F.count("*").alias("n_records"),
        F.sum(F.octet_length("msg_value")).alias("n_bytes"),
    )
    runs = get_ingest_runs(job_runs).select("run_id", "mode")
    return runs.join(run_totals, "run_id", "left").fillna(0, ["n_records", "n_bytes"])


def summarize_replay_files(replay_files: DataFrame) -> DataFrame:
    """Report whether each replay file is usable and, if so, its size, line and post counts, and post time range."""
    lines = unpack_and_repartition(replay_files).select(
        "file_id", "n_bytes", F.explode_outer("lines").alias("line")
    )
    payloads = lines.withColumn("payload", F.nullif("line", F.lit("")))
    is_usable = F.isnotnull("n_bytes")
    post_time = F.when(is_post(), field("timestamp_ms"))
    return (
        parse_activity(payloads, "payload", POST_FIELDS)
        .groupBy("file_id", is_usable.alias("usable"), "n_bytes")
        .agg(
            F.when(is_usable, F.count("line")).alias("n_lines"),
            F.when(is_usable, F.count_if(~is_not_keepalive("line"))).alias("n_empty"),
            F.when(is_usable, F.count(post_time)).alias("n_posts"),
            F.min(post_time).alias("min_ms"),
            F.max(post_time).alias("max_ms"),
        )
    )


def get_posts_in_replay_periods(
    job_runs: DataFrame, replay_files: DataFrame
) -> DataFrame:
    """Return each replay's posts within its requested period ``[from_ms, to_ms)``, with delivery counts.

    Runs with an invalid period are logged and skipped without decompressing their files.
    """
    periods = get_replay_periods(job_runs)
    for run in (
        periods.where("NOT valid")
        .select("run_id", "from_date", "to_date")
        .toLocalIterator()
    ):
        log_metrics("invalid_replay_period", **run.asDict())
    valid_periods = broadcast_if_small(
        periods.where("valid").select("run_id", "from_ms", "to_ms")
    )
    lines = explode_lines(
        unpack_and_repartition(semi_join(replay_files, valid_periods, ["run_id"]))
    ).where(is_not_keepalive("line"))
    return (
        parse_activity(lines, "line", POST_FIELDS)
        .where(is_post())
        .groupBy(
            "run_id",
            field("id").alias("id"),
            field("timestamp_ms").alias("timestamp_ms"),
        )
        .agg(F.count("*").alias("n_copies"))
        .join(valid_periods, "run_id")
        .where("from_ms <= timestamp_ms AND timestamp_ms < to_ms")
        .drop("from_ms", "to_ms")
    )


def find_unlogged_lines(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Return lines received more often than they were logged. Only digests are shuffled on the log side."""
    received = feed.where(is_not_keepalive("line")).select(
        sha256_digest("line").alias("digest"), "line", "received_at"
    )
    logged = records.where(is_not_keepalive("msg_value")).select(
        sha256_digest("msg_value").alias("digest")
    )
    return (
        received.unionByName(logged, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.any_value("line", True).alias("line"),
            F.count("line").alias("n_received"),
            F.count_if(F.isnull("line")).alias("n_logged"),
            F.min("received_at").alias("first_received_at"),
        )
        .where("n_received > n_logged")
        .drop("digest")
    )


def build_connection_summaries(feed: DataFrame) -> DataFrame:
    """Summarize each connection's time range, message counts by type and feed notices.

    A ``limit`` notice carries the cumulative number of posts withheld since the connection opened,
    so ``n_withheld`` takes the maximum. ``last_error`` usually gives the disconnect reason.
    """
    payloads = feed.withColumn("line", F.when(is_not_keepalive("line"), F.col("line")))
    error_line_id = F.when(F.isnotnull(field("error")), F.col("line_id"))
    return (
        parse_activity(
            payloads,
            "line",
            (*POST_FIELDS, "deleted_id", "withheld", "warning", "error"),
        )
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("line")).alias("n_keep_alives"),
            F.count_if(F.isnotnull("line") & F.isnull(ACTIVITY)).alias("n_broken"),
            F.count_if(is_post()).alias("n_posts"),
            F.count(field("deleted_id")).alias("n_deletes"),
            F.zeroifnull(F.max(field("withheld"))).alias("n_withheld"),
            F.count(field("warning")).alias("n_warnings"),
            F.max_by(field("error"), error_line_id).alias("last_error"),
        )
    )


def find_feed_outages(
    feed: DataFrame, gap_threshold_seconds: int = BACKFILL_SECONDS
) -> DataFrame:
    """Return outages too long for the feed's built-in backfill, with minute-aligned ranges to request as replays.

    Any row on any connection counts as activity, including keep-alives.
    """
    gaps = find_gaps(
        feed.select(F.unix_micros("received_at").alias("us")),
        gap_threshold_seconds * 1_000_000,
    )
    minute_us = MINUTE_MS * 1000
    return gaps.select(
        F.timestamp_micros("lo").alias("silent_from"),
        F.timestamp_micros("hi").alias("silent_to"),
        format_minute(bucket_index(F.col("lo"), 1000)).alias("from_date"),
        format_minute(bucket_index(F.col("hi") + (minute_us - 1), 1000)).alias(
            "to_date"
        ),
    )
