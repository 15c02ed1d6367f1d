"""Derive ingest modes, replay periods and consumer downtime from the job run history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.instants import DAY_MS, EPOCH, parse_minute, bucket_index
from postflow.operators.joins import skew_aware_join
from postflow.operators.lineage import materialize
from postflow.operators.spans import MAX_PUSHED_RANGES, any_of

LIVE_MODE = "live"
REPLAY = "replay"

_CONSUMER_JOB = "persist"
# Sentinels for an unbounded start and end, in epoch microseconds.
_MIN_TIMESTAMP_US = -(1 << 60)
_MAX_TIMESTAMP_US = 1 << 60
_DAY_US = DAY_MS * 1000


def resolve_ingest_mode(stream_type: str | None) -> str:
    """Return ``replay`` if ``stream_type`` matches it (ASCII case-insensitive, untrimmed), otherwise ``live``."""
    return (
        REPLAY
        if stream_type is not None and stream_type.lower() == REPLAY
        else LIVE_MODE
    )


def get_ingest_runs(job_runs: DataFrame) -> DataFrame:
    """Return the ingest runs with a ``mode`` column, using the same rule as ``resolve_ingest_mode``."""
    mode = F.when(F.col("stream_type").rlike(rf"(?i)\A{REPLAY}\z"), REPLAY).otherwise(
        LIVE_MODE
    )
    return job_runs.where(F.col("job") == "ingest").withColumn("mode", mode)


def get_replay_periods(job_runs: DataFrame) -> DataFrame:
    """Return the replay runs with ``from_ms``, ``to_ms`` and ``valid`` (true if both parse as valid minutes)."""
    return (
        get_ingest_runs(job_runs)
        .where(F.col("mode") == REPLAY)
        .withColumns(
            {
                "from_ms": parse_minute(F.col("from_date")),
                "to_ms": parse_minute(F.col("to_date")),
            }
        )
        .withColumn("valid", F.isnotnull("from_ms") & F.isnotnull("to_ms"))
    )


def get_last_consumer_stop(job_runs: DataFrame) -> datetime | None:
    """Return the persist job's latest stop time, or None if it has never stopped."""
    stopped_us = (
        _get_consumer_runs(job_runs).agg(F.unix_micros(F.max("stopped_at"))).first()[0]
    )
    return None if stopped_us is None else EPOCH + timedelta(microseconds=stopped_us)


def find_consumer_downtime(job_runs: DataFrame) -> DataFrame:
    """Return the intervals ``[lo, hi)``, in epoch microseconds, during which no persist job was running.

    An interval ends when a run starts after all earlier runs have stopped. The history has one row per
    run regardless of data volume, so it is small enough to sort in a single window partition.
    """
    uptime = _get_consumer_runs(job_runs).select(
        "job",
        F.unix_micros("started_at").alias("start"),
        F.coalesce(F.unix_micros("stopped_at"), F.lit(_MAX_TIMESTAMP_US)).alias("stop"),
    )
    sentinel_runs = job_runs.sparkSession.sql(
        "VALUES (:job, :dawn, :dawn), (:job, :dusk, :dusk)",
        {"job": _CONSUMER_JOB, "dawn": _MIN_TIMESTAMP_US, "dusk": _MAX_TIMESTAMP_US},
    )
    preceding_window = (
        Window.partitionBy("job")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = uptime.where("start < stop").union(sentinel_runs)
    return runs.select(
        F.max("stop").over(preceding_window).alias("lo"), F.col("start").alias("hi")
    ).where("lo < hi")


def filter_logged_during(records: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter to records whose ``logged_at`` is in one of the disjoint spans from ``find_consumer_downtime``.

    Uses predicate pushdown when there are few spans, otherwise a range join bucketed by day.
    """
    logged_at = F.col("logged_at")
    collected_spans = spans.take(MAX_PUSHED_RANGES + 1)
    if len(collected_spans) <= MAX_PUSHED_RANGES:
        bounds = [
            (F.timestamp_micros(F.lit(span.lo)), F.timestamp_micros(F.lit(span.hi)))
            for span in collected_spans
        ]
        return records.where(
            any_of([(logged_at >= lo) & (logged_at < hi) for lo, hi in bounds])
        )

    logged_us = F.unix_micros(logged_at)
    first_us, last_us = records.agg(F.min(logged_us), F.max(logged_us)).first()
    if first_us is None:
        return records
    first_day = bucket_index(F.greatest("lo", F.lit(first_us)), _DAY_US)
    last_day = bucket_index(F.least("hi", F.lit(last_us)), _DAY_US)
    spans_by_day = spans.where(first_day <= last_day).withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    candidates = skew_aware_join(
        records.withColumn("day", bucket_index(logged_us, _DAY_US)),
        materialize(spans_by_day),
        "day",
    )
    return candidates.where(
        (logged_us >= F.col("lo")) & (logged_us < F.col("hi"))
    ).select(*records.columns)


def _get_consumer_runs(job_runs: DataFrame) -> DataFrame:
    return job_runs.where(F.col("job") == _CONSUMER_JOB)
