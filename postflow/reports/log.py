"""Message log reports: partition health, redeliveries, delivery lag and time range queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import field, in_range, may_be_in_range
from postflow.functions.instants import HOUR_MS, bucket_index, utc_day
from postflow.functions.text import sha256_digest
from postflow.operators.joins import skew_aware_join
from postflow.operators.lineage import materialize_with_metrics
from postflow.operators.parsing import parse_activity, extract_post_deliveries
from postflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

_OFFSETS_PER_WORD = 62
_PERCENTILE_ACCURACY = 10_000


def filter_records_by_time_range(
    records: DataFrame, lo_ms: int, hi_ms: int
) -> DataFrame:
    """Return raw records, including replies, whose top-level ``timestamp_ms`` is strictly between the bounds."""
    parsed = parse_activity(
        records.where(may_be_in_range("msg_value", lo_ms, hi_ms)),
        "msg_value",
        ["timestamp_ms"],
    )
    return parsed.where(in_range(lo_ms, hi_ms)).select(
        *POSITION_COLUMNS, field("timestamp_ms"), "msg_value"
    )


def find_redeliveries(records: DataFrame) -> DataFrame:
    """Return posts that appear in the log more than once.

    ``ends_differ`` flags posts whose first and last payloads differ, which makes the two stores inconsistent.
    """
    posts = extract_post_deliveries(records).select(
        "id",
        *ARRIVAL_ORDER,
        bucket_index(F.col("timestamp_ms"), HOUR_MS).alias("hour"),
        sha256_digest("msg_value").alias("digest"),
    )
    posts, metrics = materialize_with_metrics(posts, n=F.count("*"))
    # Each distinct aggregate duplicates its input rows, so filter out single-delivery posts first.
    duplicate_ids = posts.groupBy("id").count().where("count > 1").select("id")
    delivery = F.struct(*ARRIVAL_ORDER, "digest")
    first_delivery = F.min(delivery)
    last_delivery = F.max(delivery)
    return (
        skew_aware_join(posts, duplicate_ids, "id", n_entries=metrics["n"] // 2)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct("digest").alias("n_texts"),
            F.count_distinct("log_partition").alias("n_partitions"),
            F.count_distinct("hour").alias("n_row_keys"),
            first_delivery["logged_at"].alias("first_logged_at"),
            last_delivery["logged_at"].alias("last_logged_at"),
            (first_delivery["digest"] != last_delivery["digest"]).alias("ends_differ"),
        )
    )


def compute_partition_health(
    records: DataFrame, consumed_until: datetime | None
) -> DataFrame:
    """Report each partition's retained offsets, offset gaps, and backlog logged at or after ``consumed_until``.

    Sorting a partition's offsets would force it into a single task. Instead, a regular aggregation packs them
    into 64-bit bitmap words, where a contiguous range starts at each set bit whose next lower bit is clear.
    Bit 0 repeats the last offset of the previous word, so ranges continue across word boundaries.
    """
    word_index = bucket_index(F.col("log_offset"), _OFFSETS_PER_WORD)
    bit_index = (F.pmod("log_offset", F.lit(_OFFSETS_PER_WORD)) + 1).cast("int")
    offset_bit = F.struct(word_index.alias("word"), bit_index.alias("bit"))
    carry_bit = F.struct((word_index + 1).alias("word"), F.lit(0).alias("bit"))
    bit_positions = F.when(
        bit_index == _OFFSETS_PER_WORD, F.array(offset_bit, carry_bit)
    ).otherwise(F.array(offset_bit))
    is_offset_bit = F.col("bit") > 0
    is_backlog = (
        F.lit(True)
        if consumed_until is None
        else F.col("logged_at") >= F.lit(consumed_until)
    )
    bitmap_words = (
        records.select(*ARRIVAL_ORDER, F.inline(bit_positions))
        .groupBy("log_partition", "word")
        .agg(
            F.expr("bit_or(shiftleft(1L, bit)) AS bits"),
            F.min("log_offset").alias("lowest"),
            F.max("log_offset").alias("highest"),
            F.count_if(is_offset_bit).alias("held"),
            F.min("logged_at").alias("oldest"),
            F.count_if(is_offset_bit & is_backlog).alias("waiting"),
            F.min(F.when(is_backlog, F.col("log_offset"))).alias("lowest_waiting"),
        )
    )
    return bitmap_words.groupBy("log_partition").agg(
        F.min("lowest").alias("first_offset"),
        F.max("highest").alias("last_offset"),
        F.sum("held").alias("n_records"),
        F.expr(
            "sum(bit_count(shiftright(bits & ~shiftleft(bits, 1), 1))) - 1 AS n_gaps"
        ),
        (F.max("highest") - F.min("lowest") - F.sum("held") + 1).alias("n_skipped"),
        F.min("oldest").alias("oldest_at"),
        F.sum("waiting").alias("n_backlog"),
        F.min("lowest_waiting").alias("resume_offset"),
    )


def compute_delivery_lag(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the lag between post time and log time, per UTC log date.

    Each percentile is a lag observed that day, with a relative rank error of about 1/10,000.
    """
    logged_ms = F.unix_millis("logged_at")
    fractions = [percentile / 100 for percentile in percentiles]
    lag_percentiles = F.percentile_approx(
        logged_ms - F.col("timestamp_ms"), fractions, _PERCENTILE_ACCURACY
    )
    deliveries_by_day = extract_post_deliveries(records).groupBy(
        utc_day(logged_ms).alias("day")
    )
    summaries = deliveries_by_day.agg(
        F.lit(list(percentiles)).alias("percent"),
        F.count("*").alias("n_lags"),
        lag_percentiles.alias("lag_ms"),
    )
    exploded = summaries.select(
        "day", "n_lags", F.inline(F.arrays_zip("percent", "lag_ms"))
    )
    return exploded.select("day", "percent", "n_lags", "lag_ms")
