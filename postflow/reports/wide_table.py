"""Query, profile and audit the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import (
    TIME_FIELDS,
    field,
    in_range,
    is_non_reply,
    is_reply,
)
from postflow.functions.instants import from_epoch_ms, key_before
from postflow.functions.json_values import may_have_field
from postflow.operators.audit import audit_rows
from postflow.operators.keyed import semi_join
from postflow.operators.parsing import parse_activity, parse_entities
from postflow.schemas import COUNT_COLUMNS, DAY_KEY, HOUR_KEY, ROW_KEY


def filter_rows_by_time_range(
    wide_rows: DataFrame, lo_ms: int, hi_ms: int
) -> DataFrame:
    """Return rows with ``lo_ms < timestamp_ms < hi_ms``, adding ``timestamp_ms`` as a column.

    The exact timestamp is only in the raw payload, so rows are first filtered by hour key.
    This prunes partitions and row groups, and can exclude rows stored under the wrong hour.
    """
    first_hour, last_hour = (
        from_epoch_ms(ms).timetuple()[: len(HOUR_KEY)] for ms in (lo_ms + 1, hi_ms - 1)
    )
    candidates = wide_rows.where(
        ~key_before(HOUR_KEY, first_hour)
        & key_before(HOUR_KEY, last_hour, inclusive=True)
    )
    parsed = parse_activity(candidates, "raw_tweet", ["timestamp_ms"])
    return parsed.where(in_range(lo_ms, hi_ms)).select(
        *wide_rows.columns, field("timestamp_ms")
    )


def find_row_defects(wide_rows: DataFrame) -> DataFrame:
    """Return one row per stored row and ``defect``, covering the ``audit_rows`` checks and ``repeated_id``."""
    row_defects = audit_rows(wide_rows).select(
        *ROW_KEY, F.explode("defects").alias("defect")
    )
    duplicate_ids = wide_rows.groupBy("id").count().where("count > 1")
    return row_defects.union(
        semi_join(wide_rows.select(*ROW_KEY), duplicate_ids, ["id"]).select(
            "*", F.lit("repeated_id")
        )
    )


def reconcile_migration_counts(wide_rows: DataFrame) -> DataFrame:
    """Count the rows that the by-time migration drops, rejects, merges or writes, per stored day.

    ``n_counts_reset`` is the number of written rows that lose a nonzero engagement count.
    """
    timestamp = F.when(is_non_reply(), field("timestamp_ms"))
    has_counts = F.greatest(*(F.col(name) != 0 for name in COUNT_COLUMNS))
    target_keys = (
        parse_activity(wide_rows, "raw_tweet", TIME_FIELDS)
        .groupBy(*DAY_KEY, timestamp.alias("timestamp"), "id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_reply()).alias("replies"),
            F.max_by(has_counts, "hour").alias("has_counts"),
        )
    )
    is_written = F.isnotnull("timestamp")
    return target_keys.groupBy(*DAY_KEY).agg(
        F.sum("n").alias("n_source"),
        F.sum("replies").alias("n_replies"),
        F.sum(F.when(is_written, 0).otherwise(F.col("n") - F.col("replies"))).alias(
            "n_unusable"
        ),
        F.sum(F.when(is_written, F.col("n") - 1).otherwise(0)).alias("n_merged"),
        F.count_if(is_written).alias("n_written"),
        F.count_if(is_written & F.col("has_counts")).alias("n_counts_reset"),
    )


def profile_hours(wide_rows: DataFrame) -> DataFrame:
    """Return the row count, payload sizes, distinct handle count and most active handle for each stored hour."""
    payload_bytes = F.zeroifnull(F.octet_length("raw_tweet")).cast("bigint")
    handle_stats = wide_rows.groupBy(
        *HOUR_KEY, F.lower("tweet_handle").alias("handle")
    ).agg(
        F.count("*").alias("n"),
        F.sum(payload_bytes).alias("bytes"),
        F.max(payload_bytes).alias("largest"),
    )
    top_handle = F.min(
        F.when(F.isnotnull("handle"), F.struct(F.negative("n"), "handle", "n"))
    )
    return handle_stats.groupBy(*HOUR_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.sum("bytes").alias("raw_bytes"),
        F.max("largest").alias("max_raw_bytes"),
        F.count("handle").alias("n_handles"),
        top_handle["handle"].alias("top_handle"),
        F.zeroifnull(top_handle["n"]).alias("top_rows"),
    )


def find_hot_keys(wide_rows: DataFrame, threshold_divisor: int = 100) -> DataFrame:
    """Return the handles, hashtags and reposted ids that occur in at least ``1 / threshold_divisor`` of all rows.

    Partial aggregation makes exact counts as cheap as a sketch, since parsing dominates the cost either way.
    """
    payload = F.col("raw_tweet")
    candidates = wide_rows.withColumn(
        "repost", F.when(may_have_field(payload, "retweeted_status"), payload)
    )
    parsed = parse_entities(
        parse_activity(candidates, "repost", ["reposted_id"]), ["hashtags"]
    )
    values_by_kind = F.create_map(
        *(F.lit("handle"), F.array(F.lower("tweet_handle"))),
        *(F.lit("hashtag"), F.col("terms.hashtags")),
        *(F.lit("reposted_id"), F.array(field("reposted_id").cast("string"))),
    )
    values = parsed.select(F.explode(values_by_kind).alias("kind", "values")).select(
        "kind", F.explode("values").alias("value")
    )
    counts = values.dropna().groupBy("kind", "value").agg(F.count("*").alias("n_rows"))
    return counts.where(F.col("n_rows") * threshold_divisor >= wide_rows.count())
