"""Running aggregates over all deliveries, kept in Spark's state store and upserted as they change.

No watermark is set, because replayed data can be days late and must still be counted. State grows with
the number of authors and with elapsed time, not with the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.activity import (
    TIME_FIELDS,
    in_range,
    is_non_reply,
    may_have_timestamp,
)
from postflow.metrics import log_metrics
from postflow.operators.lineage import cached
from postflow.operators.parsing import parse_activity, extract_post_deliveries
from postflow.schemas import (
    ARRIVAL_ORDER,
    LONG,
    STRING,
    TIMESTAMP,
    TableLayout,
    partition_by_epoch_day,
    partition_by_hash,
    columns,
)
from postflow.sources.interfaces import MicroBatch, Store
from postflow.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    StreamSettings,
    start_foreach_batch,
    start_update_stream,
)

STAGE_COUNTS_LAYOUT = TableLayout(
    columns(batch_start=TIMESTAMP, n_records=LONG, n_in_range=LONG, n_non_replies=LONG),
    ("batch_start",),
    partition_by_epoch_day("unix_millis(batch_start)"),
)
AUTHORS_LAYOUT = TableLayout(
    columns(
        user_id=LONG,
        screen_name=STRING,
        location=STRING,
        followers_count=LONG,
        first_ms=LONG,
        last_ms=LONG,
    ),
    ("user_id",),
    partition_by_hash("user_id", 32),
)


def compute_stage_counts(
    records: DataFrame,
    start_ms: int,
    end_ms: int,
    window_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Count all records, those with a post time strictly in range, and non-replies per tumbling window of log time."""
    return (
        parse_activity(records, "msg_value", TIME_FIELDS)
        .groupBy(
            F.window("logged_at", f"{window_seconds} seconds")["start"].alias(
                "batch_start"
            )
        )
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(
                may_have_timestamp("msg_value") & in_range(start_ms, end_ms)
            ).alias("n_in_range"),
            F.count_if(is_non_reply()).alias("n_non_replies"),
        )
    )


def author_profiles(records: DataFrame) -> DataFrame:
    """Return each author's latest profile by post time, so that late-arriving older posts can't overwrite it."""
    posts = extract_post_deliveries(
        records, "user_id", "location", "followers_count"
    ).where(F.isnotnull("user_id"))
    profile = F.struct(
        "timestamp_ms", *ARRIVAL_ORDER, "screen_name", "location", "followers_count"
    )
    return (
        posts.groupBy("user_id")
        .agg(F.max(profile).alias("newest"), F.min("timestamp_ms").alias("first_ms"))
        .select(
            "user_id",
            "newest.screen_name",
            "newest.location",
            "newest.followers_count",
            "first_ms",
            F.col("newest.timestamp_ms").alias("last_ms"),
        )
    )


def maintain_aggregate(
    aggregate_df: DataFrame, target: Store, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``target`` on each micro-batch.

    Stage counts grow by only a few thousand rows a day, so their state stays on the heap. Other state is kept on disk.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            # Force evaluation: Spark commits state only if the batch is computed, and the target may skip a retried write.
            n_changed = batch_df.count()
            log_metrics("aggregate", batch=batch.number, n_changed=n_changed)
            if n_changed:
                target.upsert(batch_df, batch)

    if target.layout == STAGE_COUNTS_LAYOUT:
        return start_foreach_batch(
            aggregate_df, write_batch, settings, output_mode="update"
        )
    return start_update_stream(aggregate_df, write_batch, settings)
