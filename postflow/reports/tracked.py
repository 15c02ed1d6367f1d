"""Daily activity and engagement metrics for tracked handles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.activity import POST_FIELDS, field, is_post
from postflow.functions.instants import utc_day
from postflow.operators.joins import broadcast_if_small
from postflow.operators.keyed import semi_join
from postflow.operators.parsing import parse_activity

_FIELDS = (
    *POST_FIELDS,
    "followers_count",
    "reposted_id",
    "reposted_screen_name",
    "mentioned_handles",
)


def summarize_tracked_handles_by_day(
    documents: DataFrame, handle_meta: DataFrame
) -> DataFrame:
    """Count posts, reposts and mentions by others, and followers per tracked handle (lowercased) and UTC day.

    ``n_engaged`` counts the distinct handles that made those reposts and mentions; mentions in reposts are ignored.
    ``followers`` is the day's last non-null follower count, and ``followers_change`` is the change since the most recent
    earlier day with a count. Posts are pre-aggregated by handle pair to reduce skew from frequently mentioned handles.
    """
    posts = parse_activity(documents.select("_id", "doc"), "doc", _FIELDS).where(
        is_post()
    )
    author_handle = F.lower(field("screen_name"))
    is_repost = F.isnotnull(field("reposted_id"))
    target_handles = F.when(
        is_repost, F.array(F.lower(field("reposted_screen_name")))
    ).otherwise(field("mentioned_handles"))
    follower_snapshot = F.struct(
        field("timestamp_ms"), "_id", field("followers_count").alias("followers")
    )
    events = posts.select(
        F.explode(F.array_union(F.array(author_handle), target_handles)).alias(
            "handle_key"
        ),
        utc_day(field("timestamp_ms")).alias("day"),
        author_handle.alias("author"),
        is_repost.alias("is_repost"),
        F.when(F.isnotnull(field("followers_count")), follower_snapshot).alias(
            "figure"
        ),
    )
    author_stats = events.groupBy("handle_key", "day", "author").agg(
        F.count("*").alias("n"),
        F.count_if("is_repost").alias("n_reposts"),
        F.max("figure").alias("figure"),
    )
    daily_stats = author_stats.groupBy("handle_key", "day").agg(
        F.expr("sum(IF(author = handle_key, n, 0)) AS n_posts"),
        F.expr("sum(IF(author = handle_key, 0, n_reposts)) AS n_reposted"),
        F.expr("sum(IF(author = handle_key, 0, n - n_reposts)) AS n_mentioned"),
        F.expr("count_if(author != handle_key) AS n_engaged"),
        F.expr("max(IF(author = handle_key, figure, NULL)).followers AS followers"),
    )
    tracked_handles = broadcast_if_small(
        handle_meta.select(F.lower("tweet_handle").alias("handle_key"))
    )
    prior_days_window = (
        Window.partitionBy("handle_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_followers = F.last("followers", ignorenulls=True).over(prior_days_window)
    return semi_join(daily_stats, tracked_handles, ["handle_key"]).withColumn(
        "followers_change", F.col("followers") - previous_followers
    )
