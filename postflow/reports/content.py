"""Content reports: entities, latest posts, filter rule matches and handle metadata enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import TIME_FIELDS, field, is_non_reply
from postflow.functions.instants import utc_day
from postflow.operators.joins import skew_aware_join
from postflow.operators.keyed import last_per_key, top_n_per_key
from postflow.operators.parsing import (
    get_first_deliveries,
    parse_activity,
    parse_entities,
)
from postflow.schemas import DAY_KEY, HOUR_KEY, LONG, STRING, TableLayout, columns

ENTITY_INDEX_LAYOUT = TableLayout(
    columns(kind=STRING, term=STRING, id=LONG), ("kind", "term", "id"), {"kind": "kind"}
)
ENRICHED_DOCUMENTS_LAYOUT = TableLayout(
    columns(
        _id=LONG, tweet_handle=STRING, meta_id=LONG, category=STRING, region=STRING
    ),
    ("_id",),
)

_TERM_KINDS = {"hashtag": "hashtags", "mention": "mentions", "url": "urls"}


def build_entity_index(wide_rows: DataFrame) -> DataFrame:
    """Build an inverted index from hashtags, mentioned handles and URLs to post ids."""
    terms_by_kind = F.map_from_arrays(
        F.lit(list(_TERM_KINDS)),
        F.array(*(f"terms.{name}" for name in _TERM_KINDS.values())),
    )
    term_lists = parse_entities(wide_rows, _TERM_KINDS.values()).select(
        F.explode(terms_by_kind).alias("kind", "list"), "id"
    )
    return term_lists.select("kind", F.explode("list").alias("term"), "id").distinct()


def get_top_hashtags(wide_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top hashtags for each stored day, with distinct post and handle counts."""
    post_hashtags = parse_entities(wide_rows, ["hashtags"]).select(
        *DAY_KEY,
        F.explode("terms.hashtags").alias("tag"),
        "id",
        F.lower("tweet_handle").alias("handle"),
    )
    hashtag_counts = post_hashtags.groupBy(*DAY_KEY, "tag").agg(
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct("handle").alias("n_handles"),
    )
    ranked = top_n_per_key(hashtag_counts, DAY_KEY, [F.desc("n_posts"), "tag"], top_n)
    return ranked.select(*DAY_KEY, "place", "tag", "n_posts", "n_handles")


def get_latest_posts(wide_rows: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the latest non-reply posts for each handle, deduplicated by id and ranked newest first."""
    posts = (
        parse_activity(
            wide_rows.where(F.isnotnull("tweet_handle")), "raw_tweet", TIME_FIELDS
        )
        .where(is_non_reply() & F.isnotnull(field("timestamp_ms")))
        .select(
            F.lower("tweet_handle").alias("handle_key"),
            "id",
            field("timestamp_ms"),
            *HOUR_KEY,
            "text",
        )
    )
    deduplicated = last_per_key(
        posts, ["handle_key", "id"], ["timestamp_ms", *HOUR_KEY]
    )
    ranked = top_n_per_key(
        deduplicated, ["handle_key"], [F.desc("timestamp_ms"), F.desc("id")], top_n
    )
    return ranked.select("handle_key", "place", "id", "timestamp_ms", "text")


def summarize_rule_matches(records: DataFrame) -> DataFrame:
    """Count posts, replies and posts matched by no other rule, per day and filter rule tag.

    Untagged posts are grouped under the empty string.
    """
    posts = get_first_deliveries(records, "timestamp_ms", "is_reply", "rule_tags")
    return (
        posts.withColumn("tag", F.explode_outer("rule_tags"))
        .fillna("", ["tag"])
        .groupBy(utc_day(F.col("timestamp_ms")).alias("day"), "tag")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("is_reply").alias("n_replies"),
            F.count_if(F.size("rule_tags") <= 1).alias("n_sole"),
        )
    )


def get_latest_handle_meta(handle_meta: DataFrame) -> DataFrame:
    """Return the most recently updated metadata row per ``handle_key`` (the lowercased handle)."""
    entries = handle_meta.where(F.isnotnull("tweet_handle")).withColumn(
        "handle_key", F.lower("tweet_handle")
    )
    latest = last_per_key(entries, ["handle_key"], ["updated_at", "meta_id"])
    return latest.select("handle_key", "meta_id", "category", "region")


def with_handle_meta(documents: DataFrame, handle_meta: DataFrame) -> DataFrame:
    """Enrich each document with its handle's latest ``meta_id``, ``category`` and ``region`` (null if unmatched)."""
    keyed_docs = documents.withColumn("handle_key", F.lower("tweet_handle"))
    return skew_aware_join(
        keyed_docs, get_latest_handle_meta(handle_meta), "handle_key", "left"
    ).drop("handle_key")
