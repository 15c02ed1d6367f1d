"""Author reports: handle history and distinct author counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.instants import MINUTE_MS, bucket_index, utc_day
from postflow.operators.parsing import get_first_deliveries, extract_post_deliveries
from postflow.schemas import BINARY, DATE, LONG, TableLayout, columns

AUTHOR_SKETCHES_LAYOUT = TableLayout(
    columns(day=DATE, n_records=LONG, authors=BINARY), ("day",)
)

# 2^14 registers take 8 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14
_SLOT_MS = 10 * MINUTE_MS


def build_handle_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's handles, ordered by post time.

    Each version is valid from its first post until the next handle change. The data is skewed (one author
    may write a third of all posts), so posts are sorted only within a time slot. The per-author window
    then sorts one summary row per slot.
    """
    posts = get_first_deliveries(
        records, "user_id", "screen_name", "timestamp_ms"
    ).where(F.isnotnull("user_id"))
    slot_window = Window.partitionBy("user_id", "slot").orderBy("timestamp_ms", "id")
    segments = (
        posts.withColumn("slot", bucket_index(F.col("timestamp_ms"), _SLOT_MS))
        .withColumn(
            "changed", F.col("screen_name") != F.lag("screen_name").over(slot_window)
        )
        .withColumns(
            {
                "piece": F.count_if("changed").over(slot_window),
                "next_ms": F.lead("timestamp_ms").over(slot_window),
            }
        )
        .groupBy("user_id", "slot", "piece", "screen_name")
        .agg(
            F.min("timestamp_ms").alias("from_ms"),
            F.when(F.count("next_ms") == F.count("*"), F.max("next_ms")).alias("to_ms"),
            F.count("*").alias("n_posts"),
        )
    )

    author_window = Window.partitionBy("user_id").orderBy("slot")
    starts_new_version = ~F.equal_null(
        "first_name", F.lag("last_name").over(author_window)
    )
    slots = (
        segments.groupBy("user_id", "slot")
        .agg(
            F.min_by("screen_name", "piece").alias("first_name"),
            F.max_by("screen_name", "piece").alias("last_name"),
            F.max("piece").alias("n_changes"),
            F.min("from_ms").alias("first_ms"),
        )
        .withColumn("n_opened", F.col("n_changes") + starts_new_version.cast("int"))
        .select(
            "user_id",
            "slot",
            (F.sum("n_opened").over(author_window) - F.col("n_changes")).alias(
                "first_version"
            ),
            F.lead("first_ms").over(author_window).alias("next_slot_ms"),
        )
    )

    return (
        segments.join(slots, ["user_id", "slot"])
        .groupBy(
            "user_id",
            (F.col("first_version") + F.col("piece")).cast("int").alias("version"),
            "screen_name",
        )
        .agg(
            F.min("from_ms").alias("valid_from_ms"),
            F.max_by(F.coalesce("to_ms", "next_slot_ms"), "slot").alias("valid_to_ms"),
            F.sum("n_posts").alias("n_posts"),
        )
    )


def build_daily_author_sketches(records: DataFrame) -> DataFrame:
    """Build a compact HyperLogLog sketch of authors per UTC post date, for use beyond log retention."""
    posts = extract_post_deliveries(records, "user_id").where(F.isnotnull("user_id"))
    return posts.groupBy(utc_day(F.col("timestamp_ms")).alias("day")).agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("authors"),
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct author counts using only the daily sketches."""
    exploded_sketches = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("age") == 0
    return (
        exploded_sketches.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_records"))).alias("n_records"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("authors"))).alias(
                "authors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_week"),
        )
        .where(F.isnotnull("n_records"))
    )
