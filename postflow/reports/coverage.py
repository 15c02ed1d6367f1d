"""Coverage reports that reconcile the stores against the log and each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import (
    POST_FIELDS,
    field,
    is_document,
    is_non_reply,
    is_post,
)
from postflow.functions.instants import HOUR_MS, bucket_start
from postflow.functions.text import sha256_digest
from postflow.operators.keyed import order_key_id_first, last_per_key, anti_join
from postflow.operators.lineage import materialize
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import (
    alias_columns,
    row_key_columns,
    filter_storable_posts,
)
from postflow.operators.spans import merge_adjacent
from postflow.schemas import ARRIVAL_ORDER, HOUR_KEY, ROW_KEY

MAX_MISSING_PERCENT = 10


def new_documents(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ids the consumer would insert into the document store, each with its first delivery's position."""
    parsed = parse_activity(records, "msg_value", ["id", "has_user", "is_reply"]).where(
        is_non_reply() & is_document()
    )
    logged_ids = parsed.groupBy(field("id").alias("_id")).agg(
        F.count("*").alias("n_deliveries"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
    )
    missing_ids = anti_join(logged_ids, documents, ["_id"])
    return missing_ids.select(
        "_id",
        "n_deliveries",
        "first.log_partition",
        "first.log_offset",
        "first.logged_at",
    )


def compute_hourly_coverage(records: DataFrame, wide_rows: DataFrame) -> DataFrame:
    """Count the logged row keys that are missing, stale or current in the wide table, per hour."""
    posts = filter_storable_posts(parse_activity(records, "msg_value", POST_FIELDS))
    deliveries = posts.select(
        *alias_columns(row_key_columns()),
        *ARRIVAL_ORDER,
        sha256_digest("msg_value").alias("logged"),
    )
    stored = wide_rows.select(
        *ROW_KEY,
        sha256_digest("raw_tweet").alias("stored"),
        F.lit(True).alias("present"),
    )
    is_current = F.equal_null("logged", "stored")
    return (
        last_per_key(deliveries, ROW_KEY, ARRIVAL_ORDER)
        .join(stored, order_key_id_first(ROW_KEY), "left")
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(F.isnull("present")).alias("n_missing"),
            F.count_if(F.col("present") & ~is_current).alias("n_stale"),
            F.count_if(is_current).alias("n_current"),
        )
    )


def find_incomplete_hours(
    parsed: DataFrame,
    wide_rows: DataFrame,
    max_missing_percent: int = MAX_MISSING_PERCENT,
) -> DataFrame:
    """Return the hours in which the wide table is missing more than ``max_missing_percent`` of the parsed posts.

    Each hour is identified by its start time, ``hour_ms``.
    """
    posts = filter_storable_posts(parsed)
    deliveries = posts.select(
        *alias_columns(row_key_columns()),
        bucket_start(field("timestamp_ms"), HOUR_MS).alias("hour_ms"),
    )
    logged_keys = deliveries.groupBy(*ROW_KEY).agg(F.min("hour_ms").alias("hour_ms"))
    return (
        logged_keys.join(
            wide_rows.select(*ROW_KEY, F.lit(True).alias("present")),
            order_key_id_first(ROW_KEY),
            "left",
        )
        .groupBy("hour_ms")
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(F.isnull("present")).alias("n_missing"),
        )
        .where(F.col("n_missing") * 100 > F.col("n_logged") * max_missing_percent)
    )


def find_recovery_spans(
    records: DataFrame,
    wide_rows: DataFrame,
    max_missing_percent: int = MAX_MISSING_PERCENT,
) -> DataFrame:
    """Merge consecutive hours from ``find_incomplete_hours`` into time ranges to recover.

    ``lo_ms`` and ``hi_ms`` are exclusive bounds, as the recovery job expects.
    """
    parsed = parse_activity(records, "msg_value", POST_FIELDS)
    incomplete_hours = find_incomplete_hours(
        parsed, wide_rows, max_missing_percent
    ).selectExpr("*", "hour_ms AS lo", "1 AS n_hours")
    sum_cols = ["n_hours", "n_logged", "n_missing"]
    return merge_adjacent(incomplete_hours, HOUR_MS, sum_cols).selectExpr(
        "lo - 1 AS lo_ms", "hi AS hi_ms", *sum_cols
    )


def find_store_mismatches(documents: DataFrame, wide_rows: DataFrame) -> DataFrame:
    """Return ids that exist in only one store, or whose document matches none of their wide rows' payloads."""
    digests = documents.select(
        F.col("_id").alias("id"),
        sha256_digest("doc").alias("digest"),
        F.lit(False).alias("is_wide"),
    )
    digests = digests.union(
        wide_rows.select("id", sha256_digest("raw_tweet"), F.lit(True))
    )
    versions = digests.groupBy("id", "digest").agg(
        F.count_if("is_wide").alias("n"), F.expr("any(NOT is_wide) AS is_doc")
    )
    status = (
        F.when(F.sum("n") == 0, "docs_only")
        .when(~F.bool_or("is_doc"), "wide_only")
        .when(~F.expr("any(is_doc AND n > 0)"), "differs")
    )
    return (
        versions.groupBy("id")
        .agg(status.alias("status"), F.sum("n").alias("n_wide_rows"))
        .dropna()
    )


def union_stores(
    documents: DataFrame, wide_rows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union both stores into a common schema: ``store``, ``id``, the hour columns and ``extra_cols``.

    The hour columns are 0 for documents. Pass ``body`` to select the raw payload from either store.
    """
    hour_defaults = dict.fromkeys(HOUR_KEY, F.lit(0).cast("smallint"))
    docs = documents.withColumnsRenamed({"_id": "id", "doc": "body"}).withColumns(
        {"store": F.lit("docs"), **hour_defaults}
    )
    wide = wide_rows.withColumnRenamed("raw_tweet", "body").withColumn(
        "store", F.lit("wide")
    )
    output_cols = ["store", "id", *HOUR_KEY, *extra_cols]
    return docs.select(*output_cols).union(wide.select(*output_cols))


def classify_write_outcomes(
    records: DataFrame,
    stores_before: Sequence[DataFrame],
    stores_after: Sequence[DataFrame],
) -> DataFrame:
    """Classify the write outcome for each key in ``records``, given both stores before and after consumption.

    ``action`` is ``inserted`` for a new key, ``kept`` for an existing document and ``replaced`` for an existing row.
    """
    parsed = parse_activity(records, "msg_value", POST_FIELDS).where(
        is_non_reply() & is_document()
    )
    logged_keys = materialize(
        parsed.select(
            *alias_columns(row_key_columns()), is_post().alias("is_post")
        ).distinct()
    )
    target_keys = union_stores(
        logged_keys.select(F.col("id").alias("_id")).distinct(),
        logged_keys.where("is_post"),
    )
    join_cols = target_keys.columns
    existing = union_stores(*stores_before).withColumn(
        "action", F.expr("IF(store = 'docs', 'kept', 'replaced')")
    )
    outcomes = target_keys.join(existing, join_cols, "left").fillna(
        "inserted", ["action"]
    )
    return outcomes.join(union_stores(*stores_after, "body"), join_cols)


def join_store_texts_by_id(documents: DataFrame, wide_rows: DataFrame) -> DataFrame:
    """Left join each document to the wide row count and latest wide row payload for its id."""
    latest = wide_rows.groupBy("id").agg(
        F.count("*").alias("n_wide_rows"),
        F.max_by("raw_tweet", F.struct(*HOUR_KEY)).alias("raw_tweet"),
    )
    return (
        documents.selectExpr("_id AS id", "doc")
        .join(latest, "id", "left")
        .fillna(0, ["n_wide_rows"])
    )
