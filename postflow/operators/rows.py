"""Transform parsed lines into rows for the stores and the quarantine tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import (
    document_defect,
    field,
    is_document,
    is_post,
    is_reply,
    post_defect,
)
from postflow.functions.instants import hour_key
from postflow.functions.json_limits import within_parser_limits
from postflow.functions.json_values import canonical_json_field, compact_json_fields
from postflow.operators.parsing import with_column_computed_once
from postflow.schemas import COUNT_COLUMNS, POSITION_COLUMNS

STORE_DEFECT_CHECKS: dict[str, Callable[[str], Column]] = {
    "docs": document_defect,
    "wide": post_defect,
}


def alias_columns(columns_by_name: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [column.alias(name) for name, column in columns_by_name.items()]


def zero_counts() -> dict[str, Column]:
    """Return both engagement counts as 0, since posts are delivered at creation, before any engagement."""
    return dict.fromkeys(COUNT_COLUMNS, F.lit(0).cast("smallint"))


def row_key_columns() -> dict[str, Column]:
    """Return the wide table's row key columns: the post's UTC hour and id."""
    return hour_key(field("timestamp_ms")) | {"id": field("id")}


def with_nested_json(parsed: DataFrame, json_col: str) -> DataFrame:
    """Add a ``nested`` struct holding the ``entities`` and ``user`` fields as JSON strings."""
    return with_column_computed_once(
        parsed,
        "nested",
        compact_json_fields(within_parser_limits(json_col), ["entities", "user"]),
    )


def wide_columns(json_col: str) -> dict[str, Column]:
    """Build the 14 wide table columns from ``json_col``. Requires ``WIDE_FIELDS`` and ``with_nested_json``."""
    fallback_entities = canonical_json_field(F.col(json_col), "entities")
    entities = F.when(field("has_entities"), F.col("nested.entities")).otherwise(
        fallback_entities
    )
    return {
        **row_key_columns(),
        "id_str": field("id").cast("string"),
        "created_at": field("created_at"),
        "tweet_handle": field("screen_name"),
        "text": field("text"),
        **zero_counts(),
        "entities": entities,
        "user": F.col("nested.user"),
        "raw_tweet": F.col(json_col),
    }


def filter_storable_posts(parsed: DataFrame) -> DataFrame:
    """Filter to the rows that belong in the wide table: non-reply posts."""
    return parsed.where(is_post() & ~is_reply())


def to_wide_rows(
    parsed: DataFrame, json_col: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Convert each non-reply post to a wide row, appending the ``keep`` columns."""
    return with_nested_json(filter_storable_posts(parsed), json_col).select(
        *alias_columns(wide_columns(json_col)), *keep
    )


def to_documents(
    parsed: DataFrame, json_col: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Convert each valid non-reply document to a document store row, appending the ``keep`` columns."""
    return parsed.where(is_document() & ~is_reply()).select(
        field("id").alias("_id"),
        field("screen_name").alias("tweet_handle"),
        field("retweeted").alias("retweet"),
        F.col(json_col).alias("doc"),
        *keep,
    )


def to_rejects(parsed: DataFrame, defect: Column) -> DataFrame:
    """Return invalid rows with their defect as ``reason``. Replies are dropped, not rejected."""
    return parsed.where(~is_reply() & F.isnotnull(defect)).withColumn("reason", defect)


def to_rejected_records(parsed: DataFrame, stores: Iterable[str]) -> DataFrame:
    """Return one row per non-reply log record and store (``docs`` or ``wide``) whose validation it fails."""
    validation_results = [
        F.struct(
            F.lit(store).alias("store"),
            STORE_DEFECT_CHECKS[store]("msg_value").alias("reason"),
        )
        for store in stores
    ]
    return (
        parsed.where(~is_reply())
        .select(*POSITION_COLUMNS, F.inline(F.array(*validation_results)), "msg_value")
        .where(F.isnotnull("reason"))
    )
