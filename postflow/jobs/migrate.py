"""Migrate the wide table to a table with a different key, dropping stored replies and resetting the counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import (
    TIME_FIELDS,
    field,
    is_reply,
    timestamp_error_reason,
)
from postflow.jobs.validate import setting_aside
from postflow.operators.keyed import last_per_key
from postflow.operators.lineage import cached
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import zero_counts
from postflow.schemas import HOUR_KEY
from postflow.sources.interfaces import Store


def migrate_by_time(source: DataFrame, target: Store, quarantine: Store | None) -> None:
    """Upsert wide rows into a ``BY_TIME_LAYOUT`` table, which is keyed by exact timestamp instead of hour.

    The day columns are copied unchanged. If rows collide on the new key, the one with the latest hour is kept.
    Rows whose raw text has no timestamp are rejected. If the target has an ``origin`` column, it is set to ``table``.
    """
    _migrate(
        source.withColumn("origin", F.lit("table")),
        timestamp_error_reason("raw_tweet"),
        ["hour"],
        target,
        quarantine,
    )


def migrate_by_handle(
    source: DataFrame, target: Store, quarantine: Store | None
) -> None:
    """Upsert wide rows into a ``BY_HANDLE_LAYOUT`` table, which clusters posts by account.

    If rows collide on the new key, the one with the largest old key is kept. Rows without a handle or a
    timestamp are rejected.
    """
    reject_reason = F.coalesce(
        timestamp_error_reason("raw_tweet"),
        F.when(F.isnull("tweet_handle"), "bad_handle"),
    )
    _migrate(
        source.withColumn("handle_key", F.lower("tweet_handle")),
        reject_reason,
        HOUR_KEY,
        target,
        quarantine,
    )


def _migrate(
    df: DataFrame,
    reject_reason: Column,
    order_by: Sequence[str],
    target: Store,
    quarantine: Store | None,
) -> None:
    """Rekey rows using the ``timestamp`` from their raw text, deduplicate on the new key and upsert them.

    The source is read and parsed once for both outputs. A single range shuffle then colocates duplicates and sets the
    file layout. The range key includes the id, so a skewed day or handle is split across as many tasks as needed.
    """
    layout = target.layout
    parsed = parse_activity(df, "raw_tweet", TIME_FIELDS).where(~is_reply())
    classified = parsed.select(
        *df.columns,
        field("timestamp_ms").alias("timestamp"),
        reject_reason.alias("reason"),
    )
    with cached(classified), setting_aside(
        classified.where(F.isnotnull("reason")), quarantine
    ):
        range_columns = list(dict.fromkeys([*layout.partition_by, *layout.key]))
        clustered = layout.with_partition_columns(
            classified.where(F.isnull("reason"))
        ).repartitionByRange(*range_columns)
        target.upsert(
            last_per_key(clustered, range_columns, order_by)
            .withColumns(zero_counts())
            .select(*layout.names)
        )
