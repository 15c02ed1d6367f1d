"""Cut consumers over to a re-keyed table without missing records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.activity import field
from postflow.jobs.migrate import migrate_by_time
from postflow.sources import files
from postflow.sources.interfaces import MessageLog, Store
from postflow.streaming.persist import Stores, persist
from postflow.streaming.runner import StreamSettings


def migrate_and_catch_up(
    source_df: DataFrame,
    log: MessageLog,
    cutover_time: datetime,
    target: Store,
    row_quarantine: Store | None,
    record_quarantine: Store | None,
    settings: StreamSettings,
) -> StreamingQuery:
    """Backfill a ``BY_TIME_WITH_ORIGIN_LAYOUT`` table from the wide table, then stream the log from ``cutover_time``.

    Log records overwrite backfilled rows. A marker file in the checkpoint records that the backfill is complete,
    because rerunning it on restart would overwrite streamed rows with stale ones.
    """
    spark = source_df.sparkSession
    marker_path = f"{settings.checkpoint}/table_copied"
    if not files.exists(spark, marker_path):
        migrate_by_time(source_df, target, row_quarantine)
        files.remember(spark, marker_path, "")
    extra_cols = [
        field("timestamp_ms").alias("timestamp"),
        F.lit("log").alias("origin"),
    ]
    stores = Stores(
        wide=target, quarantine=record_quarantine, extra_wide_columns=extra_cols
    )
    return persist(log.backlog(cutover_time), stores, settings)
