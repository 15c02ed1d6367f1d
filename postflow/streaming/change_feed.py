"""Apply a change data capture (CDC) feed to the wide table, handling out-of-order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.changes import RANK, mark_deleted_unless, build_rank
from postflow.schemas import WIDE_CHANGES_SCHEMA
from postflow.sources import files
from postflow.sources.tables import ParquetTable
from postflow.streaming.runner import StreamSettings, start_foreach_batch


def read_change_stream(
    spark: SparkSession, path: str, batch_bytes: int = files.DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land at ``path``, using ``WIDE_CHANGES_SCHEMA``."""
    return files.stream_reader(spark, WIDE_CHANGES_SCHEMA, batch_bytes).parquet(
        files.to_exact_glob(path)
    )


def apply_change_feed(
    changes: DataFrame, table: ParquetTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert or delete whole rows. Per key, the latest change by ``changed_at``, then ``change_id``, takes precedence.

    The table compacts changes into its daily partitions between batches. Rows and tombstones keep their rank
    through compaction, so a late-arriving older change can't overwrite a row or restore a deleted one.
    """
    ranked_df = changes.withColumn(
        RANK, build_rank([F.unix_micros("changed_at"), F.col("change_id")])
    )
    return start_foreach_batch(
        mark_deleted_unless(ranked_df, ~F.col("deleted")), table.upsert, settings
    )
