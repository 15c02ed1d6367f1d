"""Per-partition starting offsets for new consumers of a log that doesn't support seeking.

Each builder returns a filter for the consumer's micro-batches. Offsets are persisted to small files as soon as they
are resolved, so they stay fixed across restarts and when old records expire.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources import files

OffsetFilter = Callable[[DataFrame], DataFrame]


def build_latest_offset_filter(
    spark: SparkSession, read_log: Callable[[], DataFrame], offsets_dir: str
) -> OffsetFilter:
    """Build a filter that keeps records after each partition's current end offset, regardless of timestamp.

    All records in new partitions are kept.
    """
    path = f"{offsets_dir}/ends"
    if not files.exists(spark, path):
        files.remember(
            spark,
            path,
            json.dumps(
                dict(read_log().groupBy("log_partition").max("log_offset").collect())
            ),
        )
    end_offset = _lookup_partition_offset(json.loads(files.remember(spark, path, None)))
    return lambda batch_df: batch_df.where(
        F.isnull(end_offset) | (F.col("log_offset") > end_offset)
    )


def build_timestamp_offset_filter(
    spark: SparkSession,
    read_log: Callable[[], DataFrame],
    offsets_dir: str,
    since: datetime,
) -> OffsetFilter:
    """Build a filter that starts each partition at its lowest offset logged at or after ``since``.

    Higher offsets are kept regardless of timestamp. A partition's starting offset is fixed once it first has a
    matching record. The lookup searches the whole log, so the result doesn't depend on batch boundaries.
    """
    start_offsets: dict[int, int] = {}

    def load_or_save_start_offset(partition: int, offset: int | None) -> None:
        saved_offset = files.remember(
            spark, f"{offsets_dir}/{partition}", None if offset is None else str(offset)
        )
        if saved_offset is not None:
            start_offsets[partition] = int(saved_offset)

    def filter_batch(batch_df: DataFrame) -> DataFrame:
        unresolved_df = (
            batch_df.where(F.isnull(_lookup_partition_offset(start_offsets)))
            .select("log_partition")
            .distinct()
        )
        if unresolved_partitions := [
            partition for partition, in unresolved_df.collect()
        ]:
            candidates_df = read_log().where(
                (F.col("logged_at") >= F.lit(since))
                & F.col("log_partition").isin(unresolved_partitions)
            )
            min_offsets = dict(
                candidates_df.groupBy("log_partition").min("log_offset").collect()
            )
            for partition in unresolved_partitions:
                load_or_save_start_offset(partition, min_offsets.get(partition))
        return batch_df.where(
            F.col("log_offset") >= _lookup_partition_offset(start_offsets)
        )

    return filter_batch


def _lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "map<string, bigint>")
    return F.try_element_at(offset_map, F.col("log_partition").cast("string"))
