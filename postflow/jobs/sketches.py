"""Maintain compact daily sketches of the log that persist beyond its retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.reports.authors import build_daily_author_sketches
from postflow.sources.interfaces import Store


def update_author_sketches(records: DataFrame, table: Store) -> None:
    """Merge the log's authors into each day's stored HyperLogLog sketch.

    Merging is idempotent, so the job can run daily over overlapping log ranges, and a day that has partially
    expired from the log loses no data. ``n_records`` is the day's maximum record count in any single run.
    """
    sketches_by_day = (
        build_daily_author_sketches(records).unionByName(table.read()).groupBy("day")
    )
    table.upsert(
        sketches_by_day.agg(
            F.max("n_records").alias("n_records"),
            F.hll_union_agg("authors").alias("authors"),
        )
    )
