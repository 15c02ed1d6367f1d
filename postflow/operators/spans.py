"""Merge and filter by spans: integer intervals such as time or id ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.instants import bucket_index

# Spark can push down a disjunction of this many ranges without slowing query planning.
MAX_PUSHED_RANGES = 64

# Each block is sorted by a single task and holds at most 2^16 buckets.
_BLOCK_BITS = 16


def merge_spans(
    spans: DataFrame, key_cols: Sequence[str], max_gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge spans ``[lo, hi]`` per key if they overlap or are at most ``max_gap`` apart, summing the ``sums`` columns.

    Spans starting in the same bucket of width ``max_gap + 1`` always merge, so they are pre-aggregated.
    The window then processes one row per key and bucket, regardless of how many rows a key has.
    """
    agg_exprs = [
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    buckets = spans.groupBy(
        *key_cols, bucket_index(F.col("lo"), max_gap + 1).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*key_cols).orderBy("lo")
    prev_max_hi = F.max("hi").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        buckets.withColumn("_opens", F.col("lo") - prev_max_hi > max_gap)
        .withColumn(
            "_span",
            F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*key_cols, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def merge_adjacent(buckets: DataFrame, width: int, sums: Sequence[str]) -> DataFrame:
    """Merge adjacent buckets of size ``width``, each with ``lo`` a multiple of it, into maximal ``lo`` to ``hi`` spans.

    There is no partition key, so buckets are first merged within blocks. Only spans that touch a block
    boundary, at most two per block, then have to be shuffled to a single task.
    """
    block_width = width << _BLOCK_BITS
    spans = buckets.withColumns(
        {"hi": F.col("lo") + width, "_block": bucket_index(F.col("lo"), block_width)}
    )
    is_interior = (F.pmod("lo", F.lit(block_width)) > 0) & (
        F.pmod("hi", F.lit(block_width)) > 0
    )
    block_spans = merge_spans(spans, ["_block"], 0, sums).withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return merge_spans(block_spans, ["_block"], 0, sums).drop("_block")


def find_gaps(values: DataFrame, max_gap: int) -> DataFrame:
    """Find consecutive values ``lo`` and ``hi`` in a single-column DataFrame that are more than ``max_gap`` apart.

    Avoids a global sort. Values are aggregated into buckets too narrow to contain a gap, and the buckets are
    rolled up into a hierarchy of ever larger blocks. The two ends of a gap fall in consecutive children of
    the same block at exactly one level, which is where the gap is detected.
    """
    value = F.col(values.columns[0])
    buckets = values.groupBy(bucket_index(value, max_gap + 1).alias("slot"))
    shifts = list(range(0, 64, _BLOCK_BITS))
    bounds_by_level = (
        buckets.agg(F.min(value).alias("first"), F.max(value).alias("last"))
        .withColumn("shift", F.explode(F.lit(shifts)))
        .groupBy("shift", F.expr("shiftright(slot, shift) AS part"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    block_id = F.when(F.col("shift") < shifts[-1], F.shiftright("part", _BLOCK_BITS))
    prev_value = F.lag("last").over(
        Window.partitionBy("shift", block_id).orderBy("part")
    )
    return bounds_by_level.select(
        prev_value.alias("lo"), F.col("first").alias("hi")
    ).where(F.col("hi") - F.col("lo") > max_gap)


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine the predicates with OR. An empty sequence evaluates to false."""
    return reduce(or_, predicates, F.lit(False))


def compute_covering_ranges(
    values: DataFrame, bucket_width: int
) -> list[tuple[int, int]]:
    """Return a short list of inclusive ranges covering every non-null value of a single-column DataFrame.

    There is one range per non-empty bucket. If that is too many for predicate pushdown, the buckets are
    widened until the ranges fit the limit, so scans still skip the large gaps between values.
    """
    value = F.col(values.columns[0])
    while True:
        buckets = values.dropna().groupBy(
            F.call_function("div", value, F.lit(bucket_width))
        )
        bounds = buckets.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).take(
            MAX_PUSHED_RANGES + 1
        )
        if len(bounds) <= MAX_PUSHED_RANGES:
            return sorted((row.lo, row.hi) for row in bounds)
        bucket_width = min(2 * MAX_PUSHED_RANGES * bucket_width, 2**62)


def in_ranges(
    col_name: str, ranges: Sequence[tuple[int, int]], margin: int = 0
) -> Column:
    """Check whether a column is within ``margin`` of any range. The predicate allows Parquet row group pruning."""
    return any_of(
        [F.col(col_name).between(lo - margin, hi + margin) for lo, hi in ranges]
    )
