"""Split a corpus into shards of nearly equal byte size by range partitioning, using only built-in functions.

Rows are ordered by text hash and then by id hash. This mixes sources evenly and keeps identical texts adjacent while
still allowing a boundary between them, so large duplicate groups cause no skew. Splitters are the weighted quantiles
of a sample drawn with probability proportional to row size. The resulting ranges are measured exactly, and any that
are too large for a task, or too coarse for a shard boundary they contain, are resampled and split again. A shard
consists of consecutive ranges, so many tasks build each one.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.documents import text_or_empty, deterministic_uniform
from postflow.llm.skew import get_bucket_count, max_rows_per_key
from postflow.operators.lineage import materialize_parquet_with_metrics

RECORD_OVERHEAD_BYTES = 16
_MAX_RANGE_BYTES = 2**31
_MIN_PARTITIONS = 8
_SAMPLES_PER_PARTITION = 8

Key = tuple[int, int]


@dataclass(frozen=True)
class _KeyRange:
    """A non-empty key range that begins at byte offset ``start`` of the sorted corpus."""

    number: int
    start: int
    n_bytes: int
    n_rows: int
    divisible: bool


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    columns: Sequence[Column | str] = ("*",),
    tolerance: float = 0.002,
) -> DataFrame:
    """Return the selected ``columns`` plus each row's ``size``, ``shard`` and ``slot`` (contiguous from 0 per shard).

    The size is the text's UTF-8 byte length (0 for null) plus ``RECORD_OVERHEAD_BYTES``. A shard's size deviates from
    the mean by at most ``tolerance`` times the mean or by the largest document. Rows with the same id and text,
    including nulls, are indistinguishable and count as one document. Small inputs may leave some shards empty. The
    three new columns overwrite existing columns of the same name. Only the selected columns are shuffled, once.
    """
    key = F.struct(
        F.xxhash64(text_or_empty()).alias("major"),
        F.shiftright(F.xxhash64("doc_id"), 1).alias("minor"),
    )
    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = docs.select(
        key.alias("key"), size.alias("size"), F.struct(*columns).alias("chosen")
    )
    splitters, ranges = _compute_range_partitions(
        records.drop("chosen"), n_shards, tolerance
    )
    range_window = Window.partitionBy("range").orderBy("key")
    ranked = records.withColumn("range", _range_index(splitters)).withColumn(
        "rank", F.row_number().over(range_window) - 1
    )
    assignment = F.get(
        _array_literal(
            _assign_ranges_to_shards(ranges, len(splitters) + 1, n_shards),
            "array<array<bigint>>",
        ),
        F.col("range"),
    )
    new_columns = {
        "size": F.col("size"),
        "shard": assignment[0].cast("int"),
        "slot": assignment[1] + F.col("rank"),
    }
    result = F.col("chosen")
    for name, value in new_columns.items():
        result = result.withField(name, value)
    return ranked.select(result.alias("result")).select("result.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``shard_documents`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_range_partitions(
    records: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[Key], list[_KeyRange]]:
    """Compute the splitters and their key ranges. Their count scales with tasks and shards, not with rows."""
    spark = records.sparkSession
    records, totals = materialize_parquet_with_metrics(
        records, n_bytes=F.sum("size"), n_rows=F.count("*")
    )
    if not totals["n_rows"]:
        return [], []
    shard_bytes = totals["n_bytes"] / n_shards
    max_bytes = min(totals["n_bytes"] / get_bucket_count(spark), _MAX_RANGE_BYTES)
    max_rows = max_rows_per_key(spark, totals["n_rows"])

    def get_subrange_count(key_range: _KeyRange) -> int:
        load = max(key_range.n_bytes / max_bytes, key_range.n_rows / max_rows)
        crosses_boundary = (
            key_range.start // shard_bytes
            != (key_range.start + key_range.n_bytes - 1) // shard_bytes
        )
        too_coarse = crosses_boundary and key_range.n_bytes > tolerance * shard_bytes
        return (
            max(_MIN_PARTITIONS, math.ceil(2 * load))
            if key_range.divisible and (load > 1 or too_coarse)
            else 0
        )

    splitters: list[Key] = []
    ranges = [_KeyRange(0, 0, totals["n_bytes"], totals["n_rows"], divisible=True)]
    while oversized := {
        key_range: get_subrange_count(key_range)
        for key_range in ranges
        if get_subrange_count(key_range)
    }:
        splitters = sorted(
            {*splitters, *_sample_splitters(records, splitters, oversized)}
        )
        ranges = _compute_range_stats(records, splitters)
    return splitters, ranges


def _sample_splitters(
    records: DataFrame, splitters: list[Key], oversized: dict[_KeyRange, int]
) -> Iterator[Key]:
    """Yield new splitters that divide each oversized range into the requested number of subranges."""
    subrange_counts = {key_range.number: n for key_range, n in oversized.items()}
    bytes_per_sample: list[float | None] = [None] * (len(splitters) + 1)
    for key_range, n in oversized.items():
        bytes_per_sample[key_range.number] = key_range.n_bytes / (
            n * _SAMPLES_PER_PARTITION
        )
    size_threshold = deterministic_uniform("key", F.lit(len(splitters))) * F.get(
        _array_literal(bytes_per_sample, "array<double>"), F.col("range")
    )
    sample = (
        records.select(_range_index(splitters).alias("range"), "key", "size")
        .where(size_threshold < F.col("size"))
        .distinct()
    )
    for range_id, sampled_rows in groupby(
        sorted(sample.collect()), lambda row: row["range"]
    ):
        keys, weights = zip(
            *(
                (tuple(row["key"]), max(row["size"], bytes_per_sample[range_id]))
                for row in sampled_rows
            )
        )
        yield from _quantile_splitters(
            keys, list(accumulate(weights)), subrange_counts[range_id]
        )


def _quantile_splitters(
    keys: Sequence[Key], cumulative_weights: list[float], n_subranges: int
) -> Iterator[Key]:
    """Yield weighted quantiles. A row that fills a subrange also gets a splitter after it, to guarantee progress."""
    index_counts = Counter(
        bisect_left(cumulative_weights, cumulative_weights[-1] * i / n_subranges)
        for i in range(1, n_subranges)
    )
    for index, count in index_counts.items():
        major, minor = keys[index]
        yield major, minor
        if count > 1 or index == 0:
            yield major, minor + 1


def _compute_range_stats(records: DataFrame, splitters: list[Key]) -> list[_KeyRange]:
    divisible = (F.min("key.major") != F.max("key.major")) | (
        F.min("key.minor") != F.max("key.minor")
    )
    by_range = records.withColumn("range", _range_index(splitters)).groupBy("range")
    rows = sorted(by_range.agg(F.sum("size"), F.count("*"), divisible).collect())
    starts = accumulate((n_bytes for _, n_bytes, *_ in rows), initial=0)
    return [
        _KeyRange(range_id, start, *stats)
        for (range_id, *stats), start in zip(rows, starts)
    ]


def _assign_ranges_to_shards(
    ranges: list[_KeyRange], n_ranges: int, n_shards: int
) -> list[tuple[int, int] | None]:
    """Return (shard, first slot) by range number. Each range goes to the shard that contains its middle byte."""
    total_bytes = sum(key_range.n_bytes for key_range in ranges)
    assignments: list[tuple[int, int] | None] = [None] * n_ranges
    rows_per_shard: Counter[int] = Counter()
    for key_range in ranges:
        shard = (
            (2 * key_range.start + key_range.n_bytes) * n_shards // (2 * total_bytes)
        )
        assignments[key_range.number] = shard, rows_per_shard[shard]
        rows_per_shard[shard] += key_range.n_rows
    return assignments


def _range_index(splitters: list[Key]) -> Column:
    """Count the splitters less than or equal to a row's ``key``, using binary search."""
    splitter_array = _array_literal(
        [{"major": a, "minor": b} for a, b in splitters],
        "array<struct<major: bigint, minor: bigint>>",
    )
    steps = F.array(
        *(
            F.lit(2**power)
            for power in reversed(range(len(splitters).bit_length() or 1))
        )
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(splitter_array, acc + step - 1) <= F.col("key"), acc + step
        ).otherwise(acc),
    )


def _array_literal(value: object, data_type: str) -> Column:
    """Build a large array as a single constant-folded literal. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
