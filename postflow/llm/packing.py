"""Pack document pieces into as few training sequences as possible, without splitting any piece.

Spark builds a histogram of piece lengths. It has at most ``capacity`` entries and fully describes the bin-packing
problem, so the problem is solved once for the entire corpus and no space is wasted at partition boundaries. Spark then
ranks the pieces within each length and joins them to the planned placements for that length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.bin_patterns import BinPattern, plan_bins
from postflow.llm.skew import max_rows_per_key
from postflow.operators.lineage import materialize_parquet


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece, given its ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Every row gets its own slot, including duplicates and rows
    with a null id. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed = pieces.select(
        "length",
        F.xxhash64("doc_id", "piece").alias("hash"),
        F.struct("*").alias("whole"),
    )
    hashed = materialize_parquet(hashed)
    counts = dict(hashed.groupBy("length").count().collect())
    placements = _build_placements(hashed.sparkSession, plan_bins(counts, capacity))
    assigned = (
        _rank_within_length(hashed, counts)
        .join(placements, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "whole.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its token ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add each row's ``rank`` within its length. Frequent lengths are salted so they can be ranked in parallel."""
    spark = pieces.sparkSession
    max_rows = max_rows_per_key(spark, sum(counts.values()))
    salt_counts = _broadcast_lookup_table(
        spark,
        [(length, -(-n // max_rows)) for length, n in counts.items()],
        "length",
        "n_lanes",
    )
    salted = pieces.join(salt_counts, "length").withColumn(
        "lane", F.pmod("hash", "n_lanes")
    )
    rank_offsets, next_rank = [], Counter()
    for length, salt, n in sorted(salted.groupBy("length", "lane").count().collect()):
        rank_offsets.append((length, salt, next_rank[length]))
        next_rank[length] += n
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("hash")) - 1
    )
    with_offsets = salted.join(
        _broadcast_lookup_table(spark, rank_offsets, "length", "lane", "lane_start"),
        ["length", "lane"],
    )
    return with_offsets.withColumn("rank", F.col("lane_start") + local_rank)


def _build_placements(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build a lookup table of the rank range, first sequence and first offset for each length in each pattern."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for n_bins, contents in patterns:
        offset = 0
        for length, copies in contents:
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_bins * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n_bins * copies
            offset += length * copies
        sequence_id += n_bins
    return _broadcast_lookup_table(
        spark,
        placements,
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )


def _broadcast_lookup_table(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    """Broadcast an integer lookup table. Its size is bounded by the capacity and the number of tasks."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )
