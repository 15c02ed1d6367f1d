"""Tests for splitting documents into shards balanced by byte size."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from postflow.llm import queries
from postflow.llm.sharding import shard_documents, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


def validate_and_measure_shards(rows):
    """Assert that each shard's slots are contiguous from zero and return the size of each shard in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_query_assigns_every_document_and_balances_bytes(spark, sample_dir, sample):
    rows = queries.assign_shards(spark, sample_dir).collect()
    expected = {
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "bytes", None)
        for doc_id, text in sample
    }
    assert Counter((*row[:4], row.grown_shard) for row in rows) == Counter(expected)
    sizes = validate_and_measure_shards(rows)
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sizes.total() / 40) <= max(row.size for row in rows)
        for size in sizes.values()
    )


def test_skewed_duplicate_group_is_split_across_shards(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'a copy', repeat(id, 1 + id % 7)) AS text"
    )
    rows = shard_documents(docs, 12).collect()
    sizes = validate_and_measure_shards(rows)
    assert all(abs(size * 12 / sizes.total() - 1) <= 0.002 for size in sizes.values())
    shards_with_duplicates = sorted({row.shard for row in rows if row.text == "a copy"})
    assert shards_with_duplicates == list(
        range(shards_with_duplicates[0], shards_with_duplicates[-1] + 1)
    )
    assert len(shards_with_duplicates) in (3, 4)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    write_shards(shard_documents(docs, 40), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored.columns) == sorted(docs.columns)
    assert set(validate_and_measure_shards(stored.collect())) <= set(range(40))
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "key")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(stored.select("doc_id", "text", "size", "key"), expected)


def test_identical_rows_are_assigned_to_same_shard(spark):
    docs = spark.range(500).select(
        F.lit(None).cast("bigint").alias("doc_id"), F.lit("same").alias("text")
    )
    assert len(validate_and_measure_shards(shard_documents(docs, 4).collect())) == 1


def test_sharding_is_independent_of_input_partitioning(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('x', id % 90) AS text")
    assert_rows(
        shard_documents(docs.repartition(7), 5), shard_documents(docs, 5).collect()
    )
