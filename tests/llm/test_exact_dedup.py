"""Tests for exact deduplication and its Bloom filter."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from postflow.llm import queries
from postflow.llm.bloom import MAX_WORDS, build_bloom_filter, build_duplicate_filter
from postflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from postflow.llm.skew import salted_join
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)
from tests.llm.plain import get_min_id_row_by_key, text_digest

ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(["a b", "a\t\r\n b", "a\nb", " a b", "a b ", "A b", "a b", " "]),
    *((1000 + i, "a third of all rows") for i in range(200)),
    *((2000 + i, generate_text(i, 5)) for i in range(400)),
]
DIGESTS = [text_digest(text) for _, text in ROWS]


@pytest.mark.parametrize(
    "max_words", [MAX_WORDS, 1], ids=["roomy_filter", "full_filter"]
)
def test_duplicate_groups_match_brute_force(spark, max_words):
    canonical_rows = get_min_id_row_by_key(ROWS, DIGESTS)
    group_sizes = Counter(DIGESTS)
    expected = [
        (
            row[0],
            canonical_rows[key][0],
            group_sizes[key],
            row is canonical_rows[key],
            key,
        )
        for row, key in zip(ROWS, DIGESTS)
    ]
    assert_rows(
        exact_duplicate_groups(
            with_conflicting_columns(documents(spark, ROWS)), max_words
        ),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_text(spark, explained):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    )
    assert "row_number(), 1, Partial" in explained(deduplicated_df)
    assert_rows(
        deduplicated_df,
        append_conflicting_values(get_min_id_row_by_key(ROWS, DIGESTS).values()),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPY_GROUPS_SQL).fetchall()
    assert_rows(queries.group_exact_copies(spark, sample_dir), expected)


def test_duplicate_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000)
    for n_duplicates in (400, 300, 200, 100):
        df = df.union(spark.range(n_duplicates))
    candidates_df, unique_df = build_duplicate_filter(
        df, F.xxhash64("id"), 21_000
    ).split(df, F.xxhash64("id"))
    candidate_ids = [row.id for row in candidates_df.collect()]
    assert sum(value < 400 for value in candidate_ids) == 1400
    assert len(candidate_ids) < 1400 + 0.03 * 20_000
    assert unique_df.count() == 21_000 - len(candidate_ids)


def test_bloom_filter_respects_max_words(spark):
    df = spark.range(5000)
    bloom = build_bloom_filter(df, F.xxhash64("id"), max_words=100)
    assert bloom.words.count() <= 100
    assert bloom.split(df, F.xxhash64("id"))[1].isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(spark, configured):
    configured("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 6000, 0, id) AS key")
    groups_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = salted_join(skewed_df, 9000, groups_df, ["key"], F.xxhash64("id"))
    partition_sizes = Counter(
        partition_id
        for partition_id, in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 9000
    assert max(partition_sizes.values()) < 2500
