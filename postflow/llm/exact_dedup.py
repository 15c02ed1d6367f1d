"""Two-pass exact deduplication that shuffles only candidate duplicate rows.

The first pass builds a Bloom filter of the hashes that may be duplicated. In the second, rows that the filter rules
out are unique and pass straight through. The remaining candidates are grouped by SHA-256 to eliminate false positives.
If ``max_filter_words`` is too small for the number of duplicated texts, there are more candidates but the same result.

Texts are compared after collapsing consecutive ASCII whitespace to one space, with null treated as empty. Exactly one
row is kept per text, even among identical rows: the one with the smallest ``doc_id``, with null ids sorted last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.bloom import MAX_WORDS, build_duplicate_filter
from postflow.llm.documents import doc_order_key, unique_column_name, text_or_empty
from postflow.llm.skew import salted_join
from postflow.operators.lineage import materialize_parquet_with_metrics


def exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return each row's duplicate group as ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    digests_df = docs.select(
        "doc_id",
        F.sha2(_normalize_text(), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests_df, metrics = materialize_parquet_with_metrics(digests_df, n=F.count("*"))
    hash_col = F.xxhash64("text_sha256")
    candidates_df, unique_df = build_duplicate_filter(
        digests_df, hash_col, metrics["n"], max_filter_words
    ).split(digests_df, hash_col)
    candidates_df, metrics = materialize_parquet_with_metrics(
        candidates_df, n=F.count("*")
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min(doc_order_key("row")).alias("first"), F.count("*").alias("size")
    )
    joined_df = salted_join(
        candidates_df, metrics["n"], groups_df, ["text_sha256"], F.xxhash64("row")
    )
    return joined_df.selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "size AS group_size",
        "`row` = first.`row` AS kept",
        "text_sha256",
    ).union(unique_df.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256"))


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns. Each task shuffles only its top-ranked row per text."""
    hash_col = unique_column_name(docs, "hash")
    rank_col = unique_column_name(docs, "place")
    hashed_df = docs.withColumn(hash_col, F.xxhash64(_normalize_text()))
    duplicate_filter = build_duplicate_filter(
        hashed_df, F.col(hash_col), docs.count(), max_filter_words
    )
    candidates_df, unique_df = duplicate_filter.split(hashed_df, F.col(hash_col))
    dedup_window = Window.partitionBy(F.sha2(_normalize_text(), 256)).orderBy(
        F.asc_nulls_last("doc_id"), "text"
    )
    deduplicated_df = (
        candidates_df.withColumn(rank_col, F.row_number().over(dedup_window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique_df.union(deduplicated_df).drop(hash_col)


def _normalize_text() -> Column:
    """Collapse consecutive ASCII whitespace to one space. Skipping single spaces avoids most replacements."""
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
