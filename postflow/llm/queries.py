"""Queries that run each operator with production settings on a directory of ``<table>.parquet`` corpus tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import personal_data, secret_scan
from postflow.llm.decontamination import find_contamination
from postflow.llm.documents import text_or_empty
from postflow.llm.exact_dedup import exact_duplicate_groups
from postflow.llm.main_text import extract_main_text
from postflow.llm.packing import pack_pieces
from postflow.llm.passages import find_duplicate_passages
from postflow.llm.sharding import shard_documents
from postflow.llm.simhash import near_duplicate_groups
from postflow.llm.spans import count_of_kind, format_spans
from postflow.llm.tokens import tokenize_into_pieces, vocabulary_path
from postflow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
N_SHARDS = 40

# DuckDB SQL equivalent of ``group_exact_copies``.
EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, all spans in text order, and random string count."""
    detections = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), vocabulary_path(SECRET_VOCABULARY)
    )
    kinds = [rule.kind for rule in secret_scan.RULES]
    report_columns = _span_report_columns(
        kinds, F.col("random_spans"), [secret_scan.RANDOM_KIND], order=("start", "kind")
    )
    return detections.select(
        *report_columns, F.size("random_spans").cast("bigint").alias("n_random")
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, all spans by kind, and model and added span counts."""
    docs = read_table(spark, data_dir, "documents")
    detections = personal_data.find_personal_data(
        docs,
        personal_data.train_tagger(personal_data.build_weakly_labelled_snippets(docs)),
    )
    report_columns = _span_report_columns(
        personal_data.KINDS, F.col("added_spans"), [], order=("kind", "start")
    )
    counts = [
        F.size(f"{source}_spans").cast("bigint").alias(f"n_{source}")
        for source in ("model", "added")
    ]
    return detections.select(*report_columns, *counts)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents and return each piece's position in its document and in its training sequence."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all passages of at least 50 words that are near-duplicates of a passage in an earlier document."""
    return find_duplicate_passages(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    The sharding strategy (``law``) balances bytes. It cannot predict assignments for a larger shard count, so
    ``grown_shard`` is null.
    """
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), N_SHARDS, ["doc_id", checksum]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's id, URL, extracted main text and text length."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and return each document's canonical id, group size and text digest."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out a third of the labels for evaluation."""
    return train_toxicity(docs, labels.where(~_is_held_out()))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _span_report_columns(
    kinds: Sequence[str],
    added_spans: Column,
    added_kinds: Sequence[str],
    order: Sequence[str],
) -> list[Column]:
    rule_spans = F.col("rule_spans")
    return [
        F.col("doc_id"),
        *(count_of_kind(rule_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(rule_spans, kinds, order), 256).alias("base_sha256"),
        format_spans(
            F.concat(rule_spans, added_spans), [*kinds, *added_kinds], order
        ).alias("spans"),
    ]
