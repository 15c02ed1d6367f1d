"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Text is lowercased (A-Z only) and split on ASCII whitespace, and each shingle of ``shingle_words`` words is hashed with
XXH64. A fingerprint bit is set if it is set in more than half of those hashes. A text with fewer words forms a single
shingle. A null text, or one without words, has fingerprint zero and is matched like any other.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postflow.llm.batches import BatchResult, map_texts
from postflow.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    doc_order_key,
    unique_column_name,
    text_or_empty,
)
from postflow.llm.facts import join_documents
from postflow.llm.popcount_grid import find_spanning_edges
from postflow.llm.skew import salted_join
from postflow.operators.graph import connected_components
from postflow.operators.lineage import (
    materialize_parquet,
    materialize_parquet_with_metrics,
)

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16

# With two-bit segments, about one unrelated pair in ten thousand shares a grid cell. Above this row count, checking
# those false candidates costs more than using the finest grid. Both settings find the same edges.
_ROWS_FOR_WIDE_SEGMENTS = 50_000_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Duplicate rows and rows with null ids are preserved. ``component_id`` is
    null only if every id in the component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with the smallest id, nulls last."""
    is_canonical = F.col("first") == doc_order_key("text_hash")
    candidates = _assign_components(docs, shingle_words, max_distance).where(
        ~is_canonical | (F.col("size") > 1)
    )
    duplicate_keys = (
        candidates.groupBy(*DOC_KEY, is_canonical.alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    duplicate_keys, metrics = materialize_parquet_with_metrics(
        duplicate_keys, n=F.count("*"), n_repeated=F.count_if("stays")
    )
    unique_docs = join_documents(
        docs, duplicate_keys.select(*DOC_KEY), "left_anti", metrics["n"]
    )
    if not metrics["n_repeated"]:
        return unique_docs
    canonical_copies = join_documents(
        docs,
        duplicate_keys.where("stays").select(*DOC_KEY),
        "left_semi",
        metrics["n_repeated"],
    )
    rank_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy("doc_id", F.xxhash64(text_or_empty())).orderBy(
        "text"
    )
    return unique_docs.union(
        canonical_copies.withColumn(rank_col, F.row_number().over(dedup_window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint, fingerprint group ``size`` and its component's canonical row (``first``).

    Exact duplicates share a fingerprint, so the search runs on distinct fingerprints, regardless of their row counts.
    """
    fingerprints = map_texts(
        select_keyed_texts(docs),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )
    fingerprints, metrics = materialize_parquet_with_metrics(
        fingerprints, n=F.count("*")
    )
    min_doc_key = F.min(doc_order_key("text_hash")).alias("first")
    fingerprint_groups = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(min_doc_key, F.count("*").alias("size"))
    )
    segment_bits = 2 if metrics["n"] <= _ROWS_FOR_WIDE_SEGMENTS else 1
    edges = find_spanning_edges(
        fingerprint_groups.select("fingerprint"), max_distance, segment_bits
    )
    with_leaders = fingerprint_groups.join(
        _find_component_leaders(fingerprint_groups, edges), "fingerprint", "left"
    )
    groups = with_leaders.select(
        "fingerprint", "size", F.coalesce("leader", "first").alias("first")
    )
    return salted_join(
        fingerprints, metrics["n"], groups, ["fingerprint"], F.xxhash64(*DOC_KEY)
    )


def _find_component_leaders(
    fingerprint_groups: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the canonical row of the connected component, as ``leader``, for each fingerprint that has an edge."""
    components = connected_components(edges)
    members = components.selectExpr("node AS fingerprint", "component").join(
        fingerprint_groups.drop("size"), "fingerprint"
    )
    members, metrics = materialize_parquet_with_metrics(members, n=F.count("*"))
    leaders = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    with_leaders = salted_join(
        members, metrics["n"], leaders, ["component"], F.xxhash64("fingerprint")
    )
    return with_leaders.select("fingerprint", "leader")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> BatchResult:
    return None, [
        [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash. On bytes, ``lower`` and ``split`` are ASCII-only, as the fingerprint requires."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )
