"""Join per-document facts back to the corpus while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.bloom import build_bloom_filter
from postflow.llm.documents import unique_column_name, text_or_empty
from postflow.operators.joins import fits_broadcast


def join_documents(
    docs: DataFrame, facts: DataFrame, how: str, n_facts: int | None = None
) -> DataFrame:
    """Join documents to materialized ``facts`` on ``DOC_KEY``. Inner and left joins add the non-key fact columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. No text is shuffled if the measured size of the facts
    allows a broadcast. Otherwise only documents that pass a Bloom filter of the facts' ids are shuffled.
    """
    doc_id_col = unique_column_name(docs, "fact_doc_id")
    text_hash_col = unique_column_name(docs, "fact_text_hash")
    renamed_df = facts.withColumnsRenamed(
        {"doc_id": doc_id_col, "text_hash": text_hash_col}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        F.xxhash64(text_or_empty()) == F.col(text_hash_col)
    )
    if fits_broadcast(renamed_df, n_facts):
        return docs.join(F.broadcast(renamed_df), join_condition, how).drop(
            doc_id_col, text_hash_col
        )
    hashed_id = F.xxhash64(F.col("doc_id").cast("bigint"))
    candidates_df, unmatched_df = build_bloom_filter(facts, hashed_id).split(
        docs, hashed_id
    )
    joined_df = candidates_df.join(renamed_df, join_condition, how).drop(
        doc_id_col, text_hash_col
    )
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
