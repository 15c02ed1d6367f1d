"""Helpers for identifying corpus rows that tolerate null or duplicate ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ("doc_id", "text_hash")


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` and ``text`` columns. Rows share a key only if both their id and text match."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def doc_order_key(*tie_breakers: str) -> Column:
    """Return a struct sort key whose minimum over a group is the row with the smallest ``doc_id``, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers)


def unique_column_name(df: DataFrame, candidate_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate_name in existing_names:
        candidate_name += "_"
    return candidate_name


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``cols``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)
