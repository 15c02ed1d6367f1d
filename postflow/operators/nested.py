"""Merge each document's fields with ``_id``, ``tweet_handle`` and ``retweet`` into a variant queryable by path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.json_limits import within_parser_limits
from postflow.functions.json_values import variant_integer, variant_string
from postflow.operators.parsing import ensure_parser_settings

# A variant's exact numbers have up to 38 digits, no exponent and no bare ".0". Its strings can't hold lone surrogates.
_HIGH, _LOW = r"\\ud[89ab]..", r"\\ud[c-f].."
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]{38}|[0-9.]++e|[0-9]++\.0++\b)"
_LOSSY_JSON_PATTERN = (
    f"(?i){_LOSSY_NUMBER_PATTERN}|{_HIGH}(?!{_LOW})|{_LOW}(?<!{_HIGH}{_LOW})"
)


def to_nested_documents(documents: DataFrame) -> DataFrame:
    """Add the ``NESTED_DOCUMENTS_LAYOUT`` columns to documents. ``doc`` must be a non-empty JSON object.

    ``members`` is a variant, so ``members:user.screen_name`` reads a field without parsing. The few documents that a
    variant can't represent losslessly also keep their JSON text in ``exact_json``.
    """
    ensure_parser_settings(documents.sparkSession)
    metadata_json = F.to_json(
        F.struct("_id", "tweet_handle", "retweet"), {"ignoreNullFields": "false"}
    )
    doc_json = F.rtrim("doc", F.lit(" \t\r\n"))
    # The last duplicate key wins, so the appended fields override document fields with the same name.
    merged_json = F.concat(
        F.left(doc_json, F.length(doc_json) - 1),
        F.lit(","),
        F.substr(metadata_json, F.lit(2)),
    )
    parseable_json = within_parser_limits("merged")
    is_lossy = (parseable_json != F.col("merged")) | F.col("merged").rlike(
        _LOSSY_JSON_PATTERN
    )
    output_cols = {
        "members": F.try_parse_json(parseable_json),
        "exact_json": F.when(is_lossy, F.col("merged")),
    }
    return (
        documents.withColumn("merged", merged_json)
        .withColumns(output_cols)
        .drop("merged")
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each stored document as JSON, along with selected fields and its top-level field count."""
    return documents.select(
        "_id",
        variant_string(_get_variant_field("tweet_handle")).alias("tweet_handle"),
        _get_variant_field("retweet").cast("boolean").alias("retweet"),
        variant_integer(_get_variant_field("user.id")).alias("user_id"),
        variant_string(_get_variant_field("text")).alias("text"),
        F.size(F.col("members").cast("map<string, variant>")).alias("n_members"),
        F.coalesce("exact_json", F.to_json("members")).alias("document"),
    )


def _get_variant_field(path: str) -> Column:
    return F.try_variant_get("members", f"$.{path}", "variant")
