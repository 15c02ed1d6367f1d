"""Validate stored wide rows against rows rebuilt from their raw JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import WIDE_FIELDS, is_post, is_reply
from postflow.functions.json_values import has_whitespace_outside_strings, is_same_json
from postflow.operators.parsing import parse_activity, with_column_computed_once
from postflow.operators.rows import alias_columns, wide_columns, with_nested_json
from postflow.operators.spans import any_of
from postflow.schemas import COUNT_COLUMNS, ROW_KEY

_TEXT_COLUMNS = ("id_str", "created_at", "tweet_handle", "text")
_JSON_COLUMNS = ("entities", "user")


def audit_rows(stored: DataFrame) -> DataFrame:
    """Add ``rebuilt`` and ``defects`` to wide rows.

    ``rebuilt`` is the wide row derived from the raw text with the stored counts, or null if that text isn't a post.
    ``defects`` lists the failed checks: ``reply``, ``bad_raw``, ``key`` and any columns that differ from ``rebuilt``.
    """
    parsed = with_nested_json(
        parse_activity(stored, "raw_tweet", WIDE_FIELDS), "raw_tweet"
    )
    wide_row = wide_columns("raw_tweet") | {name: F.col(name) for name in COUNT_COLUMNS}
    rebuilt = with_column_computed_once(
        parsed, "rebuilt", F.when(is_post(), F.struct(*alias_columns(wide_row)))
    )
    checks = {
        "key": F.struct(*ROW_KEY) == F.struct(*(f"rebuilt.{name}" for name in ROW_KEY)),
        **{name: F.equal_null(name, f"rebuilt.{name}") for name in _TEXT_COLUMNS},
        **{name: _json_matches_rebuilt(name) for name in _JSON_COLUMNS},
    }
    mismatches = F.array(*(F.when(~check, name) for name, check in checks.items()))
    failed_checks = F.when(F.isnull("rebuilt"), F.array(F.lit("bad_raw"))).otherwise(
        mismatches
    )
    # Avoid ``array_compact``, which would make all of the comparisons fall back from codegen to interpreted mode.
    defects = F.array_except(
        F.array_append(failed_checks, F.when(is_reply(), "reply")), F.array(F.lit(None))
    )
    return with_column_computed_once(rebuilt, "defects", defects).select(
        *stored.columns, "rebuilt", "defects"
    )


def has_non_compact_json() -> Column:
    """Check whether an audited row has non-compact JSON columns. This isn't a defect, but a repair compacts them."""
    return any_of(
        [
            (F.col(name) != F.col(f"rebuilt.{name}"))
            & has_whitespace_outside_strings(F.col(name))
            for name in _JSON_COLUMNS
        ]
    )


def _json_matches_rebuilt(name: str) -> Column:
    """Compare stored and rebuilt JSON. String equality covers nearly every row; only the rest are parsed."""
    stored = F.col(name)
    expected = F.col(f"rebuilt.{name}")
    return F.equal_null(stored, expected) | F.coalesce(
        is_same_json(stored, expected), F.lit(False)
    )
