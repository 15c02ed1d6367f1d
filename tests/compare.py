"""Helpers for comparing DataFrame results as multisets of rows."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime

from tests.brute_force import INVALID_JSON, load

JSON_COLUMNS = ("entities", "user", "document")


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to UTC."""
    return [tuple(map(_to_utc, row)) for row in df.collect()]


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring row order and JSON formatting."""
    assert_collected_rows(df.columns, collect_rows(df), expected)


def assert_collected_rows(columns, rows, expected):
    """Like ``assert_rows``, for rows that have already been collected."""

    def to_multiset(tuples):
        return Counter(
            tuple(_normalize_value(*cell) for cell in zip(columns, row, strict=True))
            for row in tuples
        )

    actual_counts = to_multiset(rows)
    expected_counts = to_multiset(expected)
    unexpected, missing = (
        [f"{row!r:.600}" for row in diff]
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected + missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_value(column_name, value):
    if column_name in JSON_COLUMNS and (parsed := load(value)) is not INVALID_JSON:
        return json.dumps(parsed, sort_keys=True)
    return value
