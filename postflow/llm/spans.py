"""Regex rules that find text spans, and column expressions that format or redact them.

Offsets are zero-based code point positions, and the end offset is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A matched range of text, labeled with its kind."""

    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A rule that selects the leftmost non-overlapping matches of a pattern, filtered by the ``accepts`` predicate."""

    kind: str
    pattern: re.Pattern[str]
    accepts: Callable[[re.Match[str]], bool] = bool


def find_matching_spans(
    rules: Sequence[Rule], text: str, start: int = 0, end: int | None = None
) -> list[Span]:
    """Return the spans that the rules match between ``start`` and ``end``. Spans of different kinds may overlap."""
    return [
        Span(rule.kind, *match.span())
        for rule in rules
        for match in rule.pattern.finditer(
            text, start, len(text) if end is None else end
        )
        if rule.accepts(match)
    ]


def count_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column, kinds: Sequence[str], sort_by: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by ``sort_by``. Kinds sort in ``kinds`` order."""

    def to_sort_struct(span: Column) -> Column:
        kind_rank = F.array_position(F.array(*map(F.lit, kinds)), span["kind"])
        sort_keys = [
            (kind_rank if name == "kind" else span[name]).alias(name)
            for name in sort_by
        ]
        return F.struct(
            *sort_keys,
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("label"),
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sort_struct))["label"], ",")


def redact_spans(text: Column, spans: Column, marker: str = "") -> Column:
    """Replace each span with ``marker``. Overlapping spans are merged, and null ``spans`` leave the text unchanged."""
    intervals = F.sort_array(
        F.transform(spans, lambda span: F.array(span["start"], span["end"]))
    )

    def redact_interval(acc: Column, interval: Column) -> Column:
        chunk = F.concat(
            F.substring(text, acc["at"] + 1, interval[0] - acc["at"]), F.lit(marker)
        )
        prefix = F.when(interval[0] < acc["at"], acc["head"]).otherwise(
            F.concat(acc["head"], chunk)
        )
        return F.struct(
            prefix.alias("head"), F.greatest(acc["at"], interval[1]).alias("at")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["head"], F.substr(text, acc["at"] + 1))

    return F.coalesce(
        F.aggregate(
            intervals,
            F.struct(F.lit("").alias("head"), F.lit(0).alias("at")),
            redact_interval,
            append_remainder,
        ),
        text,
    )
