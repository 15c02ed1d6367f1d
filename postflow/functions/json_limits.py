"""Rewrite JSON to fit Spark's parser limits: 1,000 nesting levels and 1,000 digits per number.

The parser rejects the entire line if any field exceeds these limits, even one that is never read. The rewrite only
collapses deep nesting and truncates long numbers, and the result is valid JSON if and only if the original is.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DEPTH = 400
_MAX_DIGITS = 300
_PROBE_BYTES = 20
_STRING_PATTERN = r'"(?:[^"\\]++|\\(?s:.)?)*+"?'


@cache
def within_parser_limits(name: str) -> Column:
    """Fit the named JSON column to the parser limits, rewriting only lines with many brackets or long digit runs."""
    text = F.col(name)
    open_bracket_count = F.octet_length(text) - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    may_exceed_depth = (F.octet_length(text) > 4 * _MAX_DEPTH) & (
        open_bracket_count > 2 * _MAX_DEPTH
    )
    may_exceed_limits = (F.octet_length(text) > 1000) & (
        may_exceed_depth | _may_have_long_number(text)
    )
    with_truncated_numbers = F.regexp_replace(
        text, f"({_STRING_PATTERN})|([0-9]{{1,{_MAX_DIGITS}}}+)[0-9]*+", "$1$2"
    )
    return F.when(
        may_exceed_limits, _collapse_deep_nesting(with_truncated_numbers)
    ).otherwise(text)


def _may_have_long_number(text: Column) -> Column:
    """Probe at a stride that detects every run of ``_MAX_DIGITS`` digits. A full scan costs as much as parsing."""

    def has_digit_run(line_bytes: Column) -> Column:
        offsets = F.sequence(
            F.lit(1), F.length(line_bytes) + 1, F.lit(_MAX_DIGITS - _PROBE_BYTES)
        )
        digits_pattern = rf"\A[0-9]{{{_PROBE_BYTES}}}"
        return F.exists(
            offsets,
            lambda offset: F.substring(line_bytes, offset, _PROBE_BYTES)
            .cast("string")
            .rlike(digits_pattern),
        )

    return F.exists(F.array(text.cast("binary")), has_digit_run)


def _collapse_deep_nesting(text: Column) -> Column:
    """Separately validate each array or object at a depth divisible by ``_MAX_DEPTH``, replacing valid ones with ``[]``.

    The accumulator's ``parts`` field is a stack holding the partial JSON of the containers still open at those depths.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        stack = acc["parts"]
        depth = acc["depth"] + is_opening.cast("int") - is_closing.cast("int")
        placeholder = F.when(
            F.isnull(F.try_parse_json(F.concat(stack[0], token))), "?"
        ).otherwise("[]")
        stack = (
            F.when(
                is_opening & (depth > 0) & (depth % _MAX_DEPTH == 0),
                F.concat(F.array(token), stack),
            )
            .when(
                is_closing & (depth > 0) & (acc["depth"] % _MAX_DEPTH == 0),
                _append_to_top(_pop_stack(stack), placeholder),
            )
            .otherwise(_append_to_top(stack, token))
        )
        return F.struct(depth.alias("depth"), stack.alias("parts"))

    tokens = F.regexp_extract_all(
        text, F.lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++'), 0
    )
    initial_state = F.struct(F.lit(0).alias("depth"), F.array(F.lit("")).alias("parts"))
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda acc: F.when(acc["depth"] == 0, acc["parts"][0]).otherwise("?"),
    )


def _pop_stack(stack: Column) -> Column:
    return F.slice(stack, 2, F.size(stack))


def _append_to_top(stack: Column, text: Column) -> Column:
    return F.concat(F.array(F.concat(stack[0], text)), _pop_stack(stack))
