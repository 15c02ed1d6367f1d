"""Strict, typed field extraction from JSON strings.

Spark's JSON functions are lenient: they ignore trailing content, accept single quotes and coerce any
value to a string on request. A store must not accept ``{"text": 5} junk`` as a post, so this module
requires the input to be exactly one object and treats a field of the wrong type as missing.

A single ``from_json`` call parses only the requested fields and is enough for nearly every line. Variants
preserve the JSON type but cost twice as much, so they are used only when that result is ambiguous.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session settings that these functions rely on: allow duplicate keys within an object, and keep sibling
# fields when one field has the wrong type.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.json.enablePartialResults": "true",
}

_VALUES = "values"
_ERROR = "error"
# Randomized so that input data cannot collide with the marker.
_END_MARKER = f"end_{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}
# Matches an object, array, number or boolean that ``from_json`` has coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{]|(?:[-+.0-9Ee]+|true|false|"-?Infinity")\z)'


@dataclass(frozen=True)
class JsonField:
    """A JSON field at a dotted path. Subclasses define how it is parsed and validated."""

    path: str
    read_as: ClassVar[str | None] = "string"

    def value(self, parsed: Column, text: Column) -> Column:
        """Extract the typed value, given ``text`` and its ``parse_object`` result."""
        raw_value = _get_root_object(parsed)
        for name in self.path.split("."):
            raw_value = raw_value[name]
        return self._convert(raw_value, text)

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return raw_value


class Integer(JsonField):
    """A JSON integer or a string of ASCII digits, from 0 to 2^63 - 1."""

    max_digits: ClassVar[int] = 19

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return _to_integer(raw_value, self.max_digits)


class String(JsonField):
    """A JSON string."""

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return F.when(
            ~raw_value.rlike(_MAYBE_NON_STRING_PATTERN)
            | _is_string(variant_at(text, self.path)),
            raw_value,
        )


@dataclass(frozen=True)
class Number(JsonField):
    """An unquoted, possibly negative JSON integer that fits the integer type ``kind``."""

    kind: str
    read_as = "bigint"

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return raw_value.try_cast(self.kind)


class Boolean(JsonField):
    """JSON ``true`` or ``false``."""

    read_as = "boolean"


class IsPresent(JsonField):
    """Whether the field exists and isn't null."""

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return F.isnotnull(raw_value)


class IsObject(IsPresent):
    """Whether the field is an object."""

    read_as = None


@dataclass(frozen=True)
class ArrayField(JsonField):
    """The distinct values of the field ``name`` in an array of objects. Invalid elements are skipped."""

    name: str
    read_as = "variant"

    def _values(self, raw_value: Column, data_type: str) -> Column:
        return F.try_variant_get(
            raw_value, "$", f"array<struct<`{self.name}`: {data_type}>>"
        )[self.name]


class Integers(ArrayField):
    """Integers, as ``Integer`` defines them, from an array of objects."""

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return _distinct_except(
            F.transform(self._values(raw_value, "variant"), variant_integer), None
        )


class Strings(ArrayField):
    """Non-empty strings from an array of objects."""

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return _distinct_except(self._strings(raw_value), None, "")

    def _strings(self, raw_value: Column) -> Column:
        # Any value can be read as a string, but only a string can be read as binary.
        return self._values(raw_value, "binary").cast("array<string>")


class LowerCaseStrings(Strings):
    """Lowercased, non-empty strings from an array of objects."""

    def _strings(self, raw_value: Column) -> Column:
        return F.transform(super()._strings(raw_value), F.lower)


class Handles(LowerCaseStrings):
    """Like ``LowerCaseStrings``, but keeps empty strings."""

    def _convert(self, raw_value: Column, text: Column) -> Column:
        return _distinct_except(self._strings(raw_value), None)


def parse_object(text: Column, fields: Iterable[JsonField]) -> Column:
    """Parse the given fields from ``text``, for use with ``is_valid_object`` and ``JsonField.value``.

    To detect trailing content, the text is wrapped in an array whose second element is an end marker. The
    parser reaches that marker only if nothing but whitespace follows the first value.
    """
    schema_tree: dict = {_END_MARKER: "boolean"}
    for field in fields:
        *parents, leaf = field.path.split(".")
        node = schema_tree
        for name in parents:
            node = node.setdefault(name, {})
        node.setdefault(leaf, field.read_as or {})
    return F.from_json(
        _wrap_in_envelope(text),
        f"`{_VALUES}` array<{_build_struct_ddl(schema_tree)}>, {_ERROR} string",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_object(parsed: Column, text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object. Treat a null result as false."""
    reached_end = F.get(parsed[_VALUES], 1)[_END_MARKER]
    # ``from_json`` doesn't distinguish syntax errors from field type mismatches.
    has_valid_syntax = F.isnull(parsed[_ERROR]) | F.isnotnull(F.try_parse_json(text))
    return F.when(F.isnotnull(_get_root_object(parsed)) & reached_end, has_valid_syntax)


def may_have_field(text: Column, *names: str) -> Column:
    """Prefilter on field names. Much cheaper than parsing, with no false negatives even for escaped names.

    The names must contain only lowercase letters and underscores.
    """
    has_escaped_letter = text.contains("\\u00") & text.rlike(r"\\u00[5-7]")
    return (
        reduce(or_, (text.contains(f'"{name}"') for name in names)) | has_escaped_letter
    )


def variant_at(text: Column, path: str) -> Column:
    """Extract the value at a dotted path of a valid object as a variant. This parses the entire text."""
    return F.try_variant_get(F.try_parse_json(text), f"$.{path}", "variant")


def variant_integer(value: Column) -> Column:
    """Convert a variant to a bigint, or null if it isn't a valid ``Integer``."""
    has_valid_type = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(has_valid_type, _to_integer(value.cast("string"), Integer.max_digits))


def variant_string(value: Column) -> Column:
    """Return a variant's string value, or null if it holds another type."""
    return F.when(_is_string(value), value.cast("string"))


def compact_json_fields(text: Column, names: Iterable[str]) -> Column:
    """Extract the named fields of a valid object into a struct of compact JSON strings.

    Key order is preserved. String fields are returned unquoted.
    """
    return F.from_json(text, ", ".join(f"`{name}` string" for name in names))


def canonical_json_field(text: Column, name: str) -> Column:
    """Return a field of a valid object as compact JSON with sorted keys, or null if it is missing or null."""
    return F.nullif(F.to_json(variant_at(text, name)), F.lit("null"))


def is_same_json(candidate: Column, reference: Column) -> Column:
    """Check whether ``candidate`` is exactly one JSON value and equals the valid JSON ``reference``.

    Whitespace, escaping, key order and number formatting are ignored. Treat a null result as false.
    """
    # Reserializing normalizes everything but key order, and is much cheaper than sorting keys via a variant.
    normalized = _reserialize(candidate)
    canonical_candidate, canonical_reference = (
        F.to_json(F.try_parse_json(text))
        for text in (normalized, _reserialize(reference))
    )
    return (normalized == _wrap_with_end_marker(reference)) | (
        canonical_candidate == canonical_reference
    )


def has_whitespace_outside_strings(text: Column) -> Column:
    """Check whether valid JSON contains whitespace outside string literals."""
    return text.rlike(r'\A(?:[^"\s]++|"(?:[^"\\]++|\\.)*+")*+\s')


def mask_literals(text: Column) -> Column:
    """Replace most strings and numbers with ``"0"`` and ``0``, so that lines with the same structure compare equal.

    Keys, types and validity are preserved. A quote after a letter can't open a string, so when followed by a colon
    it ends a key. Only a well-formed value that follows such a key is replaced.
    """
    string_pattern = r'(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?=[\]}, ])"
    number_array_pattern = rf"(\[){number_pattern}(?:, ?{number_pattern})*+(\])"
    return F.regexp_replace(
        text,
        rf'":(?<=[a-z]":) ?(?:{string_pattern}|{number_pattern}|{number_array_pattern})',
        r'":$1$2\0$3$1',
    )


def _wrap_with_end_marker(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_VALUES}":'), _wrap_with_end_marker(text), F.lit("}"))


def _reserialize(text: Column) -> Column:
    """Reserialize the value and end marker with Spark's whitespace, escaping and number formatting."""
    return F.from_json(
        _wrap_in_envelope(text), f"`{_VALUES}` string", _STRICT_JSON_OPTIONS
    )[_VALUES]


def _get_root_object(parsed: Column) -> Column:
    return F.get(parsed[_VALUES], 0)


def _build_struct_ddl(schema_tree: dict | str) -> str:
    if isinstance(schema_tree, str):
        return schema_tree
    return (
        "struct<"
        + ", ".join(
            f"`{name}`: {_build_struct_ddl(subtree)}"
            for name, subtree in schema_tree.items()
        )
        + ">"
    )


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _to_integer(text: Column, max_digits: int) -> Column:
    return F.regexp_extract(text, rf"\A0*[0-9]{{1,{max_digits}}}\z", 0).try_cast(
        "bigint"
    )


def _distinct_except(values: Column, *excluded: str | None) -> Column:
    return F.coalesce(F.array_except(values, F.array(*map(F.lit, excluded))), F.array())
