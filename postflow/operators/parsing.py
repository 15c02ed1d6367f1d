"""Parse a column of JSON lines into typed fields, reading each line once."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postflow.functions.activity import (
    ACTIVITY,
    ENTITY_FIELDS,
    FIELDS,
    POST_FIELDS,
    is_post,
)
from postflow.functions.json_limits import within_parser_limits
from postflow.functions.json_values import (
    REQUIRED_SETTINGS,
    JsonField,
    Number,
    String,
    is_valid_object,
    parse_object,
)
from postflow.operators.keyed import first_per_key
from postflow.schemas import ARRIVAL_ORDER, STRING

_READABLE, _PARSED = "_readable", "_parsed"


def ensure_parser_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` to the session where needed. Sessions from ``build_session`` already have them."""
    for setting, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(setting) != value:
            spark.conf.set(setting, value)


def parse_activity(df: DataFrame, json_col: str, fields: Iterable[str]) -> DataFrame:
    """Add the struct ``activity`` with the named ``FIELDS`` parsed from ``json_col``.

    The struct is null where the text isn't exactly one JSON object. This never fails on malformed input,
    and it also supports streaming DataFrames.
    """
    return _with_parsed_struct(
        df, json_col, ACTIVITY, {name: FIELDS[name] for name in fields}
    )


def parse_entities(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add the struct ``terms`` with the named ``ENTITY_FIELDS`` parsed from the wide rows' ``entities`` column."""
    return _with_parsed_struct(
        df, "entities", "terms", {name: ENTITY_FIELDS[name] for name in fields}
    )


def parse_row(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Add the struct ``row``, parsed with a schema of strings and integers. Values that don't fit their type are null."""
    return _with_parsed_struct(
        df, json_col, "row", {field.name: _member_for(field) for field in schema}
    )


def extract_post_deliveries(records: DataFrame, *fields: str) -> DataFrame:
    """Return the log records that are posts, including replies and duplicates, with their fields as columns.

    The result has the input columns, ``POST_FIELDS`` and any additional ``fields``.
    """
    parsed = parse_activity(records, "msg_value", (*POST_FIELDS, *fields))
    return parsed.where(is_post()).select(*records.columns, f"{ACTIVITY}.*")


def get_first_deliveries(records: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate posts by earliest arrival, returning ``id``, the arrival columns and the named ``fields``."""
    deliveries = extract_post_deliveries(records, *fields).select(
        "id", *ARRIVAL_ORDER, *fields
    )
    return first_per_key(deliveries, ["id"], ARRIVAL_ORDER)


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Like ``withColumn``, but avoid re-evaluating an expensive expression in downstream filters.

    Catalyst inlines a projected expression into every filter that references it. Producing the column with
    a generator blocks that predicate pushdown, while filters on the other columns still reach the scan.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def _with_parsed_struct(
    df: DataFrame, json_col: str, output_col: str, members: dict[str, JsonField]
) -> DataFrame:
    ensure_parser_settings(df.sparkSession)
    parse_expr, validated_struct = _build_parse_expressions(tuple(members.items()))
    parsed = df.withColumn(_READABLE, within_parser_limits(json_col)).withColumn(
        _PARSED, parse_expr
    )
    return with_column_computed_once(parsed, output_col, validated_struct).drop(
        _READABLE, _PARSED
    )


def _member_for(field: StructField) -> JsonField:
    return (
        String(field.name)
        if field.dataType == STRING
        else Number(field.name, field.dataType.simpleString())
    )


@cache
def _build_parse_expressions(
    members: tuple[tuple[str, JsonField], ...],
) -> tuple[Column, Column]:
    """Build the parse and validated struct expressions. Cached because streams reuse them in every micro-batch."""
    values = F.struct(*(_member_value(member).alias(name) for name, member in members))
    return parse_object(F.col(_READABLE), [member for _, member in members]), F.when(
        _is_complete_object(), values
    )


@cache
def _member_value(member: JsonField) -> Column:
    return member.value(F.col(_PARSED), F.col(_READABLE))


@cache
def _is_complete_object() -> Column:
    return is_valid_object(F.col(_PARSED), F.col(_READABLE))
