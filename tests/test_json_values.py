"""Tests for strict parsing of JSON lines. All input lines, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from postflow.functions.activity import FIELDS, WIDE_FIELDS, field, may_be_in_range
from postflow.functions.json_values import is_same_json, may_have_field, mask_literals
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import to_wide_rows
from postflow.reports.schema_census import profile_json_paths
from tests.brute_force import ParsedLine, get_typed_field, get_int_field, load, strings
from tests.odd_data import MALFORMED_LINES, EdgeCaseRowGenerator, make_post_json


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def read(spark, lines, field_name):
    return [
        row[0]
        for row in parse_activity(make_lines_df(spark, lines), "line", [field_name])
        .select(field(field_name))
        .collect()
    ]


@pytest.fixture(scope="module")
def mutated_lines():
    """Return edge-case lines, plus copies with one character randomly inserted, replaced or removed."""
    rng = random.Random(7)
    base_lines = [
        line for line in EdgeCaseRowGenerator(2).lines if line and len(line) < 2000
    ]
    lines = [*MALFORMED_LINES, *base_lines]
    for line in rng.choices(base_lines, k=8000):
        pos = rng.randrange(len(line))
        lines.append(
            line[:pos]
            + rng.choice([*'{}[]",:\\ 0-.etn\t', ""])
            + line[pos + rng.randrange(2) :]
        )
    return lines


def test_integer_field_accepts_only_digits_within_63_bits(spark):
    cases = {
        "0": 0,
        '"007"': 7,
        "798000000000000001": 798000000000000001,
        f'"{2**63 - 1}"': 2**63 - 1,
    }
    invalid = [
        str(2**63),
        "-1",
        "5.0",
        "1e3",
        '" 5"',
        '"5\\n"',
        '"+5"',
        '"\\u0665"',
        '""',
        "true",
        "[5]",
        "null",
    ]
    cases |= dict.fromkeys(invalid)
    assert read(spark, [f'{{"id":{value}}}' for value in cases], "id") == list(
        cases.values()
    )


def test_timestamp_must_be_below_1e14(spark):
    lines = [f'{{"timestamp_ms":{value}}}' for value in (10**14 - 1, 10**14)]
    assert read(spark, lines, "timestamp_ms") == [10**14 - 1, None]


def test_string_field_rejects_other_json_types(spark):
    values = ["5", "-1.5", "1e999", "true", "[1]", '{"a":1}']
    assert read(spark, [f'{{"text":{value}}}' for value in values], "text") == [
        None
    ] * len(values)
    assert (
        read(spark, [json.dumps({"text": value}) for value in values], "text") == values
    )


def test_any_non_null_reply_id_sets_is_reply(spark):
    values = ["5", '""', "0", "false", "{}", "[]", "null"]
    lines = [f'{{"in_reply_to_status_id":{value}}}' for value in values]
    lines += [
        '{"retweeted_status":{"in_reply_to_status_id":5}}',
        '{"In_Reply_To_Status_Id":5}',
    ]
    assert read(spark, lines, "is_reply") == [True] * 6 + [False] * 3


def test_only_whitespace_may_surround_json_object(spark):
    lines = [
        ' \r\n{"id":1}\t',
        '{"id":1} x',
        '{"id":1}{"id":1}',
        '{"id":1},{"id":1}',
        '{"id":1}]}',
        '[{"id":1}]',
    ]
    assert read(spark, lines, "id") == [1, None, None, None, None, None]


def test_type_mismatch_does_not_affect_other_fields(spark):
    lines = [
        f'{{"user":{value},"retweeted":{value},"id":1}}'
        for value in ('"x"', "5", '[{"id":2}]', '""')
    ]
    parsed_df = parse_activity(
        make_lines_df(spark, lines), "line", ["id", "user_id", "has_user", "retweeted"]
    )
    assert {tuple(row.activity) for row in parsed_df.collect()} == {
        (1, None, False, None)
    }


def test_fields_match_python_parser_on_mutated_lines(spark, mutated_lines):
    for line, actual in parse_activity(
        make_lines_df(spark, mutated_lines), "line", FIELDS
    ).collect():
        expected = ParsedLine(line)
        assert (actual is not None) == expected.is_object, line
        if actual and not has_lone_surrogate(expected.json):
            scalars = (
                actual.id,
                actual.timestamp_ms,
                actual.user_id,
                actual.screen_name,
                actual.parent_id,
                actual.is_reply,
            )
            assert scalars == (
                expected.post_id,
                expected.ms,
                expected.author,
                expected.handle,
                expected.parent,
                expected.is_reply,
            ), line
            assert (actual.text, actual.retweeted) == (
                get_typed_field(expected.json, "text", str),
                expected.document[2],
            ), line
            mentions = (
                get_typed_field(expected.json, "entities.user_mentions", list) or []
            )
            assert set(actual.mentioned_ids) == {
                get_int_field(mention, "id") for mention in mentions
            } - {None}, line
            assert sorted(actual.rule_tags) == sorted(
                strings(expected.json, "matching_rules", "tag")
            ), line


def has_lone_surrogate(value):
    return any(
        0xD800 <= ord(char) <= 0xDFFF for char in json.dumps(value, ensure_ascii=False)
    )


def test_mask_literals_preserves_keys_types_and_validity(spark, mutated_lines):
    def infer_schema(value):
        if isinstance(value, dict):
            return {key: infer_schema(child) for key, child in value.items()}
        if isinstance(value, list):
            return sorted({str(infer_schema(element)) for element in value})
        return int if type(value) is float else type(value)

    for line, masked in (
        make_lines_df(spark, mutated_lines)
        .select("line", mask_literals(F.col("line")))
        .collect()
    ):
        assert infer_schema(load(masked)) == infer_schema(load(line)), line


def test_lines_with_same_schema_are_masked_identically(spark):
    lines = [
        '{"id":1,"text":"a \\"b\\":\\u00e9","at":[1,2]}',
        '{"id": -20.5,"text": "","at": [7]}',
    ]
    assert (
        make_lines_df(spark, lines)
        .select(mask_literals(F.col("line")))
        .distinct()
        .count()
        == 1
    )


def test_is_same_json_compares_parsed_values(spark):
    cases = {
        ' {"b":"\\u00e9", "a":[1]}': True,
        '{"a":[2],"b":"é"}': False,
        '{"a":[1],"b":"é"}]': False,
        "": False,
    }
    cases |= {
        '{"a":[1e0],"b":"é"}': True,
        '{"a":[true],"b":"é"}': False,
        "{'a':[1],'b':'é'}": False,
    }
    is_equal = F.coalesce(
        is_same_json(F.col("line"), F.lit('{"a":[1],"b":"é"}')), F.lit(False)
    )
    assert dict(make_lines_df(spark, cases).select("line", is_equal).collect()) == cases


def test_field_prefilter_handles_unicode_escapes(spark):
    cases = {
        '{"delete":1}': True,
        '{"d\\u0065lete":1}': True,
        '{"text":"\\u003cb\\u003e delete"}': False,
    }
    assert (
        dict(
            make_lines_df(spark, cases)
            .select("line", may_have_field(F.col("line"), "delete"))
            .collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    ("lo", "hi"),
    [(-5, 40), (7, 12), (95, 1005), (999_990, 1_000_020), (123_400, 123_460)],
)
def test_range_prefilter_has_no_false_negatives(spark, lo, hi):
    lines = [f'{{"timestamp_ms":"0{ms}"}}' for ms in range(max(lo + 1, 0), hi)]
    lines.append(
        '{"timestamp_ms":"' + "".join(f"\\u003{digit}" for digit in str(hi - 1)) + '"}'
    )
    assert make_lines_df(spark, lines).where(
        may_be_in_range("line", lo, hi)
    ).count() == len(lines)


def test_range_prefilter_excludes_distant_timestamps(spark):
    assert (
        make_lines_df(spark, ['{"timestamp_ms":"124000"}'])
        .where(may_be_in_range("line", 123_400, 123_460))
        .isEmpty()
    )


def test_parses_posts_with_deeply_nested_or_very_long_fields(spark):
    def make_nested_json(inner, depth=1500):
        return '{"a]":[' * depth + inner + "]}" * depth

    valid = [
        make_nested_json("1", 499),
        make_nested_json("1", 500),
        make_nested_json('"[\\"{"'),
        "1" * 1100,
        f"-0.{'3' * 2000}e5",
        f'"{"[1" * 999}"',
    ]
    malformed = [
        make_nested_json("1,"),
        make_nested_json("tru"),
        make_nested_json("1")[:-1],
        make_nested_json("[}"),
        "0" + "1" * 1100,
    ]
    malformed += ["[" * 2000, "]" * 400 + "[" * 999]
    lines = [
        make_post_json(n, 5, text="7" * 400, extra="?").replace('"?"', value)
        for n, value in enumerate(valid + malformed)
    ]
    rows = to_wide_rows(
        parse_activity(make_lines_df(spark, lines), "line", WIDE_FIELDS), "line"
    ).collect()
    expected = [
        (n, "7" * 400, '{"id":1,"screen_name":"ann"}', lines[n])
        for n in range(len(valid))
    ]
    assert (
        sorted((row.id, row.text, row.user, row.raw_tweet) for row in rows) == expected
    )
    profile_df = profile_json_paths(
        make_lines_df(spark, lines[2:3]).selectExpr(
            "line AS msg_value", "now() AS logged_at"
        )
    )
    assert (
        profile_df.where(F.col("path") == "extra" + ".a][]" * 1500).first().json_type
        == "string"
    )


def test_long_number_is_detected_at_any_offset(spark):
    long_number = f"{'1' * 340}.{'2' * 340}e{'0' * 340}"
    lines = [
        make_post_json(n, 5, text="é" * 9 + "x" * n, extra="?").replace(
            '"?"', long_number
        )
        for n in range(300)
    ]
    rows = (
        to_wide_rows(
            parse_activity(make_lines_df(spark, lines), "line", WIDE_FIELDS), "line"
        )
        .select("id")
        .collect()
    )
    assert sorted(row.id for row in rows) == list(range(300))
