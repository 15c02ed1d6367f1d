"""Tests for secret scanning. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from postflow.llm import queries
from postflow.llm.secret_scan import scan_secrets
from postflow.llm.spans import redact_spans
from postflow.llm.tokens import vocabulary_path
from tests.compare import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.llm.plain import build_span_report

KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "X" * 8,
    "abcdef012345",
    "😀",
    "\n",
    "abc",
]

NON_SECRETS = [
    hashlib.sha256(b"x").hexdigest().upper(),
    hashlib.md5(b"x").hexdigest(),
    "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
    "files/3f2504e0-4f89-41d3-9a0c-0305e82c3301/v2",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "sha384-oqVuAfXRKap7fdgcCY5uykM6R9GqQ8KuxyH9rx7HNQlGYl1k",
    "checksum: Zq8XvK2mWp9LxT4nRb7YcJ3h",
    "getElementsByTagNameAndNamespaceUri",
    "MAX_RETRY_COUNT_FOR_HTTP2_REQUESTS",
    "usr/lib/x86_64-linux-gnu/qt5",
    "Donaudampfschifffahrtsgesellschaft",
    "2016-11-09T183000-000000123456Z",
]


def reference_report(doc_id, text):
    matches = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return build_span_report(
        doc_id,
        [(KINDS[kind], start, end) for start, kind, end in sorted(matches)],
        KINDS,
    )


def scan_texts(spark, texts):
    return scan_secrets(
        documents(spark, list(enumerate(texts))),
        vocabulary_path(queries.SECRET_VOCABULARY),
    )


def test_rules_match_reference_regexes(spark, tmp_path, sample):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *sample,
        (-1, f"{LONG_TEXT} passwd:abcdef"),
        (-2, "f" * 10**6),
    ]
    rows += [(10_000 + i, "".join(rng.choices(FRAGMENTS, k=40))) for i in range(1000)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [reference_report(*row) for row in rows]
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    assert_rows(
        queries.report_secrets(spark, str(tmp_path)).drop("spans", "n_random"), expected
    )


def test_detects_random_strings_and_ignores_known_formats(spark, explained):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))
        )
        for _ in range(300)
    ]
    result = scan_texts(spark, [f"é use {word} here" for word in [*NON_SECRETS, *keys]])
    assert "Exchange" not in explained(result)
    spans = [
        [tuple(span) for span in row.random_spans] for row in sorted(result.collect())
    ]
    assert [word for word, matches in zip(NON_SECRETS, spans) if matches] == []
    assert (
        sum(
            matches == [("random", 6, 6 + len(key))]
            for key, matches in zip(keys, spans[len(NON_SECRETS) :])
        )
        >= 290
    )


def test_prose_has_no_random_string_false_positives(spark, sample):
    for row in scan_texts(spark, [text for _, text in sample]).collect():
        assert all(
            any(
                rule_span.start <= span.start < rule_span.end
                for rule_span in row.rule_spans
            )
            for span in row.random_spans
        )


def test_spans_are_reported_in_order_and_can_be_redacted(spark, tmp_path):
    text = f"😀 Zq8XvK2mWp9LxT4nRb7YcJ3h token = {'0a' * 20} end"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        queries.report_secrets(spark, str(tmp_path)).first().spans
        == "random:2:26,assign:27:75,hex:35:75"
    )
    redacted = redact_spans(
        F.lit(text), F.concat("rule_spans", "random_spans"), "[secret]"
    )
    assert (
        scan_texts(spark, [text]).select(redacted).first()[0]
        == "😀 [secret] [secret] end"
    )
