"""Tests for PII detection and its semi-Markov CRF model. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from postflow.llm import queries, semi_crf
from postflow.llm.personal_data import (
    KINDS,
    find_personal_data,
    train_tagger,
    build_weakly_labelled_snippets,
)
from postflow.llm.semi_crf import Example, Segments, SemiMarkovCrf
from postflow.llm.spans import SPANS_TYPE
from tests.compare import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import build_span_report

FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b@c.d",
    "1.2",
    ".0255",
    ".256",
    " ",
    "-",
    "+1",
    "(555)",
    "\n",
]
FRAGMENTS += ["4111 1111 ", "11111111", " 4111 1111 1111 1111"]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return build_span_report(doc_id, spans, KINDS)


def enumerate_labellings(model, segments, n_tokens, start=0, prev_label=0):
    """Yield ``(score, path)`` for each labelling from ``start`` on. Steps are (segment index, previous label, label)."""
    if start == n_tokens:
        yield 0.0, []
        return
    steps = [(None, start + 1, 0, 0.0)]
    for segment_idx in np.flatnonzero(segments.starts == start):
        steps += [
            (segment_idx, segments.ends[segment_idx], label, score)
            for label, score in enumerate(model.scores(segments)[segment_idx], 1)
        ]
    for segment_idx, end, label, score in steps:
        for suffix_score, path in enumerate_labellings(
            model, segments, n_tokens, end, label
        ):
            yield score + model.transitions[prev_label, label] + suffix_score, [
                (segment_idx, prev_label, label),
                *path,
            ]


def make_random_case(seed, n_tokens):
    rng = np.random.default_rng(seed)
    spans = np.array(
        [
            (start, end)
            for start in range(n_tokens)
            for end in range(start + 1, min(start + 3, n_tokens) + 1)
        ]
    )
    spans = spans[rng.random(len(spans)) < 0.7]
    transitions = rng.normal(0, 0.3, (3, 3))
    transitions[0, 0] = 0
    segments = Segments(*spans.T, rng.integers(30, size=(len(spans), 2)))
    return SemiMarkovCrf(rng.normal(-1, 2, (30, 2)), transitions), Example(
        n_tokens, segments, np.zeros(len(spans))
    )


@pytest.fixture(scope="module")
def tagger(spark, large_dir):
    return train_tagger(
        build_weakly_labelled_snippets(
            queries.read_table(spark, large_dir, "documents")
        )
    )


@pytest.mark.parametrize("seed", range(25))
def test_decode_returns_highest_scoring_labelling(seed):
    model, (n_tokens, segments, _) = make_random_case(seed, 6)
    _, best_path = max(
        enumerate_labellings(model, segments, n_tokens),
        key=lambda labelling: labelling[0],
    )
    expected = [
        (segments.starts[segment_idx], segments.ends[segment_idx], label)
        for segment_idx, _, label in best_path
        if label
    ]
    assert model.decode(n_tokens, [segments]) == expected


def test_marginals_match_brute_force():
    model = make_random_case(0, 3)[0]
    batch = [make_random_case(seed, 2 + seed)[1] for seed in range(4)]
    segment_marginals = []
    transition_marginals = np.zeros((3, 3))
    for n_tokens, segments, _ in batch:
        labellings = list(enumerate_labellings(model, segments, n_tokens))
        normalizer = sum(np.exp(score) for score, _ in labellings)
        segment_marginals.append(np.zeros((len(segments.starts), 2)))
        for score, path in labellings:
            for segment_idx, prev_label, label in path:
                transition_marginals[prev_label, label] += np.exp(score) / normalizer
                if label:
                    segment_marginals[-1][segment_idx, label - 1] += (
                        np.exp(score) / normalizer
                    )
    for actual, expected in zip(
        semi_crf.marginals(model, batch),
        (np.vstack(segment_marginals), transition_marginals),
    ):
        np.testing.assert_allclose(actual, expected)


def test_rules_match_reference_regexes(spark, tmp_path, sample):
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS, *sample, (-1, f"{LONG_TEXT} é ann@example.org")]
    rows += [(10_000 + i, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(600)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [reference_report(*row) for row in rows]
    assert all(sum(row[column] for row in expected) > 5 for column in (1, 2, 3, 4))
    assert_rows(
        queries.report_personal_data(spark, str(tmp_path)).drop(
            "spans", "n_model", "n_added"
        ),
        expected,
    )


def test_model_detects_entities_in_unseen_documents(spark, tagger, sample, explained):
    """Use the sample's known PII formats as ground truth, because the rules misparse two adjacent numbers."""
    pii_pattern = r"(?P<email>[\w.]+@[\w.]+\w)|(?P<ip>(?:\d+\.){3}\d+)|(?P<card>\b\d{16}\b)|(?P<phone>\+1 \(\d+\) \d+-\d+)"
    matches = [
        (doc_id, match)
        for doc_id, text in sample
        for match in re.finditer(pii_pattern, text)
    ]
    ground_truth = {
        (doc_id, match.lastgroup, *match.span())
        for doc_id, match in matches
        if not match["card"] or is_card(match[0])
    }
    result_df = find_personal_data(documents(spark, sample), tagger)
    assert "Exchange" not in explained(result_df)
    predicted = {
        (row.doc_id, *span) for row in result_df.collect() for span in row.model_spans
    }
    assert len(ground_truth & predicted) >= 0.97 * max(
        len(ground_truth), len(predicted)
    )


def test_model_detects_alternate_formats_and_ignores_non_pii_numbers(spark, tagger):
    pii_examples = {
        "ann.12 [at] mail3.example.com": "email",
        "bob.7(at)mail4.example.com": "email",
        "(212) 555-0147": "phone",
        "212-555-0147": "phone",
        "192[.]0[.]2[.]17": "ip",
        "4111.1111.1111.1111": "card",
    }
    non_pii_examples = [
        "2016-11-09",
        "$1,234.56",
        "version 4.0.",
        "3.1415",
        "ISBN 978-3-161-48410-0",
        "1999-2004",
        "room 12",
    ]
    texts = [
        f"{generate_text(i, 9)} {example} {generate_text(-i, 9)}"
        for i, example in enumerate([*pii_examples, *non_pii_examples])
    ]
    rows = find_personal_data(
        documents(spark, list(enumerate(texts))), tagger
    ).collect()
    assert {
        texts[row.doc_id][start:end]: kind
        for row in rows
        for kind, start, end in row.added_spans
    } == pii_examples


def test_long_repetitive_inputs_take_linear_time(spark, tagger):
    texts = ["a" * 300_000 + "@", "1" * 300_000, "0" * 5000 + "1.2.3.4", "1 " * 10_000]
    rows = sorted(
        find_personal_data(documents(spark, list(enumerate(texts))), tagger).collect()
    )
    assert [len(row.rule_spans) for row in rows] == [0, 0, 1, 0]


def test_tagger_learns_custom_entity_types_from_labelled_snippets(spark):
    def make_snippet(i):
        name = generate_text(i, 2).title()
        prefix = f"{generate_text(-i, 3)} {'dear' if i % 2 else 'near'} "
        return f"{prefix}{name} {generate_text(i + 0.5, 3)}", [
            ("person" if i % 2 else "town", len(prefix), len(prefix + name))
        ]

    labelled_df = spark.createDataFrame(
        [*map(make_snippet, range(1, 200)), (None, None)],
        f"text string, spans {SPANS_TYPE}",
    )
    tagger = train_tagger(
        labelled_df, kinds=["person", "town"], anchor="[A-Z]", max_tokens=4
    )
    assert all(
        list(tagger.spans(text)) == spans
        for text, spans in map(make_snippet, range(200, 240))
    )
