"""Tests for joining per-document facts back to the documents, with and without a broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.llm.documents import select_keyed_texts
from postflow.llm.facts import join_documents
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)

ROWS = [*EDGE_CASE_ROWS, *((i, generate_text(i, 5)) for i in range(300))]
KNOWN_ROWS = [
    (None, None),
    (902, ""),
    (907, generate_text("repeated row", 30)),
    (908, generate_text("one of an id", 30)),
    *ROWS[-20:],
]
COUNT_ABOVE_BROADCAST_LIMIT = 10**9


def expected_rows(how, known_rows):
    match_flags = [row in known_rows or None for row in ROWS]
    flagged_rows = [
        (*row, flag) for row, flag in zip(append_conflicting_values(ROWS), match_flags)
    ]
    return {
        "left": flagged_rows,
        "inner": [row for row in flagged_rows if row[-1]],
        "left_semi": [row[:-1] for row in flagged_rows if row[-1]],
        "left_anti": [row[:-1] for row in flagged_rows if not row[-1]],
    }[how]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("known", "n_facts"),
    [
        (KNOWN_ROWS, len(KNOWN_ROWS)),
        (KNOWN_ROWS, COUNT_ABOVE_BROADCAST_LIMIT),
        ([], COUNT_ABOVE_BROADCAST_LIMIT),
    ],
    ids=["broadcast", "filtered", "empty_filter"],
)
def test_joins_facts_on_doc_id_and_text_hash(spark, explained, how, known, n_facts):
    facts_df = select_keyed_texts(documents(spark, known)).select(
        "doc_id", "text_hash", F.lit(True).alias("noted")
    )
    joined_df = join_documents(
        with_conflicting_columns(documents(spark, ROWS)), facts_df, how, n_facts
    )
    assert ("bloom_bits_" in explained(joined_df)) == (
        n_facts == COUNT_ABOVE_BROADCAST_LIMIT
    ) or not known
    assert_rows(joined_df, expected_rows(how, known))


def test_bloom_filter_matches_int32_doc_ids(spark):
    docs_df = spark.createDataFrame(
        [(1, "goes"), (2, "stays")], "doc_id int, text string"
    )
    facts_df = select_keyed_texts(docs_df.where("doc_id = 1")).drop("text")
    assert_rows(
        join_documents(docs_df, facts_df, "left_anti", COUNT_ABOVE_BROADCAST_LIMIT),
        [(2, "stays")],
    )
