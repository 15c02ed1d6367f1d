"""Tests for detecting and removing benchmark contamination."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow.llm import decontamination, queries
from postflow.llm.decontamination import (
    drop_contaminated,
    extra_bin_bits,
    find_contamination,
    minhash_signature,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)
from tests.llm.plain import leaks

QUESTION = generate_text("question", 54)
SHORT = generate_text("short", 6)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT),
    (3, "one"),
    (4, None),
    (5, ""),
    (None, generate_text("unnamed", 20)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, QUESTION),
    (1, QUESTION),
    (2, f"{LONG_TEXT} {SHORT}"),
    (3, f"{generate_text(3, 400)}\n{QUESTION.upper().replace(' ', ', ')}! {SHORT}"),
    (4, replace_words(QUESTION, 10, 30)),
    (5, replace_words(QUESTION, 0, 10, 30)),
    (6, f"{generate_text(6, 50)} {generate_text('unnamed', 20)}"),
    (7, " ".join(reversed(QUESTION.split()))),
    (908, SHORT),
    (None, QUESTION),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize("broadcast", [True, False])
def test_find_contamination_matches_brute_force(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    expected = leaks(ROWS, BENCHMARK_ITEMS)
    assert (4, 1, 40, 50, 0.8) in expected
    assert not {5, 7} & {row[0] for row in expected}
    assert_rows(
        find_contamination(
            with_conflicting_columns(documents(spark, ROWS)), items(spark)
        ),
        expected,
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, ROWS)), items(spark)
    )
    assert_rows(
        clean_df,
        append_conflicting_values(
            row for row in ROWS if not leaks([row], BENCHMARK_ITEMS)
        ),
    )


def test_empty_benchmark_yields_no_contamination(spark):
    assert find_contamination(documents(spark, ROWS), items(spark, [])).isEmpty()


def test_short_signatures_detect_long_items(spark):
    long_items = [(i, generate_text(f"item {i}", 200)) for i in range(30)]
    rows = [
        (
            i,
            f"{generate_text(i, 2 ** (i % 14))} {replace_words(text, *range(10, 150, 20))}",
        )
        for i, text in long_items
    ]
    assert extra_bin_bits(79, 1e-6) <= -2
    assert_rows(
        find_contamination(documents(spark, rows), items(spark, long_items)),
        leaks(rows, long_items),
    )
    assert len(leaks(rows, long_items)) == 30


def test_ignores_shared_prompt_and_finds_all_items_in_one_document(spark, monkeypatch):
    prompt = "which of the following statements is true"
    prompted_items = [
        (i, f"{prompt} {generate_text(f'item {i}', 20)}") for i in range(500)
    ]
    rows = [
        (0, " ".join(text for _, text in prompted_items)),
        *((i, f"{prompt} here {generate_text(i, 20)}") for i in range(1, 500)),
    ]
    original_verify = decontamination._verified
    candidate_ids = set()

    def record_candidates(docs, candidates, *args):
        candidate_ids.update(row.doc_id for row in candidates.collect())
        return original_verify(docs, candidates, *args)

    monkeypatch.setattr(decontamination, "_verified", record_candidates)
    assert_rows(
        find_contamination(documents(spark, rows), items(spark, prompted_items)),
        leaks(rows, prompted_items),
    )
    assert candidate_ids == {0}


def test_minhash_signature_contains_minimum_of_each_bin(spark):
    rng = random.Random(1)
    hash_sets = [
        sorted(rng.getrandbits(64) - 2**63 for _ in range(size))
        for size in (0, 1, 64, 65, 1000)
    ]
    df = spark.createDataFrame(
        [(hashes,) for hashes in hash_sets], "hashes array<bigint>"
    )
    for hashes, signature in df.select(
        "hashes", minhash_signature(F.col("hashes"), -3)
    ).collect():
        bin_bits = max(1, max(len(hashes) - 1, 0).bit_length() - 3)
        assert signature == sorted(
            {value >> 64 - bin_bits: value for value in reversed(hashes)}.values()
        )


def test_query_matches_brute_force(spark, sample_dir, sample):
    benchmark = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = leaks(sample, benchmark)
    assert expected
    assert_rows(queries.find_benchmark_leaks(spark, sample_dir), expected)
