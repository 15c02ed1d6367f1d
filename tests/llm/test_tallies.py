"""Tests for array-based hash counting with one or more shuffle stages."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm.batches import SLICE_BYTES
from postflow.llm.compact_windows import SimilarityConfig, shingle_uses
from postflow.llm.tallies import (
    map_with_tallies,
    find_duplicate_hashes,
    find_previously_seen,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize("fan_out", [2, 256])
def test_tallies_match_reference_counts(spark, fan_out):
    rng, n_chars = random.Random(1), 28 * SLICE_BYTES
    texts = [
        "",
        *(
            f"{generate_text(rng.randrange(40), 60)} {'echo ' * rng.randrange(30)}"
            for _ in range(80)
        ),
    ]
    docs = documents(spark, list(enumerate(texts)))

    def extract_shingles(texts):
        return shingle_uses(texts, SimilarityConfig())

    def find_seen_shingles(batch, tally):
        doc_indices, (hashes, _) = extract_shingles(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        matches, aggregates = find_previously_seen(tally, hashes, doc_ids)
        return pa.record_batch({"doc_id": doc_ids[matches], **aggregates})

    occurrences_by_shingle, (doc_indices, columns) = defaultdict(
        list
    ), extract_shingles(pa.array(texts))
    for doc_id, shingle, value in zip(*map(np.ndarray.tolist, [doc_indices, *columns])):
        occurrences_by_shingle[shingle].append((doc_id, value))
    expected_duplicates = [
        (shingle, len(occurrences))
        for shingle, occurrences in occurrences_by_shingle.items()
        if len(occurrences) > 1
    ]
    assert_rows(
        find_duplicate_hashes(docs, n_chars, extract_shingles, fan_out),
        expected_duplicates,
    )
    expected_seen = [
        (
            doc_id,
            shingle,
            len(occurrences),
            occurrences[0][0],
            min(value for _, value in occurrences),
        )
        for shingle, occurrences in occurrences_by_shingle.items()
        for doc_id, _ in occurrences
        if doc_id > occurrences[0][0] and doc_id % 3 == 0
    ]
    schema = "doc_id bigint, hash bigint, size bigint, earliest bigint, least bigint"
    assert_rows(
        map_with_tallies(
            docs.where("doc_id % 3 = 0"),
            docs,
            n_chars,
            extract_shingles,
            find_seen_shingles,
            schema,
            fan_out,
        ),
        expected_seen,
    )
