"""Tests for SimHash fingerprints, the grid similarity join and near-duplicate grouping."""

from __future__ import annotations

import random

import pytest

from postflow.llm import queries
from postflow.llm.popcount_grid import find_spanning_edges
from postflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)
from tests.llm.plain import (
    find_hamming_pairs,
    find_connected_components,
    compute_simhash,
    get_min_id_row_by_key,
    cluster_by_simhash,
)

ORIGINAL = generate_text("original", 6000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((i, replace_words(ORIGINAL, *range(0, 10 * i, 10))) for i in range(40)),
    (50, ORIGINAL.replace("b", "B").replace(" ", "\n ")),
    *((100 + i, "the same few words again") for i in range(100)),
]


def expected_groups(rows):
    cluster_ids = cluster_by_simhash(rows)
    representatives = get_min_id_row_by_key(rows, cluster_ids)
    return [
        (doc_id, compute_simhash(text), representatives[cluster_id][0])
        for (doc_id, text), cluster_id in zip(rows, cluster_ids)
    ]


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def test_groups_match_brute_force(spark):
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_groups(ROWS)
    ]
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 5
    )
    assert_rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, ROWS))),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    )
    assert_rows(
        deduplicated,
        append_conflicting_values(
            get_min_id_row_by_key(ROWS, cluster_by_simhash(ROWS)).values()
        ),
    )


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(sample)
    ]
    assert_rows(queries.group_near_copies(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "block_size"),
    [(4, 1, 1024), (4, 2, 4), (2, 2, 16), (3, 8, 16), (6, 4, 16)],
)
def test_grid_join_matches_all_pairs_connected_components(
    spark, configured, max_distance, segment_bits, block_size
):
    configured("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng, fingerprints = random.Random(max_distance), {0, 1, -1, -2, -(2**63), 2**63 - 1}

    def flip_random_bits(value, n_bits, bit_width=64):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))
        )

    for _ in range(200):
        base = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(base),
            flip_random_bits(base, max_distance),
            flip_random_bits(base, max_distance + 1),
        }
    fingerprints |= {
        flip_random_bits(base, rng.randint(1, 4), bit_width=20) for _ in range(200)
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(df, max_distance, segment_bits, block_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(40) for b in range(40)}
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    assert (
        find_spanning_edges(df, 4).count()
        < len(find_hamming_pairs(fingerprints, 4)) / 10
    )
