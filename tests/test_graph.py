"""Tests for the graph algorithms on worst-case topologies: long chains, cycles and hubs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from postflow.operators.graph import connected_components, resolve_roots, page_rank
from postflow.plans.insights.queries import rank_reposted_authors
from tests.brute_force import compute_exact_page_rank, get_int_field
from tests.compare import assert_rows


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


def test_resolve_roots_handles_deep_chains_hubs_and_cycles(spark, either_join):
    chain = [(node + 1, node) for node in range(1500)]
    hub = [(node, 700) for node in range(2000, 3000)]
    cycles = [(5000, 5000), (5001, 5002), (5002, 5003), (5003, 5001), (5004, 5001)]
    roots_df = resolve_roots(
        spark.createDataFrame(chain + hub + cycles, "node long, target long")
    )
    expected_resolved = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 701) for node, _ in hub
    ]
    assert_rows(
        roots_df, expected_resolved + [(node, None, None) for node, _ in cycles]
    )


def test_connected_components_handles_long_paths(spark, either_join):
    shuffled = random.Random(5).sample(range(1000), 1000)
    ascending = list(range(1000, 2000))
    hub = [(2999, node) for node in range(2000, 2999)]
    edges = [
        (max(pair), min(pair))
        for path in (shuffled, ascending)
        for pair in pairwise(path)
    ] + hub
    components_df = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert_rows(
        components_df, [(node, node // 1000 * 1000, 1000) for node in range(3000)]
    )


def test_page_rank_scores_are_within_tolerance(spark):
    weights = {(node, 0): 1 + node % 3 for node in range(3, 60)} | {
        (0, 1): 1,
        (1, 0): 4,
        (1, 2): 1,
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source long, target long, weight long")
    )
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(
        compute_exact_page_rank(weights), rel=0.001
    )


def test_authors_are_ranked_by_reposts(spark, odd_dir, odd, either_join):
    reposts = [doc for doc in odd.docs if doc.reposted is not None]
    edges = [
        (doc.author, get_int_field(doc.json, "retweeted_status.user.id"))
        for doc in reposts
    ]
    weights = Counter(edge for edge in edges if None not in edge and edge[0] != edge[1])
    rows = rank_reposted_authors(spark, odd_dir).collect()
    assert {row.user_id: row.score for row in rows} == pytest.approx(
        compute_exact_page_rank(weights), rel=0.001
    )
    assert Counter({row.user_id: row.n_reposted for row in rows}) == Counter(
        author for _, author in weights.elements()
    )
