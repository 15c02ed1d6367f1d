"""Tests for physical plan properties that matter at scale but go unnoticed on small datasets."""

from __future__ import annotations

import re

import pytest

from postflow.plans.catalog import PLANS
from postflow.plans.defaults import SPAN_HI_MS, SPAN_LO_MS
from postflow.plans.health import queries as health
from postflow.reports.wide_table import filter_rows_by_time_range
from postflow.schemas import WIDE_LAYOUT

HEALTH_REPORTS = [
    name for name, plan in PLANS.items() if plan.__module__ == health.__name__
]
HEALTH_REPORTS += [
    "latest_posts_by_handle",
    "top_hashtags_daily",
    "count_rule_matches",
    "track_handle_changes",
]


@pytest.mark.parametrize("name", HEALTH_REPORTS)
def test_report_avoids_single_partition_and_cross_join(
    spark, odd_dir, explained, no_broadcast, name
):
    plan = explained(PLANS[name](spark, odd_dir))
    assert not re.findall(
        "SinglePartition|CartesianProduct|Broadcast|BatchEvalPython", plan
    )


def test_json_is_parsed_once_across_filter_and_projection(spark, odd_dir, explained):
    assert (
        explained(PLANS["count_rule_matches"](spark, odd_dir)).count("from_json(") == 1
    )


def test_duplicate_keys_are_dropped_before_shuffle(spark, odd_dir, explained):
    plan = explained(PLANS["count_rule_matches"](spark, odd_dir))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_stored_documents_scan_is_pruned_to_key_column(spark, odd_dir, explained):
    assert "ReadSchema: struct<_id:bigint>" in explained(
        PLANS["find_new_documents"](spark, odd_dir)
    )


def test_time_range_filter_prunes_wide_table_partitions(odd_wide, new_table, explained):
    table = new_table(WIDE_LAYOUT)
    table.upsert(odd_wide.read())
    plan = explained(filter_rows_by_time_range(table.read(), SPAN_LO_MS, SPAN_HI_MS))
    assert re.search(r"PartitionFilters: \[[^\]]*year[^\]]*month[^\]]*date", plan)


def test_unchanged_partitions_are_read_without_shuffle(
    odd_wide, new_table, explained, no_broadcast
):
    table = new_table(WIDE_LAYOUT)
    table.upsert(odd_wide.read())
    table.delete(odd_wide.read().where("month = 11 AND date = 9"))
    *_, last_branch = re.split(r"\n   \+- ", explained(table.read()))
    assert re.search(
        r"FileScan.*PartitionFilters: \[NOT .*year=2016/month=11/date=9", last_branch
    )
    assert "Exchange" not in last_branch
