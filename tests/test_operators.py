"""Tests for date and time arithmetic, spans, joins and decompression."""

from __future__ import annotations

import gzip
import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from postflow.functions.instants import (
    format_minute,
    hour_key,
    key_before,
    parse_minute,
)
from postflow.operators import joins, runs, unpack
from postflow.operators.spans import (
    MAX_PUSHED_RANGES,
    compute_covering_ranges,
    find_gaps,
    merge_adjacent,
    merge_spans,
)
from postflow.schemas import JOB_RUNS_SCHEMA, REPLAY_FILES_SCHEMA
from tests.brute_force import HOUR_MS, LO, instant
from tests.compare import assert_rows


def make_numbers_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "value long")


def test_date_parts_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [0, LO, LO - 1, 951_782_400_000, 1_483_228_799_999, 10**14 - 1]
    parts_df = make_numbers_df(spark, timestamps).select(
        *hour_key(F.col("value")).values(), format_minute(F.col("value"))
    )
    assert_rows(
        parts_df,
        [
            (*instant(ms).timetuple()[:4], f"{instant(ms):%Y%m%d%H%M}")
            for ms in timestamps
        ],
    )


def test_parse_minute_returns_null_for_invalid_input(spark):
    invalid = [
        "201602300000",
        "201611092400",
        "201611091860",
        "20161109183",
        "201611091830\n",
        "000001010000",
        "",
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in ["201611091830", *invalid]], "text string"
    )
    assert [
        row[0] for row in input_df.select(parse_minute(F.col("text"))).collect()
    ] == [LO] + [None] * len(invalid)


@pytest.mark.parametrize("inclusive", [False, True])
def test_keys_compare_as_tuples(spark, inclusive):
    keys = list(product(range(3), repeat=3))
    bound = (1, 1, 1)
    filtered_df = spark.createDataFrame(keys, "a int, b int, c int").where(
        key_before("abc", bound, inclusive)
    )
    assert_rows(
        filtered_df,
        [key for key in keys if key < bound or (inclusive and key == bound)],
    )


def test_spans_merge_when_gap_equals_limit(spark):
    spans = [
        ("a", 0, 100, 1),
        ("a", 5, 6, 1),
        ("a", 110, 110, 1),
        ("a", 121, 125, 1),
        ("b", 105, 115, 1),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "key string, lo long, hi long, n long"),
        ["key"],
        10,
        ["n"],
    )
    assert_rows(merged_df, [("a", 0, 110, 3), ("a", 121, 125, 1), ("b", 105, 115, 1)])


def test_adjacent_buckets_merge_across_multiple_blocks(spark):
    bucket_ranges = [
        (-70_000, -69_998),
        (-3, 140_000),
        (140_001, 140_002),
        (196_600, 196_608),
        (196_609, 196_610),
    ]
    buckets_df = make_numbers_df(
        spark,
        [7 * bucket for start, end in bucket_ranges for bucket in range(start, end)],
    )
    merged_df = merge_adjacent(buckets_df.selectExpr("value AS lo", "1 AS n"), 7, ["n"])
    assert_rows(
        merged_df, [(7 * start, 7 * end, end - start) for start, end in bucket_ranges]
    )


@pytest.mark.parametrize("max_gap", [0, 9])
def test_find_gaps_reports_each_gap_once_at_any_scale(spark, max_gap):
    rng = random.Random(3)
    centres = [
        sign * (max_gap + 1) << bits
        for sign in (-1, 0, 1)
        for bits in (4, 16, 17, 32, 48, 56)
    ]
    values = [centre + rng.randrange(-40, 40) for centre in centres for _ in range(8)]
    expected = [(lo, hi) for lo, hi in pairwise(sorted(values)) if hi - lo > max_gap]
    assert_rows(find_gaps(make_numbers_df(spark, values), max_gap), expected)


def test_covering_range_count_is_capped(spark):
    assert compute_covering_ranges(make_numbers_df(spark, [3, 5, 25, None]), 10) == [
        (3, 5),
        (25, 25),
    ]
    assert compute_covering_ranges(spark.range(MAX_PUSHED_RANGES + 1), 1) == [
        (0, MAX_PUSHED_RANGES)
    ]


@pytest.mark.parametrize("n_runs", [0, 3, 2 * MAX_PUSHED_RANGES])
def test_downtime_filter_handles_any_number_of_intervals(spark, n_runs):
    uptime_spans = [
        (LO + 30 * run * HOUR_MS, LO + (30 * run + 2) * HOUR_MS)
        for run in range(n_runs)
    ]
    job_runs = [
        (n, "persist", None, None, None, *map(instant, span))
        for n, span in enumerate(uptime_spans)
    ]
    timestamps = [
        LO + hour * HOUR_MS + offset_ms
        for hour in range(-30, 200)
        for offset_ms in (-1, 0)
    ]
    records_df = make_numbers_df(spark, timestamps).select(
        "value", F.timestamp_millis("value").alias("logged_at")
    )
    missed_df = runs.filter_logged_during(
        records_df,
        runs.find_consumer_downtime(spark.createDataFrame(job_runs, JOB_RUNS_SCHEMA)),
    )
    assert_rows(
        missed_df.select("value"),
        [
            (ms,)
            for ms in timestamps
            if not any(lo <= ms < hi for lo, hi in uptime_spans)
        ],
    )


@pytest.mark.parametrize("setting", ["replay", "RePlay", "replay ", "live", "", None])
def test_ingest_mode_resolves_identically_in_python_and_spark(spark, setting):
    job_runs_df = spark.createDataFrame(
        [(1, "ingest", setting, None, None, None, None)], JOB_RUNS_SCHEMA
    )
    expected = "replay" if setting in ("replay", "RePlay") else "live"
    assert (
        runs.resolve_ingest_mode(setting)
        == runs.get_ingest_runs(job_runs_df).first().mode
        == expected
    )


def test_fits_broadcast_uses_measured_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert joins.fits_broadcast(
        spark.range(10).selectExpr("repeat('x', 10)"), n_rows=10
    )
    assert not joins.fits_broadcast(
        spark.range(10).selectExpr("repeat('x', 100)"), n_rows=10
    )
    assert not joins.fits_broadcast(spark.range(100), n_rows=100)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_spreads_hot_key_without_broadcast(
    spark, no_broadcast, configured, how
):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 9000, 1, 32).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS found")
    joined_df = joins.skew_aware_join(skewed_df, lookup_df, "key", how)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 4


def test_repeated_lookup_shuffles_only_lookup_table(spark, no_broadcast, capsys):
    skewed_df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS found")
    with joins.repeated_lookup(skewed_df, "key", entries_fit=False) as join_lookup:
        join_lookup(lookup_df).explain()
        assert_rows(join_lookup(lookup_df), skewed_df.join(lookup_df, "key").collect())
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_large_replay_file_is_chunked_with_correct_line_numbers(spark):
    lines = [
        f"{line_number:0999d}" for line_number in range(3 * unpack.CHUNK_BYTES // 1000)
    ]
    body = gzip.compress("\r\n".join(lines).encode())
    # The second file is a deliberately truncated copy of the first.
    replays_df = spark.createDataFrame(
        [(1, None, instant(LO), body), (2, None, instant(LO), body[:-1])],
        REPLAY_FILES_SCHEMA,
    )
    chunks_df = unpack.unpack_files(replays_df)
    assert chunks_df.where(F.col("n_bytes") == 1001 * len(lines) - 2).count() >= 3
    assert_rows(unpack.get_invalid_files(chunks_df), [(2, "cut_short")])
    assert unpack.explode_lines(chunks_df).where(
        "line_number = bigint(line)"
    ).count() == len(lines)
