"""Tests for ingesting the feed into the log across multiple micro-batches and failures."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from postflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, REJECTED_FILES_LAYOUT
from postflow.sources.feed import JsonLinesLandingZone, ParquetLandingZone
from postflow.sources.log import FileLog
from postflow.streaming import repeats
from postflow.streaming.ingest import ingest
from postflow.streaming.repeats import ingest_deduplicated
from postflow.streaming.runner import StreamSettings
from tests.brute_force import decompress_body
from tests.compare import assert_rows
from tests.odd_data import make_post_json, write_table
from tests.staging import (
    SINGLE_FILE_BATCH_BYTES,
    FaultInjector,
    ChunkedFileSource,
    await_injected_failure,
)

RECORD_COLUMNS = ("topic", "msg_key", "msg_value")


@pytest.fixture
def log(spark, tmp_path):
    return FileLog(spark, str(tmp_path / "log"))


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_the_append", "after_the_append"]
)
def test_live_ingest_is_exactly_once_after_failure(
    spark, tmp_path, odd_dir, odd, log, settings, after
):
    chunks = ChunkedFileSource(odd_dir, "feed_lines", tmp_path / "feed", 4).land(3)
    source = ParquetLandingZone(spark, chunks.path, SINGLE_FILE_BATCH_BYTES)
    await_injected_failure(
        ingest(
            source,
            "live",
            FaultInjector(log, "append", call=2, after=after),
            None,
            settings,
        )
    )
    chunks.land()
    ingest(source, "live", log, None, settings).awaitTermination()
    ordered_payloads = [
        row.msg_value for row in log.read().orderBy(*ARRIVAL_ORDER).collect()
    ]
    assert ordered_payloads == [line.body for line in odd.feed if line.body]


def test_replay_resumes_after_failure_without_duplicates(
    spark, tmp_path, odd_dir, odd, log, new_table
):
    source = ParquetLandingZone(
        spark,
        ChunkedFileSource(odd_dir, "replay_files", tmp_path / "replay", 3).land().path,
        SINGLE_FILE_BATCH_BYTES,
    )
    quarantine = new_table(REJECTED_FILES_LAYOUT)
    long_running_settings = StreamSettings(str(tmp_path / "checkpoint"))
    await_injected_failure(
        ingest(
            source,
            "REPLAY",
            FaultInjector(log, "append", call=2, after=True),
            quarantine,
            long_running_settings,
        )
    )
    assert ingest(
        source, "REPLAY", log, quarantine, long_running_settings
    ).awaitTermination(120)
    assert_rows(log.read().select(*RECORD_COLUMNS), odd.ingest_replay_feed())
    assert log.read().select(*POSITION_COLUMNS).distinct().count() == log.read().count()
    unreadable_file_ids = [
        (file.file_id,) for file in odd.files if decompress_body(file.body) is None
    ]
    assert_rows(quarantine.read().select("file_id"), unreadable_file_ids)


def test_running_stream_ingests_new_text_files(spark, tmp_path, log):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_bytes(b"one\r\n\r\n \ntwo")
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval_seconds=0.2)
    query = ingest(
        JsonLinesLandingZone(spark, str(landing_dir)), None, log, None, settings
    )
    try:
        query.processAllAvailable()
        (landing_dir / ".b").write_bytes(gzip.compress("é\rtwo\n".encode()))
        (landing_dir / ".b").rename(landing_dir / "b.json.gz")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        log.read().select("msg_value"), [("one",), (" ",), ("two",), ("é",), ("two",)]
    )


def test_corrupt_replay_file_is_quarantined_or_fails_job(
    spark, tmp_path, log, settings, new_table
):
    landing_dir = tmp_path / "landing"
    valid_gzip = gzip.compress(b"one\n\ntwo\n")
    landing_dir.mkdir()
    # The corrupt files are synthetic: one is truncated and one is not gzipped.
    for name, body in {
        "whole.gz": valid_gzip,
        "cut.gz": valid_gzip[:-4],
        "plain.gz": b"three\n",
    }.items():
        (landing_dir / name).write_bytes(body)
    source = JsonLinesLandingZone(spark, str(landing_dir))
    quarantine = new_table(REJECTED_FILES_LAYOUT)
    with pytest.raises(StreamingQueryException, match="RejectedRecord"):
        ingest(source, "replay", log, None, settings).awaitTermination()
    assert log.read().isEmpty()
    ingest(source, "replay", log, quarantine, settings).awaitTermination()
    assert_rows(log.read().select("msg_value"), [("one",), ("two",)])
    assert_rows(quarantine.read().select("reason"), [("cut_short",), ("not_gzip",)])


def test_deduplication_state_persists_across_batches_and_restarts(
    spark, tmp_path, odd_dir, odd, log, settings
):
    chunks = ChunkedFileSource(
        odd_dir, "feed_lines", tmp_path / "feed", 7, sort_by=("received_at", "line_id")
    ).land()
    feed = ParquetLandingZone(spark, chunks.path, SINGLE_FILE_BATCH_BYTES)
    await_injected_failure(
        ingest_deduplicated(
            feed, FaultInjector(log, "append", call=4, after=True), settings
        )
    )
    ingest_deduplicated(feed, log, settings).awaitTermination()
    deduplicated_df = log.read_with_headers().select(
        "log_offset", "post_id", "msg_value"
    )
    assert_rows(deduplicated_df, odd.stream_drop_backfill_repeats())


@pytest.mark.parametrize("batch_bytes", [SINGLE_FILE_BATCH_BYTES, 2**30])
def test_deduplicates_overlapping_connections_regardless_of_batch_size(
    spark, tmp_path, odd, log, settings, batch_bytes
):
    for connection_id in range(3):
        rows = [
            line.row
            for line in reversed(odd.feed)
            if line.connection_id == connection_id
        ]
        write_table(tmp_path / "feed" / f"{connection_id}.parquet", "feed_lines", rows)
    ingest_deduplicated(
        ParquetLandingZone(spark, str(tmp_path / "feed"), batch_bytes), log, settings
    ).awaitTermination()
    deduplicated_df = log.read_with_headers().select(
        "log_offset", "post_id", "msg_value"
    )
    assert_rows(deduplicated_df, odd.stream_drop_backfill_repeats())


def test_recent_lines_are_buffered_for_late_data_from_other_connections(
    spark, tmp_path, log, settings, monkeypatch
):
    now = datetime.now(UTC)

    def write_feed_line(line_id, received_at):
        write_table(
            tmp_path / "feed" / f"{line_id}.parquet",
            "feed_lines",
            [(line_id, 1, 1, received_at, make_post_json(7, 0))],
        )

    def fake_sleep(seconds):
        assert seconds == pytest.approx(repeats.DEFAULT_LANDING_SECONDS)
        write_feed_line(1, now - timedelta(seconds=5))

    write_feed_line(2, now)
    monkeypatch.setattr(
        repeats, "time", SimpleNamespace(time=now.timestamp, sleep=fake_sleep)
    )
    ingest_deduplicated(
        ParquetLandingZone(spark, str(tmp_path / "feed")), log, settings
    ).awaitTermination()
    assert log.read().isEmpty()


def test_appended_offsets_follow_seed_offsets(spark, tmp_path, odd_dir, odd):
    log = FileLog(
        spark, str(tmp_path / "log"), "new", seed=f"{odd_dir}/topic_log.parquet"
    )
    for payload in ("first", "second"):
        log.append(spark.createDataFrame([(payload,)], "line string"))
    records = log.read().orderBy("log_offset").collect()
    assert len(records) == len(odd.log) + 2
    assert [(record.topic, record.msg_value) for record in records[-2:]] == [
        ("new", "first"),
        ("new", "second"),
    ]
