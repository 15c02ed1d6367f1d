"""Tests for the log consumers, with out-of-order micro-batches and mid-run failures."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postflow.operators.nested import describe_documents
from postflow.plans.defaults import CUT_OVER
from postflow.reports.coverage import classify_write_outcomes
from postflow.schemas import (
    BY_TIME_LAYOUT,
    BY_TIME_WITH_ORIGIN_LAYOUT,
    DOCUMENTS_LAYOUT,
    NESTED_DOCUMENTS_LAYOUT,
    POSITION_COLUMNS,
    REJECTED_RECORDS_LAYOUT,
    REJECTED_ROWS_LAYOUT,
    WIDE_LAYOUT,
)
from postflow.sources import log as file_log
from postflow.sources import tables
from postflow.sources.dataset import Dataset
from postflow.sources.interfaces import END
from postflow.sources.log import FileLog
from postflow.sources.tables import ParquetTable
from postflow.streaming.change_feed import apply_change_feed, read_change_stream
from postflow.streaming.cutover import migrate_and_catch_up
from postflow.streaming.persist import (
    Stores,
    persist,
    resume_after_stop,
    get_resume_time,
)
from postflow.streaming.recover import recover
from postflow.streaming.routing import route_records, tail_log
from postflow.streaming.runner import StreamSettings, consume
from tests.brute_force import HI, LO, instant
from tests.compare import assert_rows
from tests.odd_data import make_post_json, write_table
from tests.staging import (
    SINGLE_FILE_BATCH_BYTES,
    FaultInjector,
    Outage,
    ChunkedFileSource,
    await_injected_failure,
)


@pytest.fixture
def stores(odd_docs, odd_wide, new_table):
    return Stores(odd_docs, odd_wide, new_table(REJECTED_RECORDS_LAYOUT))


def make_file_log(spark, base_dir, *batches):
    for partition, payloads in enumerate(batches):
        records = [
            (partition, offset, instant(LO), "posts", None, payload)
            for offset, payload in enumerate(payloads)
        ]
        write_table(base_dir / "log" / f"{partition}.parquet", "topic_log", records)
    return FileLog(spark, str(base_dir / "log"), batch_bytes=SINGLE_FILE_BATCH_BYTES)


def test_persist_is_idempotent_after_failure_between_store_writes(
    odd, odd_log, stores, settings, reported
):
    failing_stores = Stores(
        stores.docs, FaultInjector(stores.wide, "upsert", call=2), stores.quarantine
    )
    await_injected_failure(persist(odd_log.stream(), failing_stores, settings))
    for run_settings in (settings, settings.child("from_scratch")):
        persist(odd_log.stream(), stores, run_settings).awaitTermination()
        assert_rows(stores.docs.read(), odd.persist_documents())
        assert_rows(stores.wide.read(), odd.persist_wide_rows())
        assert_rows(stores.quarantine.read(), odd.quarantine_records())
    non_replies_by_batch = {
        metrics["batch"]: metrics["n_non_replies"] for metrics in reported("persist")
    }
    assert sum(non_replies_by_batch.values()) == sum(
        line.is_object and not line.is_reply for line in odd.log
    )


def test_empty_and_reply_only_batches_write_nothing(
    spark, tmp_path, new_table, settings, reported
):
    log = make_file_log(
        spark,
        tmp_path,
        [],
        [
            make_post_json(1, LO, in_reply_to_status_id=2),
            '{"in_reply_to_status_id":""}',
        ],
    )
    sinks = [
        new_table(layout)
        for layout in (DOCUMENTS_LAYOUT, WIDE_LAYOUT, REJECTED_RECORDS_LAYOUT)
    ]
    persist(log.stream(), Stores(*sinks), settings).awaitTermination()
    recover(
        log, sinks[1], 0, HI, sinks[2], settings.child("recover")
    ).awaitTermination()
    for event in ("persist", "recover"):
        assert sorted(metrics["n_records"] for metrics in reported(event)) == [0, 2]
    assert not [sink for sink in sinks if Path(sink.path).exists()]


def test_persist_without_quarantine_fails_before_writing(
    spark, tmp_path, new_table, settings
):
    log = make_file_log(
        spark, tmp_path, [make_post_json(1, LO), make_post_json(2, LO, text=5)]
    )
    stores = Stores(new_table(DOCUMENTS_LAYOUT), new_table(WIDE_LAYOUT))
    with pytest.raises(
        StreamingQueryException, match="log_offset=1, store=wide, reason=bad_text"
    ):
        persist(log.stream(), stores, settings).awaitTermination()
    assert stores.docs.read().isEmpty()
    assert stores.wide.read().isEmpty()


def test_at_least_one_store_is_required():
    with pytest.raises(ValueError, match="needs a document store"):
        Stores()


def test_resumed_consumer_keeps_original_resume_time(
    spark, odd_dir, odd, odd_log, stores, settings
):
    job_runs_df = Dataset(spark, odd_dir).read("job_runs")
    initial_snapshots = (stores.docs.read(), stores.wide.read())
    failing_stores = Stores(
        FaultInjector(stores.docs, "insert", call=2, after=True),
        stores.wide,
        stores.quarantine,
    )
    await_injected_failure(
        resume_after_stop(job_runs_df, odd_log, failing_stores, settings)
    )
    resume_after_stop(
        job_runs_df.limit(0), odd_log, stores, settings
    ).awaitTermination()
    backlog_df = odd_log.read().where(
        F.col("logged_at") >= get_resume_time(job_runs_df.limit(0), settings)
    )
    outcomes_df = classify_write_outcomes(
        backlog_df, initial_snapshots, (stores.docs.read(), stores.wide.read())
    )
    n_inserted = sum(row[6] == "inserted" for row in odd.persist_resume_after_stop())
    assert (
        stores.docs.read().count() + stores.wide.read().count()
        == len(odd.store) + len(odd.wide) + n_inserted
    )
    assert_rows(outcomes_df, odd.persist_resume_after_stop())


def test_recovery_resumes_after_failure_and_reports_metrics(
    odd, odd_log, stores, settings, reported
):
    await_injected_failure(
        recover(
            odd_log,
            FaultInjector(stores.wide, "upsert", call=2),
            LO,
            HI,
            stores.quarantine,
            settings,
        )
    )
    recover(
        odd_log, stores.wide, LO, HI, stores.quarantine, settings
    ).awaitTermination()
    assert_rows(stores.wide.read(), odd.recover_into_store())
    with pytest.raises(ValueError, match=f"belongs to the recovery of {LO} to {HI}"):
        recover(odd_log, stores.wide, 0, LO, stores.quarantine, settings)

    batch_metrics = {
        metrics["batch"]: metrics for metrics in reported("recover")
    }.values()
    assert sum(metrics["n_records"] for metrics in batch_metrics) == len(odd.log)
    assert sum(metrics["n_in_range"] for metrics in batch_metrics) == sum(
        line.in_range for line in odd.log
    )
    bad_timestamp_lines = [
        line
        for line in odd.log
        if "timestamp_ms" in (line.body or "") and line.ms is None
    ]
    invalid_lines = [
        line
        for line in odd.log
        if line.in_range and not (line.is_post or line.is_reply)
    ]
    rejected_positions = [line.row[:2] for line in bad_timestamp_lines + invalid_lines]
    assert_rows(stores.quarantine.read().select(*POSITION_COLUMNS), rejected_positions)


def test_recovery_rejects_swapped_bounds(odd_log, stores, settings):
    with pytest.raises(ValueError, match="lower bound"):
        recover(odd_log, stores.wide, HI, LO, None, settings)


def test_cutover_resumes_after_failure_in_each_phase(
    odd, odd_log, odd_wide, new_table, settings
):
    target = new_table(BY_TIME_WITH_ORIGIN_LAYOUT)
    quarantines = (new_table(REJECTED_ROWS_LAYOUT), new_table(REJECTED_RECORDS_LAYOUT))

    def start_cutover(table):
        return migrate_and_catch_up(
            odd_wide.read(), odd_log, CUT_OVER, table, *quarantines, settings
        )

    with pytest.raises(Outage):
        start_cutover(FaultInjector(target, "upsert", call=1, after=True))
    await_injected_failure(start_cutover(FaultInjector(target, "upsert", call=3)))
    start_cutover(target).awaitTermination()
    assert_rows(
        target.read().select(
            *BY_TIME_LAYOUT.key, "tweet_handle", "raw_tweet", "origin"
        ),
        odd.migrate_with_catch_up(),
    )


def test_routing_resumes_without_duplicates(spark, tmp_path, odd_dir, odd, settings):
    chunks = ChunkedFileSource(odd_dir, "topic_log", tmp_path / "log", 3)
    output_path = str(tmp_path / "routes")
    for n_chunks in (2, 1, 0):
        route_records(
            FileLog(spark, chunks.land(n_chunks).path).stream(), output_path, settings
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(output_path).select(
            *POSITION_COLUMNS, "route", "msg_value", "parent_id"
        ),
        odd.split_replies(),
    )


def test_tail_resumes_from_checkpoint_instead_of_restart_time(
    spark, tmp_path, odd_dir, odd, settings
):
    chunks = ChunkedFileSource(
        odd_dir, "topic_log", tmp_path / "log", 3, sort_by=["log_offset"]
    )
    output_path = str(tmp_path / "seen")
    for n_chunks, since_ms in ((1, HI), (2, 2 * HI)):
        log = FileLog(spark, chunks.land(n_chunks).path)
        tail_log(
            spark, log, instant(since_ms), output_path, settings
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(output_path).select(
            *POSITION_COLUMNS, "msg_key", "msg_value"
        ),
        odd.tail_log_from_start(),
    )


def test_compacting_after_every_batch_does_not_change_results(
    spark, odd, odd_log, stores, settings
):
    docs, wide = (
        ParquetTable(spark, table.path, table.layout, fold_every=1)
        for table in (stores.docs, stores.wide)
    )
    persist(
        odd_log.stream(), Stores(docs, wide, stores.quarantine), settings
    ).awaitTermination()
    assert_rows(docs.read(), odd.persist_documents())
    assert_rows(wide.read(), odd.persist_wide_rows())


def test_running_tail_emits_higher_offsets_with_earlier_timestamps(spark, tmp_path):
    def write_log_file(*records):
        write_table(
            tmp_path / "draft",
            "topic_log",
            [(0, offset, instant(ms), "posts", None, "") for offset, ms in records],
        )
        (tmp_path / "draft").rename(tmp_path / "log" / f"{records[0][0]}.parquet")

    (tmp_path / "log").mkdir()
    write_log_file((0, LO))
    interval_settings = StreamSettings(
        str(tmp_path / "checkpoint"), interval_seconds=0.2
    )
    query = tail_log(
        spark,
        FileLog(spark, str(tmp_path / "log")),
        instant(HI),
        str(tmp_path / "seen"),
        interval_settings,
    )
    try:
        for records in ([(1, LO), (2, HI), (3, LO), (4, HI)], [(5, LO)]):
            query.processAllAvailable()
            write_log_file(*records)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        spark.read.parquet(str(tmp_path / "seen")).select("log_offset"),
        [(2,), (3,), (4,), (5,)],
    )


def test_consumer_from_log_end_persists_new_records_with_old_timestamps(
    spark, tmp_path, odd_dir, new_table, settings
):
    log = FileLog(spark, str(tmp_path / "log"), seed=f"{odd_dir}/topic_log.parquet")
    docs = new_table(DOCUMENTS_LAYOUT)
    persist(
        log.subscribe(END, settings.checkpoint), Stores(docs), settings
    ).awaitTermination()
    log.append(
        spark.createDataFrame(
            [(instant(0), make_post_json(1, LO))], "received_at timestamp, line string"
        )
    )
    persist(
        log.subscribe(END, settings.checkpoint), Stores(docs), settings
    ).awaitTermination()
    assert_rows(docs.read().select("_id"), [(1,)])


def test_consumer_prunes_consumed_days_without_missing_later_appends(
    spark, tmp_path, new_table, settings, monkeypatch
):
    log = FileLog(spark, str(tmp_path / "log"))
    docs = new_table(DOCUMENTS_LAYOUT)

    def append_post(day, post_id):
        monkeypatch.setattr(file_log, "today", lambda: day)
        log.append(
            spark.createDataFrame(
                [(instant(0), make_post_json(post_id, LO))],
                "received_at timestamp, line string",
            )
        )

    def consume_and_get_ids(day):
        monkeypatch.setattr(file_log, "today", lambda: day)
        consume(
            log,
            lambda unread_log, run_settings: persist(
                unread_log.stream(), Stores(docs), run_settings
            ),
            settings,
        )
        return sorted(row["_id"] for row in docs.read().collect())

    append_post(date(2019, 12, 1), 1)
    assert consume_and_get_ids(date(2019, 12, 30)) == [1]
    # Add a sentinel file to an already consumed day to detect whether that day is still listed.
    append_post(date(2019, 12, 28), 99)
    for post_id, day in enumerate(
        [date(2019, 12, 29), date(2019, 12, 30), date(2020, 1, 1)], 2
    ):
        append_post(day, post_id)
    assert consume_and_get_ids(date(2020, 3, 1)) == [1, 2, 3, 4]


def test_nested_documents_are_queryable_and_preserve_numeric_precision(
    spark, tmp_path, new_table, settings
):
    payloads = [
        make_post_json(1, LO, retweet="own", unknown={"a": [None, 2**70]}),
        make_post_json(2, LO, huge=10**50, tiny=1.5e-300),
    ]
    docs = new_table(NESTED_DOCUMENTS_LAYOUT)
    persist(
        make_file_log(spark, tmp_path, payloads).stream(), Stores(docs), settings
    ).awaitTermination()
    docs.compact()
    fields_df = docs.read().selectExpr(
        "members:_id::int", "members:user.screen_name::string", "exact_json IS NULL"
    )
    assert_rows(fields_df, [(1, "ann", True), (2, "ann", False)])
    added_fields = [
        {"_id": doc_id, "tweet_handle": "ann", "retweet": None} for doc_id in (1, 2)
    ]
    expected = [
        (json.dumps(json.loads(payload) | fields),)
        for payload, fields in zip(payloads, added_fields)
    ]
    assert_rows(describe_documents(docs.read()).select("document"), expected)


def test_change_feed_resumes_after_failure_during_compaction(
    spark, tmp_path, odd_dir, odd, odd_wide, settings, monkeypatch
):
    changes_df = read_change_stream(
        spark,
        ChunkedFileSource(odd_dir, "wide_changes", tmp_path / "changes", 4).land().path,
        SINGLE_FILE_BATCH_BYTES,
    )
    monkeypatch.setattr(
        tables, "files", FaultInjector(tables.files, "write_draft", call=3, after=True)
    )
    await_injected_failure(
        apply_change_feed(
            changes_df,
            ParquetTable(spark, odd_wide.path, WIDE_LAYOUT, fold_every=2),
            settings,
        )
    )
    table = ParquetTable(spark, odd_wide.path, WIDE_LAYOUT, fold_every=2)
    apply_change_feed(changes_df, table, settings).awaitTermination()
    assert not [
        file for file in table.read().inputFiles() if f"{table.path}/changes/" in file
    ]
    assert_rows(table.read(), odd.compact_wide_table())
