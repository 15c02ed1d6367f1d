"""Tests for the batch jobs: store updates, quarantine handling and idempotency."""

from __future__ import annotations

import gzip
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postflow.jobs import backfill, export, migrate, repair, restore, retention
from postflow.jobs.validate import RejectedRecord, validate_log
from postflow.plans.defaults import ARCHIVE_BEFORE, RESTORE_FIRST, RESTORE_LAST
from postflow.reports.coverage import union_stores
from postflow.schemas import (
    BY_HANDLE_LAYOUT,
    BY_TIME_LAYOUT,
    COUNT_COLUMNS,
    DAY_KEY,
    DOCUMENTS_LAYOUT,
    REJECTED_DOCUMENTS_LAYOUT,
    REJECTED_FILES_LAYOUT,
    REJECTED_LINES_LAYOUT,
    REJECTED_RECORDS_LAYOUT,
    REJECTED_ROWS_LAYOUT,
    ROW_KEY,
    WIDE_LAYOUT,
)
from postflow.sources import files
from postflow.sources.dataset import Dataset
from postflow.sources.log import FileLog
from postflow.streaming.persist import Stores, persist
from tests import odd_data
from tests.brute_force import LO, ParsedLine, first_documents, last_posts
from tests.compare import assert_rows
from tests.staging import FaultInjector, Outage


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.mark.parametrize(
    ("job", "layout", "expected"),
    [
        (migrate.migrate_by_time, BY_TIME_LAYOUT, "migrate_rekey"),
        (migrate.migrate_by_handle, BY_HANDLE_LAYOUT, "migrate_by_handle"),
    ],
)
def test_migration_is_idempotent(odd, odd_wide, new_table, job, layout, expected):
    target = new_table(layout)
    quarantine = new_table(REJECTED_ROWS_LAYOUT)
    for _ in range(2):
        job(odd_wide.read(), target, quarantine)
    assert_rows(target.read(), getattr(odd, expected)())
    invalid_posts = [
        post
        for post in odd.posts
        if post.ms is None or (layout is BY_HANDLE_LAYOUT and post.tweet_handle is None)
    ]
    assert_rows(
        quarantine.read().drop("reason"),
        [(*post.row[:5], post.body) for post in invalid_posts if not post.is_reply],
    )


def test_migration_reads_each_row_once(spark, odd, odd_wide, new_table):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    source_df = odd_wide.read().mapInArrow(count_rows, WIDE_LAYOUT.schema)
    migrate.migrate_by_time(
        source_df, new_table(BY_TIME_LAYOUT), new_table(REJECTED_ROWS_LAYOUT)
    )
    assert n_read.value == len(odd.posts)


def test_backfill_incomplete_hours_does_not_restore_deleted_posts(data, odd_wide):
    records_df = data.read("topic_log")
    assert retention.apply_delete_notices(records_df, {"wide": odd_wide})["wide"]
    backfill.backfill_incomplete_hours(records_df, odd_wide, tolerated_percent=0)
    assert odd_wide.read().join(retention.get_deleted_ids(records_df), "id").isEmpty()


def test_export_completes_on_retry_after_failed_commit(
    spark, tmp_path, odd, odd_docs, new_table, monkeypatch
):
    output_path = str(tmp_path / "export")
    quarantine = new_table(REJECTED_DOCUMENTS_LAYOUT)
    monkeypatch.setattr(
        files,
        "commit",
        FaultInjector(SimpleNamespace(commit=files.commit), "commit", call=1).commit,
    )
    with pytest.raises(Outage):
        export.export_documents(
            odd_docs.read().withColumn("doc", F.lit("{}")), output_path, None
        )
    export.export_documents(odd_docs.read(), output_path, quarantine)
    assert_rows(spark.read.text(output_path).toDF("document"), odd.export_documents())


def test_restore_quarantines_corrupt_data_and_is_idempotent(data, odd_wide, new_table):
    quarantines = new_table(REJECTED_FILES_LAYOUT), new_table(REJECTED_LINES_LAYOUT)
    for is_rerun in (False, True):
        restored_df = restore.restore_days(
            data.read("archive_files"),
            RESTORE_FIRST,
            RESTORE_LAST,
            odd_wide,
            *quarantines,
        )
        assert restored_df.isEmpty() == is_rerun
    assert_rows(quarantines[0].read(), [(1, "no_body"), (2, "cut_short")])
    assert {row.reason for row in quarantines[1].read().collect() if row.line} == {
        "not_object",
        "bad_key",
        "other_day",
    }


def test_jobs_without_quarantine_fail_before_writing(data, new_table):
    target = new_table(BY_TIME_LAYOUT)
    with pytest.raises(RejectedRecord):
        migrate.migrate_by_time(data.read("stored_posts"), target, None)
    assert target.read().isEmpty()
    with pytest.raises(RejectedRecord, match="log_offset="):
        validate_log(data.read("topic_log"), None)


def test_rebuild_documents_inserts_missing_documents(odd, data, odd_docs, new_table):
    quarantine = new_table(REJECTED_ROWS_LAYOUT)
    backfill.rebuild_documents(data.read("stored_posts"), odd_docs, quarantine)
    assert backfill.rebuild_documents(
        data.read("stored_posts"), odd_docs, quarantine
    ).isEmpty()
    assert_rows(odd_docs.read(), [*odd.store.values(), *odd.rebuild_documents()])
    invalid_posts = [
        post for post in odd.posts if not (post.is_document or post.is_reply)
    ]
    assert_rows(
        quarantine.read(),
        [(*post.row[:5], post.defect, post.body) for post in invalid_posts],
    )


def test_rebuild_wide_rows_inserts_missing_rows(odd, data, odd_wide, new_table):
    quarantine = new_table(REJECTED_DOCUMENTS_LAYOUT)
    backfill.rebuild_wide_rows(data.read("stored_docs"), odd_wide, quarantine)
    assert backfill.rebuild_wide_rows(
        data.read("stored_docs"), odd_wide, quarantine
    ).isEmpty()
    assert_rows(odd_wide.read(), [*odd.wide.values(), *odd.rebuild_wide_rows()])
    rejected = [
        (doc.row[0], doc.defect, doc.body)
        for doc in odd.docs
        if not (doc.is_post or doc.is_reply)
    ]
    assert_rows(quarantine.read(), rejected)


def test_backfills_are_idempotent(spark, tmp_path, data, odd_wide, new_table):
    log = FileLog(spark, str(tmp_path / "log"), seed=data.path("topic_log"))
    records_df = data.read("topic_log")
    quarantine = new_table(REJECTED_RECORDS_LAYOUT)
    for job in (
        lambda: backfill.backfill_downtime(
            data.read("job_runs"), records_df, odd_wide, quarantine
        ),
        lambda: backfill.backfill_incomplete_hours(
            records_df, odd_wide, tolerated_percent=0
        ),
        lambda: backfill.backfill_log_from_replay(
            data.read("replay_files"), log, new_table(REJECTED_FILES_LAYOUT)
        ),
    ):
        assert not job().isEmpty()
        assert job().isEmpty()


def test_repair_is_idempotent(odd, odd_wide, new_table):
    quarantine = new_table(REJECTED_ROWS_LAYOUT)
    with pytest.raises(Outage):
        repair.repair_rows(FaultInjector(odd_wide, "upsert", call=1), quarantine)
    unrepairable_keys = [
        post.row[:5] for post in odd.posts if not (post.is_post or post.is_reply)
    ]
    for _ in range(2):
        repair.repair_rows(odd_wide, quarantine)
        assert_rows(odd_wide.read(), odd.repair_stored_rows())
    assert_rows(quarantine.read().select(*ROW_KEY), unrepairable_keys)


def test_repair_minifies_json_but_ignores_escape_differences(spark, new_table):
    user_json_by_post = {
        1: '{"id": 1,"screen_name":"é é"}',
        2: '{"id":1,"screen_name":"\\u00e9 é"}',
    }
    rows = [
        ParsedLine(odd_data.make_post_json(post_id, LO, handle="é é")).wide
        for post_id in user_json_by_post
    ]
    table = new_table(WIDE_LAYOUT)
    table.upsert(
        spark.createDataFrame(
            [(*row[:12], user_json_by_post[row[4]], row[13]) for row in rows],
            WIDE_LAYOUT.schema,
        )
    )
    repair.repair_rows(table, None)
    assert dict(table.read().select("id", "user").collect()) == user_json_by_post | {
        1: '{"id":1,"screen_name":"é é"}'
    }


def test_refresh_engagement_updates_only_count_columns(odd, data, odd_wide):
    for _ in range(2):
        repair.refresh_engagement(data.read("topic_log"), odd_wide)
    assert_rows(
        odd_wide.read().select(*ROW_KEY, *COUNT_COLUMNS),
        odd.refresh_engagement_counts(),
    )
    assert_rows(
        odd_wide.read().drop(*COUNT_COLUMNS),
        [row[:9] + row[11:] for row in odd.wide.values()],
    )


def test_deletion_completes_on_retry_after_partial_failure(
    odd, data, odd_docs, odd_wide
):
    records_df = data.read("topic_log")
    remaining_rows = list(odd.apply_delete_notices())
    with pytest.raises(Outage):
        retention.apply_delete_notices(
            records_df,
            {"docs": odd_docs, "wide": FaultInjector(odd_wide, "delete", call=1)},
        )
    deleted_counts = retention.apply_delete_notices(
        records_df, {"docs": odd_docs, "wide": odd_wide}
    )
    assert deleted_counts == {
        "docs": 0,
        "wide": len(odd.wide) - sum(row[0] == "wide" for row in remaining_rows),
    }
    for table in (odd_docs, odd_wide):
        table.compact()
    assert_rows(
        union_stores(odd_docs.read(), odd_wide.read(), "tweet_handle"), remaining_rows
    )


def test_archived_partitions_are_dropped_and_restored_losslessly(
    spark, tmp_path, odd, odd_wide
):
    archive_dir = str(tmp_path / "archive")
    archived_rows = set(odd.archive_stored_days())
    with pytest.raises(Outage):
        retention.archive_days(
            FaultInjector(odd_wide, "drop_partitions", call=1),
            ARCHIVE_BEFORE,
            archive_dir,
        )
    for _ in range(2):
        retention.archive_days(odd_wide, ARCHIVE_BEFORE, archive_dir)
    assert_rows(retention.read_archive(spark, archive_dir), archived_rows)
    assert_rows(odd_wide.read(), set(odd.wide.values()) - archived_rows)
    partition_dirs = {
        file.parent for file in tmp_path.glob("archive/year=*/month=*/date=*/*.gz")
    }
    assert len(partition_dirs) == len({row[:3] for row in archived_rows})

    restore.restore_days(
        restore.list_archive_files(spark, archive_dir),
        date.min,
        ARCHIVE_BEFORE,
        odd_wide,
    )
    assert set(map(tuple, odd_wide.read().collect())) == set(odd.wide.values())


def test_archive_excludes_temporary_files_from_killed_run(
    spark, tmp_path, odd, odd_wide
):
    archive_dir = str(tmp_path / "archive")
    odd_wide.read().write.partitionBy(*DAY_KEY).json(
        f"{archive_dir}/_temporary/0/task_0", compression="gzip"
    )
    retention.archive_days(odd_wide, ARCHIVE_BEFORE, archive_dir)
    assert_rows(retention.read_archive(spark, archive_dir), odd.archive_stored_days())


def test_archive_mismatch_keeps_rows_in_table(tmp_path, odd, odd_wide):
    archive_dir = tmp_path / "archive"
    year, month, day, hour, post_id = odd.archive_stored_days()[0][:5]
    partition_dir = archive_dir / f"year={year}" / f"month={month}" / f"date={day}"
    partition_dir.mkdir(parents=True)
    # Seed the archive with a synthetic, mismatched copy of one row.
    (partition_dir / "stray.json.gz").write_bytes(
        gzip.compress(f'{{"hour":{hour},"id":{post_id},"text":"?"}}'.encode())
    )
    with pytest.raises(retention.ArchiveMismatch):
        retention.archive_days(odd_wide, ARCHIVE_BEFORE, str(archive_dir))
    assert odd_wide.read().count() == len(odd.wide)


def test_compacted_log_produces_same_store_contents(
    spark, tmp_path, odd, data, new_table, settings
):
    retention.compact_log(data.read("topic_log"), str(tmp_path / "compacted"))
    compacted_log = FileLog(spark, str(tmp_path / "compacted"))
    stores = Stores(new_table(DOCUMENTS_LAYOUT), new_table(WIDE_LAYOUT))
    stores_with_quarantine = Stores(
        stores.docs, stores.wide, new_table(REJECTED_RECORDS_LAYOUT)
    )
    persist(compacted_log.stream(), stores_with_quarantine, settings).awaitTermination()
    assert_rows(
        stores.docs.read(),
        [line.document for line in first_documents(odd.log).values()],
    )
    assert_rows(
        stores.wide.read(), [line.wide for line in last_posts(odd.log).values()]
    )
    assert_rows(
        retention.compact_records(compacted_log.read()).drop("topic", "msg_key"),
        odd.compact_log(),
    )
    with pytest.raises(FileExistsError):
        retention.compact_log(
            data.read("topic_log").where(F.lit(False)), compacted_log.path
        )
