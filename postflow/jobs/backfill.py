"""Backfill missing data in the log or a store from another source. Existing records are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import (
    DOCUMENT_FIELDS,
    POST_FIELDS,
    WIDE_FIELDS,
    document_defect,
    field,
    is_post,
    post_defect,
)
from postflow.functions.instants import HOUR_MS, bucket_start
from postflow.functions.text import is_not_keepalive
from postflow.jobs.retention import get_deleted_ids
from postflow.jobs.validate import handle_rejects, setting_aside
from postflow.metrics import log_metrics
from postflow.operators.joins import broadcast_if_small, skew_aware_join
from postflow.operators.keyed import first_per_key, last_per_key, anti_join
from postflow.operators.lineage import cached, materialize_with_metrics
from postflow.operators.parsing import parse_activity, extract_post_deliveries
from postflow.operators.rows import (
    to_documents,
    to_rejected_records,
    to_rejects,
    to_wide_rows,
)
from postflow.operators.runs import find_consumer_downtime, filter_logged_during
from postflow.operators.unpack import (
    explode_lines,
    unpack_and_repartition,
    get_invalid_files,
)
from postflow.reports.coverage import MAX_MISSING_PERCENT, find_incomplete_hours
from postflow.schemas import ARRIVAL_ORDER, ROW_KEY
from postflow.sources.interfaces import MessageLog, Store


def backfill_downtime(
    job_runs: DataFrame, records: DataFrame, table: Store, quarantine: Store | None
) -> DataFrame:
    """Insert posts logged during consumer downtime, and return the inserted rows with their arrival columns.

    Keeps the latest delivery per row key. Existing rows are not overwritten, since they may be newer.
    """
    downtime_records = filter_logged_during(
        records.select(*ARRIVAL_ORDER, "msg_value"), find_consumer_downtime(job_runs)
    )
    parsed = parse_activity(downtime_records, "msg_value", WIDE_FIELDS)
    with setting_aside(to_rejected_records(parsed, ["wide"]), quarantine):
        return table.insert(_get_latest_wide_rows(parsed))


def backfill_incomplete_hours(
    records: DataFrame, table: Store, tolerated_percent: int = MAX_MISSING_PERCENT
) -> DataFrame:
    """Backfill hours missing more than ``tolerated_percent`` of their logged posts, and return the inserted rows.

    Requires no time range or run history. Posts with a delete notice were removed intentionally, so they are
    neither counted as missing nor reinserted.
    """
    deleted_ids, delete_metrics = materialize_with_metrics(
        get_deleted_ids(records), n=F.count("*")
    )
    parsed = parse_activity(records, "msg_value", WIDE_FIELDS)
    active_records = parsed.join(
        broadcast_if_small(deleted_ids, delete_metrics["n"]),
        field("id") == F.col("id"),
        "left_anti",
    )
    incomplete_hours = find_incomplete_hours(
        active_records, table.read(), tolerated_percent
    )
    incomplete_hours, metrics = materialize_with_metrics(
        incomplete_hours,
        n_hours=F.count("*"),
        n_missing=F.zeroifnull(F.sum("n_missing")),
    )
    log_metrics("recover_lossy_hours", **metrics)
    records_with_hour = active_records.withColumn(
        "hour_ms", bucket_start(field("timestamp_ms"), HOUR_MS)
    )
    backfill_records = skew_aware_join(
        records_with_hour,
        incomplete_hours.select("hour_ms"),
        "hour_ms",
        n_entries=metrics["n_hours"],
    )
    return table.insert(_get_latest_wide_rows(backfill_records))


def rebuild_documents(
    wide_rows: DataFrame, store: Store, quarantine: Store | None
) -> DataFrame:
    """Rebuild documents from the wide table's raw text, then insert and return those missing from the store.

    The raw text is the source of truth. Duplicate ids are resolved by keeping the smallest row key.
    """
    parsed = parse_activity(
        wide_rows.select(*ROW_KEY, "raw_tweet"), "raw_tweet", DOCUMENT_FIELDS
    )
    with setting_aside(to_rejects(parsed, document_defect("raw_tweet")), quarantine):
        return store.insert(
            first_per_key(
                to_documents(parsed, "raw_tweet", keep=ROW_KEY), ["_id"], ROW_KEY
            )
        )


def rebuild_wide_rows(
    documents: DataFrame, table: Store, quarantine: Store | None
) -> DataFrame:
    """Rebuild wide rows from stored documents, then insert and return those missing from the table.

    Duplicate row keys are resolved by keeping the smallest ``_id``.
    """
    parsed = parse_activity(documents.select("_id", "doc"), "doc", WIDE_FIELDS)
    with setting_aside(to_rejects(parsed, post_defect("doc")), quarantine):
        return table.insert(
            first_per_key(to_wide_rows(parsed, "doc", keep=["_id"]), ROW_KEY, ["_id"])
        )


def backfill_log_from_replay(
    replay_files: DataFrame, log: MessageLog, quarantine: Store | None
) -> DataFrame:
    """Append replayed posts that are missing from the log, keeping the earliest fetched version of each id.

    Returns the ``id``, ``file_id`` and ``line`` of the appended posts. Invalid files are rejected.
    """
    fetch_order = ("fetched_at", "file_id", "line_number")
    with cached(unpack_and_repartition(replay_files)) as chunks:
        lines = parse_activity(
            explode_lines(chunks).where(is_not_keepalive("line")), "line", POST_FIELDS
        )
        posts = lines.where(is_post()).select(
            field("id").alias("id"), *fetch_order, "line"
        )
        logged_ids = extract_post_deliveries(log.read()).select("id").distinct()
        missing_posts = anti_join(
            first_per_key(posts, ["id"], fetch_order), logged_ids, ["id"]
        )
        missing_posts, metrics = materialize_with_metrics(
            missing_posts.select("id", "file_id", "line"), n_appended=F.count("*")
        )
        handle_rejects(get_invalid_files(chunks), quarantine)
    if metrics["n_appended"]:
        log.append(missing_posts)
    log_metrics("fill_log", **metrics)
    return missing_posts


def _get_latest_wide_rows(parsed: DataFrame) -> DataFrame:
    return last_per_key(
        to_wide_rows(parsed, "msg_value", keep=ARRIVAL_ORDER), ROW_KEY, ARRIVAL_ORDER
    )
