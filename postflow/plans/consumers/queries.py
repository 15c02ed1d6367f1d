"""Consume the message log into the document store and the wide table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postflow.functions.activity import WIDE_FIELDS
from postflow.jobs.validate import validate_log
from postflow.operators.nested import describe_documents
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import to_wide_rows
from postflow.plans.defaults import OUTAGE_END, OUTAGE_HI_MS, OUTAGE_LO_MS
from postflow.plans.sandbox import Sandbox
from postflow.reports.coverage import (
    union_stores,
    join_store_texts_by_id,
    classify_write_outcomes,
)
from postflow.reports.log import filter_records_by_time_range
from postflow.schemas import (
    DOCUMENTS_LAYOUT,
    LOG_RECORDS_SCHEMA,
    NESTED_DOCUMENTS_LAYOUT,
    POSITION_COLUMNS,
    REJECTED_FILES_LAYOUT,
    WIDE_LAYOUT,
)
from postflow.sources.dataset import Dataset
from postflow.sources.interfaces import END
from postflow.streaming.ingest import append_replay, ingest_live
from postflow.streaming.persist import (
    Stores,
    persist,
    resume_after_stop,
    get_resume_time,
)
from postflow.streaming.routing import ROUTED_RECORDS_SCHEMA, route_records, tail_log


def persist_both_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the entire log and return all rows from both stores."""
    sandbox = Sandbox(spark, data_dir)
    docs = sandbox.docs_copy()
    wide = sandbox.wide_copy()
    persist(
        sandbox.data.log().stream(),
        Stores(docs, wide, sandbox.quarantine()),
        sandbox.settings("persist"),
    ).awaitTermination()
    return union_stores(docs.read(), wide.read(), "tweet_handle", "body")


def persist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer for the document store only and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    stores = Stores(docs=sandbox.docs_copy(), quarantine=sandbox.quarantine())
    persist(
        sandbox.data.log().stream(), stores, sandbox.settings("persist")
    ).awaitTermination()
    return stores.docs.read()


def persist_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer for the wide table only and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    stores = Stores(wide=sandbox.wide_copy(), quarantine=sandbox.quarantine())
    persist(
        sandbox.data.log().stream(), stores, sandbox.settings("persist")
    ).awaitTermination()
    return stores.wide.read()


def persist_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog since the consumer last stopped and return the write outcome for each key."""
    sandbox = Sandbox(spark, data_dir)
    docs = sandbox.docs_copy()
    wide = sandbox.wide_copy()
    runs = sandbox.data.read("job_runs")
    settings = sandbox.settings("persist")
    stores_before = (docs.read(), wide.read())
    resume_after_stop(
        runs, sandbox.data.log(), Stores(docs, wide, sandbox.quarantine()), settings
    ).awaitTermination()
    resume_time = get_resume_time(runs, settings)
    records = sandbox.data.read("topic_log")
    backlog = (
        records.where(records["logged_at"] >= resume_time) if resume_time else records
    )
    return classify_write_outcomes(backlog, stores_before, (docs.read(), wide.read()))


def persist_from_log_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe at the log's latest offsets, append and consume the replays, and return both stores."""
    sandbox = Sandbox(spark, data_dir)
    log = sandbox.log_copy()
    docs = sandbox.docs_copy()
    wide = sandbox.wide_copy()
    settings = sandbox.settings("persist")
    subscription = log.subscribe(settings.first_start(spark, END), settings.checkpoint)
    append_replay(
        sandbox.data.read("replay_files").orderBy("fetched_at", "file_id"),
        log,
        sandbox.quarantine(REJECTED_FILES_LAYOUT),
    )
    persist(
        subscription, Stores(docs, wide, sandbox.quarantine()), settings
    ).awaitTermination()
    return union_stores(docs.read(), wide.read(), "tweet_handle", "body")


def persist_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an empty document store with queryable nested fields and return the store."""
    sandbox = Sandbox(spark, data_dir)
    stores = Stores(
        docs=sandbox.table("docs", NESTED_DOCUMENTS_LAYOUT),
        quarantine=sandbox.quarantine(),
    )
    persist(
        sandbox.data.log().stream(), stores, sandbox.settings("persist")
    ).awaitTermination()
    return describe_documents(stores.docs.read())


def feed_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed through a new log into empty stores and return each id's text from both."""
    sandbox = Sandbox(spark, data_dir)
    log = sandbox.empty_log()
    docs = sandbox.table("docs", DOCUMENTS_LAYOUT)
    wide = sandbox.table("wide", WIDE_LAYOUT)
    ingest_live(
        sandbox.data.stream_feed(), log, sandbox.settings("ingest")
    ).awaitTermination()
    persist(
        log.stream(),
        Stores(docs, wide, sandbox.quarantine()),
        sandbox.settings("persist"),
    ).awaitTermination()
    return join_store_texts_by_id(docs.read(), wide.read())


def tail_log_from_start(
    spark: SparkSession, data_dir: str, since: datetime = OUTAGE_END
) -> DataFrame:
    """Start a new consumer from the ``since`` timestamp and return the records it reads."""
    sandbox = Sandbox(spark, data_dir)
    tail_log(
        spark, sandbox.data.log(), since, sandbox.path("seen"), sandbox.settings("tail")
    ).awaitTermination()
    return (
        spark.read.schema(LOG_RECORDS_SCHEMA)
        .parquet(sandbox.path("seen"))
        .select(*POSITION_COLUMNS, "msg_key", "msg_value")
    )


def split_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log records into replies, other objects and malformed lines, and return all three outputs."""
    sandbox = Sandbox(spark, data_dir)
    route_records(
        sandbox.data.log().stream(), sandbox.path("routes"), sandbox.settings("route")
    ).awaitTermination()
    routed = spark.read.schema(ROUTED_RECORDS_SCHEMA).parquet(sandbox.path("routes"))
    return routed.select(*POSITION_COLUMNS, "route", "msg_value", "parent_id")


def filter_log_by_time(
    spark: SparkSession,
    data_dir: str,
    lo_ms: int = OUTAGE_LO_MS,
    hi_ms: int = OUTAGE_HI_MS,
) -> DataFrame:
    """Return the raw log records whose post time falls in the given range."""
    return filter_records_by_time_range(
        Dataset(spark, data_dir).read("topic_log"), lo_ms, hi_ms
    )


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every delivery of a non-reply post into a wide row with its log position."""
    parsed = parse_activity(
        Dataset(spark, data_dir).read("topic_log"), "msg_value", WIDE_FIELDS
    )
    return to_wide_rows(parsed, "msg_value", keep=POSITION_COLUMNS).select(
        *POSITION_COLUMNS, *WIDE_LAYOUT.names
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the log for both stores and return the quarantine table. If ``strict``, fail on an invalid record."""
    sandbox = Sandbox(spark, data_dir)
    quarantine = sandbox.quarantine()
    validate_log(sandbox.data.read("topic_log"), None if strict else quarantine)
    return quarantine.read()
