"""Tests for the external system connectors. Parquet replaces the real formats, so no server is needed."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postflow.operators.changes import to_changes
from postflow.operators.keyed import last_per_key
from postflow.schemas import (
    ARRIVAL_SCHEMA,
    DOCUMENTS_LAYOUT,
    WIDE_LAYOUT,
    columns,
    empty_dataframe,
)
from postflow.sources.connectors import (
    CatalogTable,
    ConnectorStore,
    KafkaLog,
    filter_superseding_changes,
)
from postflow.sources.interfaces import END
from postflow.sources.locations import (
    open_log,
    open_store,
    open_table,
    read_records,
    read_rows,
)
from postflow.streaming.persist import Stores, persist
from tests.brute_force import LO, instant
from tests.compare import assert_rows
from tests.odd_data import make_post_json

KAFKA_MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def open_parquet_connector_store(spark, path, layout):
    empty_dataframe(spark, layout.schema).write.parquet(str(path))
    return open_store(
        spark, f"connector://parquet?path={path}&mergeSchema=true", layout
    )


def make_incoming_docs(spark, arrivals):
    """Build one document per (id, log timestamp) pair, embedding the timestamp in its handle."""
    rows = [
        (doc_id, f"at {ms}", None, "{}", 0, 0, instant(ms)) for doc_id, ms in arrivals
    ]
    return spark.createDataFrame(rows, columns(DOCUMENTS_LAYOUT.schema, ARRIVAL_SCHEMA))


def test_persist_writes_kafka_topic_to_both_connector_stores(
    spark, tmp_path, settings, configured
):
    configured("spark.sql.streaming.schemaInference", "true")
    payloads = [
        make_post_json(1, LO, text="first"),
        make_post_json(1, LO, text="second"),
        make_post_json(2, LO, text="stored already"),
    ]
    messages = [
        (None, payload.encode(), "posts", 0, offset, instant(LO))
        for offset, payload in enumerate(payloads)
    ]
    spark.createDataFrame(messages, KAFKA_MESSAGE_SCHEMA).write.parquet(
        str(tmp_path / "topic")
    )
    topic = KafkaLog(
        spark, "unused", options={"path": str(tmp_path / "topic")}, format="parquet"
    )
    assert_rows(
        topic.read(),
        [
            (0, offset, instant(LO), "posts", None, payload)
            for offset, payload in enumerate(payloads)
        ],
    )

    stores = Stores(
        open_parquet_connector_store(spark, tmp_path / "docs", DOCUMENTS_LAYOUT),
        open_parquet_connector_store(spark, tmp_path / "wide", WIDE_LAYOUT),
    )
    stores.docs.upsert(
        spark.createDataFrame([(2, None, None, "{}")], DOCUMENTS_LAYOUT.schema)
    )
    persist(topic.stream(), stores, settings).awaitTermination()
    assert_rows(stores.docs.read().select("_id", "doc"), [(1, payloads[0]), (2, "{}")])
    assert_rows(
        stores.wide.read().select("id", "raw_tweet"),
        [(1, payloads[1]), (2, payloads[2])],
    )


def test_connector_store_resolves_conflicts_across_batches_by_arrival_order(
    spark, tmp_path, monkeypatch
):
    docs = open_parquet_connector_store(spark, tmp_path / "docs", DOCUMENTS_LAYOUT)
    wide = open_parquet_connector_store(spark, tmp_path / "wide", DOCUMENTS_LAYOUT)
    original_scan = ConnectorStore.scan

    def scan_latest_per_key(store):
        df = original_scan(store).withColumn(
            "written", F.col("_metadata.file_modification_time")
        )
        return last_per_key(df, store.layout.key, ["written"])

    monkeypatch.setattr(ConnectorStore, "scan", scan_latest_per_key)
    for arrivals in ([(1, 9), (2, 1)], [(1, 1), (2, 9)], [(1, 5), (2, 5)]):
        docs.insert(make_incoming_docs(spark, arrivals))
        wide.upsert(make_incoming_docs(spark, arrivals))
    assert_rows(docs.read().select("_id", "tweet_handle"), [(1, "at 1"), (2, "at 1")])
    assert_rows(wide.read().select("_id", "tweet_handle"), [(1, "at 9"), (2, "at 9")])


def test_batch_lookup_pushes_down_id_range_and_uses_broadcast_semi_join(
    spark, tmp_path, explained, configured
):
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored_df = open_parquet_connector_store(
        spark, tmp_path / "docs", DOCUMENTS_LAYOUT
    ).scan()
    plan = explained(
        filter_superseding_changes(
            to_changes(make_incoming_docs(spark, [(70, 1), (90, 1)]), False),
            stored_df,
            DOCUMENTS_LAYOUT,
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_id,70\), LessThanOrEqual\(_id,90\)",
        plan,
    )
    assert re.search(r"BroadcastHashJoin.*LeftSemi.*\n.*Filter.*\n.*FileScan", plan)


def test_document_connector_writes_json_fields_as_columns(spark, tmp_path):
    payloads = [
        make_post_json(1, LO, retweet="own", entities={}, geo=None, **{"a.b": [1]}),
        make_post_json("2", LO, handle="bob", geo=[0.5]),
    ]
    docs = open_parquet_connector_store(spark, tmp_path / "docs", DOCUMENTS_LAYOUT)
    docs.insert(
        spark.createDataFrame(
            [(1, "ann", True, payloads[0]), (2, "bob", None, payloads[1])],
            DOCUMENTS_LAYOUT.schema,
        )
    )
    fields_df = docs.scan().selectExpr(
        "_id",
        "tweet_handle",
        "retweet",
        "user.screen_name",
        "user.id",
        "text",
        "`a.b`[0]",
    )
    assert_rows(
        fields_df,
        [
            (1, "ann", True, "ann", 1, "hello", 1),
            (2, "bob", None, "bob", 1, "hello", None),
        ],
    )


def test_kafka_append_writes_null_message_key(spark, tmp_path):
    topic = KafkaLog(
        spark, "unused", options={"path": str(tmp_path / "topic")}, format="parquet"
    )
    topic.append(spark.createDataFrame([(1, "é")], "line_id long, line string"))
    assert [
        row.asDict() for row in spark.read.parquet(str(tmp_path / "topic")).collect()
    ] == [{"key": None, "value": "é"}]


def test_kafka_read_options_start_from_earliest_latest_or_timestamp(spark):
    servers = "one.example:9092,two.example:9092"
    topic = open_log(spark, f"kafka://{servers}?minPartitions=99", "news")
    base_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": "news",
        "minPartitions": "99",
    }
    assert topic.read_options() == base_options | {"startingOffsets": "earliest"}
    timestamp_options = {
        "startingTimestamp": str(LO),
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert topic.read_options(END) == base_options | {"startingOffsets": "latest"}
    assert topic.read_options(instant(LO)) == base_options | timestamp_options


@pytest.mark.parametrize(
    ("write", "deleting"),
    [("upsert", False), ("upsert", True), ("insert", False), ("delete", False)],
)
def test_merge_statement_passes_analysis(spark, tmp_path, write, deleting):
    """No built-in Spark format supports MERGE INTO, but Spark resolves the whole statement before raising that error."""
    empty_dataframe(spark, DOCUMENTS_LAYOUT.schema).write.saveAsTable(
        f"docs_{write}_{deleting}", path=str(tmp_path / "docs")
    )
    table = open_table(
        spark, f"table://default.docs_{write}_{deleting}", DOCUMENTS_LAYOUT
    )
    df = spark.createDataFrame(
        [(1, "ann", None, "{}", 0, 0, instant(LO))],
        columns(DOCUMENTS_LAYOUT.schema, ARRIVAL_SCHEMA),
    )
    assert table.read().isEmpty()
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        getattr(table, write)(df, **({"deleted": df} if deleting else {}))


def test_uri_scheme_selects_store_type(spark):
    assert open_store(spark, "table://lake.posts", WIDE_LAYOUT) == CatalogTable(
        spark, "lake.posts", WIDE_LAYOUT
    )
    assert open_store(spark, "connector://db?table=t", WIDE_LAYOUT) == ConnectorStore(
        spark, "db", WIDE_LAYOUT, {"table": "t"}
    )


def test_invalid_locations_are_rejected(spark, tmp_path, odd_dir):
    expected_errors = {
        "": "blank",
        "connector://db": "can't be deleted",
        f"{odd_dir}/stored_posts.parquet": "no keyed table",
        odd_dir: "no keyed table",
        f"{tmp_path}/new?sead=x": "only the option seed",
    }
    for location, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            open_table(spark, location, WIDE_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_rows(spark, f"{tmp_path}/misspelt", WIDE_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_records(spark, f"{tmp_path}/misspelt")
