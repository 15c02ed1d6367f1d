"""Open a message log or store from a location string given on the command line or in a settings file.

A directory path opens a ``FileLog`` or ``ParquetTable``; ``?seed=PATH`` initializes a new one from existing Parquet.
The other forms are ``kafka://HOSTS``, ``table://NAME`` for a catalog table and ``connector://FORMAT`` for a
database. Connector options are passed as a URL query string: ``?name=value&other=value``.
"""

from __future__ import annotations

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from postflow.schemas import DOCUMENTS_LAYOUT, TableLayout
from postflow.sources import files
from postflow.sources.connectors import (
    CatalogTable,
    ConnectorStore,
    DocumentDatabase,
    KafkaLog,
)
from postflow.sources.interfaces import DEFAULT_TOPIC, MessageLog, Store, Table
from postflow.sources.log import FileLog
from postflow.sources.tables import ParquetTable

_KAFKA = "kafka://"
_CATALOG = "table://"
_CONNECTOR = "connector://"


def open_log(
    spark: SparkSession,
    location: str,
    topic: str = DEFAULT_TOPIC,
    batch_bytes: int = files.DEFAULT_BATCH_BYTES,
) -> MessageLog:
    """Open the message log at ``location``."""
    address, options = _parse_location(location)
    if address.startswith(_KAFKA):
        return KafkaLog(spark, address.removeprefix(_KAFKA), topic, options)
    return FileLog(spark, address, topic, _get_seed(options), batch_bytes)


def read_records(
    spark: SparkSession, location: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Read all log records for a read-only job. The log must already exist."""
    log = open_log(spark, location, topic)
    if isinstance(log, FileLog) and not files.exists(spark, log.path):
        raise FileNotFoundError(log.path)
    return log.read()


def open_store(spark: SparkSession, location: str, layout: TableLayout) -> Store:
    """Open the keyed store at ``location``. A missing directory is treated as an empty store."""
    address, options = _parse_location(location)
    if address.startswith(_CATALOG):
        return CatalogTable(spark, address.removeprefix(_CATALOG), layout)
    if address.startswith(_CONNECTOR):
        store_class = DocumentDatabase if layout == DOCUMENTS_LAYOUT else ConnectorStore
        return store_class(spark, address.removeprefix(_CONNECTOR), layout, options)
    if _is_plain_parquet(spark, address):
        raise ValueError(
            f"{address} is no keyed table; to start one from it, name a new folder with ?seed={address}"
        )
    return ParquetTable(spark, address, layout, _get_seed(options))


def open_table(spark: SparkSession, location: str, layout: TableLayout) -> Table:
    """Open a store with ``open_store`` and validate that it supports deletes."""
    store = open_store(spark, location, layout)
    if not isinstance(store, Table):
        raise ValueError(
            f"rows can't be deleted through {_parse_location(location)[0]}"
        )
    return store


def open_parquet_table(
    spark: SparkSession, location: str, layout: TableLayout
) -> ParquetTable:
    """Open a store with ``open_store`` and validate that it is a ``ParquetTable``."""
    store = open_store(spark, location, layout)
    if not isinstance(store, ParquetTable):
        raise ValueError(f"{_parse_location(location)[0]} is no folder")
    return store


def read_rows(spark: SparkSession, location: str, layout: TableLayout) -> DataFrame:
    """Read a store, or plain Parquet with the same schema, for a read-only job."""
    if not location.startswith((_CATALOG, _CONNECTOR)) and _is_plain_parquet(
        spark, _parse_location(location)[0]
    ):
        return spark.read.schema(layout.schema).parquet(location).select(*layout.names)
    store = open_store(spark, location, layout)
    if isinstance(store, ParquetTable) and not files.exists(spark, store.path):
        raise FileNotFoundError(store.path)
    return store.read()


def _parse_location(location: str) -> tuple[str, dict[str, str]]:
    address, _, query = location.partition("?")
    if not address.strip():
        raise ValueError("a location must not be blank")
    return address, dict(parse_qsl(query))


def _get_seed(options: dict[str, str]) -> str | None:
    if unknown_options := options.keys() - {"seed"}:
        raise ValueError(
            f"a folder takes only the option seed, not {', '.join(sorted(unknown_options))}"
        )
    return options.get("seed")


def _is_plain_parquet(spark: SparkSession, path: str) -> bool:
    return files.is_file(spark, path) or not set(
        files.list_children(spark, path)
    ) <= set(ParquetTable.SUBFOLDERS)
