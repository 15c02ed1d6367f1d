"""Message logs and stores backed by external systems. Their Spark connectors must be on the classpath."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, MergeIntoWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions.instants import to_epoch_ms
from postflow.operators.changes import (
    CORRECTS,
    DELETED,
    RANK,
    to_changes,
    to_deletions,
    change_schema,
    stored_rank,
)
from postflow.operators.joins import fetch_rows_by_keys
from postflow.operators.keyed import first_per_key
from postflow.operators.lineage import cached, materialize
from postflow.operators.parsing import ensure_parser_settings
from postflow.operators.spans import compute_covering_ranges, in_ranges
from postflow.schemas import ID_BLOCK_SIZE, LONG, TableLayout
from postflow.sources.interfaces import (
    DEFAULT_TOPIC,
    END,
    MicroBatch,
    StartPosition,
    Subscription,
)

# Maximum number of records per micro-batch when a stream processes a topic's backlog.
DEFAULT_BATCH_RECORDS = 100_000_000

# Match variant schema types that aren't valid column types (skipping quoted names) and map them to replacements.
_VARIANT_TYPES = re.compile(r"`[^`]*`|\bOBJECT<>?|\b(?:VOID|VARIANT)\b(?!:)")
_COLUMN_TYPES = {
    "OBJECT<": "STRUCT<",
    "OBJECT<>": "MAP<STRING, STRING>",
    "VOID": "STRING",
    "VARIANT": "STRING",
}


@dataclass(frozen=True)
class KafkaLog:
    """A ``MessageLog`` backed by a Kafka topic. ``options`` are passed to the connector named by ``format``."""

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def read(self) -> DataFrame:
        """Read all records retained in the topic."""
        return _to_log_records(
            self.spark.read.format(self.format).options(**self.read_options()).load()
        )

    def stream(self, start: StartPosition = None) -> DataFrame:
        """Stream from the offsets the brokers resolve for ``start``, or from the earliest offsets by default."""
        options = {
            "maxOffsetsPerTrigger": str(DEFAULT_BATCH_RECORDS)
        } | self.read_options(start)
        return _to_log_records(
            self.spark.readStream.format(self.format).options(**options).load()
        )

    def subscribe(self, start: StartPosition, checkpoint: str) -> Subscription:
        """Create a subscription. The connector itself persists the starting offsets in the checkpoint."""
        return Subscription(self.stream(start))

    def backlog(self, since: datetime) -> DataFrame:
        """Stream only the records logged at or after ``since``."""
        return self.stream(since).where(F.col("logged_at") >= F.lit(since))

    def append(self, lines: DataFrame, batch: MicroBatch | None = None) -> None:
        """Publish each ``line`` with a null key. Any failed send fails the batch.

        Delivery is at-least-once: a retried batch is resent, and the keyed stores deduplicate it.
        """
        messages_df = lines.select(
            F.lit(None).cast("string").alias("key"), F.col("line").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        messages_df.write.format(self.format).options(**options).mode("append").save()

    def read_options(self, start: StartPosition = None) -> dict[str, str]:
        """Build the connector's read options. ``minPartitions`` splits a hot partition across several tasks."""
        offset_options = {"startingOffsets": "latest" if start == END else "earliest"}
        if isinstance(start, datetime):
            offset_options = {
                "startingTimestamp": str(to_epoch_ms(start)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **offset_options,
            **self.options,
        }


@dataclass(frozen=True)
class ConnectorStore:
    """A ``Store`` backed by a database whose connector upserts by primary key in append mode.

    This applies to wide-column and document databases. The table needs the layout's columns plus ``arrival_rank``, an
    ``array<bigint>``. Each batch looks up the stored ranks for its keys and writes only the rows that outrank them.
    """

    spark: SparkSession
    format: str
    layout: TableLayout
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table with the layout's column order and types."""
        return self.scan().to(self.layout.schema)

    def scan(self) -> DataFrame:
        """Read the table with the schema reported by the connector."""
        return self.spark.read.format(self.format).options(**self.options).load()

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Write the latest arrival for each key, unless a later one is already stored."""
        self._append(
            _checkpoint_resolved_changes(
                to_changes(df, last_wins=True), self.scan(), self.layout
            )
        )

    def insert(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Write and return the earliest arrival for each key, unless an earlier arrival or older row is stored."""
        inserted_df = _checkpoint_resolved_changes(
            to_changes(df, last_wins=False), self.scan(), self.layout
        )
        self._append(inserted_df)
        return inserted_df.select(*df.columns)

    def _append(self, df: DataFrame) -> None:
        self._as_stored(df).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.layout.names, RANK)


class DocumentDatabase(ConnectorStore):
    """A document ``ConnectorStore`` that also writes each post's JSON fields as queryable nested columns.

    Connectors require typed columns, so field types are inferred across the whole batch. Fields with conflicting
    types are written as strings. ``doc`` always preserves the raw line.
    """

    def _as_stored(self, df: DataFrame) -> DataFrame:
        ensure_parser_settings(df.sparkSession)
        objects_df = df.where(F.col("doc").rlike(r"\A\s*\{"))
        variant_ddl = objects_df.agg(
            F.schema_of_variant_agg(F.try_parse_json("doc"))
        ).first()[0]
        schema_ddl = _VARIANT_TYPES.sub(
            lambda match: _COLUMN_TYPES.get(match[0], match[0]), variant_ddl
        )
        inferred_fields = (
            StructType.fromDDL(schema_ddl) if schema_ddl.startswith("STRUCT") else []
        )
        reserved_names = {name.lower() for name in (*self.layout.names, RANK)}
        fields_by_name = {
            f.name.lower(): f
            for f in inferred_fields
            if f.name.lower() not in reserved_names
        }
        parsed_doc = F.from_json(
            "doc", StructType(list(fields_by_name.values()))
        ).alias("members")
        return df.select(*self.layout.names, RANK, parsed_doc).select(
            *self.layout.names, RANK, "members.*"
        )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog ``Table`` in a format that supports ``MERGE``, such as Iceberg or Delta Lake.

    The table must already exist, with the layout's columns and ``arrival_rank`` as in ``ConnectorStore``. Deletes
    leave no tombstone, so any subsequent write of a deleted key reinserts it regardless of rank.
    """

    spark: SparkSession
    name: str
    layout: TableLayout

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.spark.table(self.name).select(*self.layout.names)

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert whole rows and delete the keys in ``deleted`` that aren't being upserted, in a single ``MERGE``."""
        changes_df = to_changes(df, last_wins=True)
        if deleted is not None:
            changes_df = changes_df.unionByName(
                to_deletions(deleted, self.layout), allowMissingColumns=True
            )
        self._apply(changes_df)

    def insert(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Write and return the earliest arrival for each key, unless an earlier arrival or older row is stored."""
        return self._apply(to_changes(df, last_wins=False)).select(*df.columns)

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Delete the rows with the given keys and return those keys."""
        return self._apply(to_deletions(keys_df, self.layout)).select(*self.layout.key)

    def drop_partitions(self, condition: Column) -> None:
        """Drop matching partitions with an empty overwrite, which these formats perform without scanning them."""
        self.spark.table(self.name).limit(0).writeTo(self.name).overwrite(condition)

    def _apply(self, changes_df: DataFrame) -> DataFrame:
        resolved_df = _checkpoint_resolved_changes(
            changes_df, self.spark.table(self.name), self.layout
        )
        is_upsert = F.isnull(f"changes.{DELETED}")
        merge_writer = (
            self._merge(resolved_df.to(change_schema(self.layout)))
            .whenMatched(is_upsert)
            .updateAll()
        )
        merge_writer.whenMatched().delete().whenNotMatched(
            is_upsert
        ).insertAll().merge()
        return resolved_df

    def _merge(self, changes_df: DataFrame) -> MergeIntoWriter:
        """Build a ``MERGE`` on the primary key, with literal id ranges so the format can skip unaffected files."""
        key_match_sql = " AND ".join(
            f"{self.name}.`{name}` = changes.`{name}`" for name in self.layout.key
        )
        condition = F.expr(key_match_sql)
        if id_column := _find_id_column(self.layout):
            condition &= in_ranges(
                f"{self.name}.`{id_column}`",
                compute_covering_ranges(changes_df.select(id_column), ID_BLOCK_SIZE),
            )
        return changes_df.alias("changes").mergeInto(self.name, condition)


def filter_superseding_changes(
    changes_df: DataFrame, stored_df: DataFrame, layout: TableLayout
) -> DataFrame:
    """Filter changes, one per key, to those that supersede the stored state. Only the batch's keys are looked up."""
    ranks_df = stored_df.to(change_schema(layout)).select(
        *layout.key, stored_rank().alias("stored_rank")
    )
    if id_column := _find_id_column(layout):
        ranks_df = fetch_rows_by_keys(
            ranks_df, changes_df, layout.key, id_column, ID_BLOCK_SIZE
        )
    is_correction = F.col(CORRECTS) if CORRECTS in changes_df.columns else F.lit(False)
    superseding_df = changes_df.join(ranks_df, list(layout.key), "left").where(
        F.isnull("stored_rank") | (F.col(RANK) > F.col("stored_rank")) | is_correction
    )
    return superseding_df.withColumn(RANK, F.greatest(RANK, "stored_rank")).drop(
        "stored_rank"
    )


def _checkpoint_resolved_changes(
    changes_df: DataFrame, stored_df: DataFrame, layout: TableLayout
) -> DataFrame:
    """Resolve the changes to apply and checkpoint them, so a retried task doesn't read its own partial writes."""
    order_by = [F.desc(RANK), *(name for name in changes_df.columns if name == DELETED)]
    with cached(first_per_key(changes_df, layout.key, order_by)) as deduplicated_df:
        return materialize(
            filter_superseding_changes(deduplicated_df, stored_df, layout)
        )


def _find_id_column(layout: TableLayout) -> str | None:
    return next(
        (name for name in reversed(layout.key) if layout.schema[name].dataType == LONG),
        None,
    )


def _to_log_records(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("logged_at"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
