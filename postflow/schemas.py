"""Explicit schemas and keys for the feed, message log and stores. Schemas are never inferred."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
SHORT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of other schemas, followed by ``name=type`` pairs."""
    base_fields = [column for schema in base_schemas for column in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and partitioning of a keyed table.

    ``partition_by`` maps each partition column name to a SQL expression over the key columns.
    """

    schema: StructType
    key: tuple[str, ...]
    partition_by: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def clustering(self) -> list[Column]:
        """The sort order of stored rows: partition expressions, then the remaining key columns."""
        return [
            *map(F.expr, self.partition_by.values()),
            *(F.col(n) for n in self.key if n not in self.partition_by),
        ]

    def with_partition_columns(self, df: DataFrame) -> DataFrame:
        """Add any missing partition columns, deriving them from the key."""
        missing_columns = {
            name: F.expr(sql)
            for name, sql in self.partition_by.items()
            if name not in df.columns
        }
        return df.withColumns(missing_columns) if missing_columns else df

    def to_json(self) -> str:
        """Serialize the layout to JSON for storage as table metadata."""
        return json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "key": self.key,
                "partition_by": dict(self.partition_by),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> TableLayout:
        """Deserialize a layout produced by ``to_json``."""
        metadata = json.loads(text)
        return cls(
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["key"]),
            metadata["partition_by"],
        )


POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("logged_at", *POSITION_COLUMNS)
DAY_KEY = ("year", "month", "date")
HOUR_KEY = (*DAY_KEY, "hour")
ROW_KEY = (*HOUR_KEY, "id")
COUNT_COLUMNS = ("favourite_count", "retweet_count")

# Post ids increase over time, so one block spans about a day. Other id distributions only increase the data scanned.
ID_BLOCK_SIZE = 1 << 48


def partition_by_id_block(id_column: str) -> dict[str, str]:
    """Return a range partition spec for a table keyed by post id."""
    return {"id_block": f"{id_column} DIV {ID_BLOCK_SIZE}"}


def partition_by_epoch_day(epoch_ms_sql: str) -> dict[str, str]:
    """Return a daily partition spec, given a SQL expression for the key's time in epoch milliseconds."""
    return {"epoch_day": f"{epoch_ms_sql} DIV 86400000"}


def partition_by_hash(column: str, n_buckets: int) -> dict[str, str]:
    """Return a hash partition spec for a table whose key is not time-ordered."""
    return {"bucket": f"pmod(xxhash64({column}), {n_buckets})"}


# Feed and message log schemas.

FEED_LINES_SCHEMA = columns(
    line_id=LONG, run_id=LONG, connection_id=LONG, received_at=TIMESTAMP, line=STRING
)
REPLAY_FILES_SCHEMA = columns(
    file_id=LONG, run_id=LONG, fetched_at=TIMESTAMP, body=BINARY
)
ARRIVAL_SCHEMA = columns(log_partition=INT, log_offset=LONG, logged_at=TIMESTAMP)
LOG_RECORDS_SCHEMA = columns(
    ARRIVAL_SCHEMA, topic=STRING, msg_key=STRING, msg_value=STRING
)

# Tables maintained manually or by the scheduler.

JOB_RUNS_SCHEMA = columns(
    run_id=LONG,
    job=STRING,
    stream_type=STRING,
    from_date=STRING,
    to_date=STRING,
    started_at=TIMESTAMP,
    stopped_at=TIMESTAMP,
)
HANDLE_META_SCHEMA = columns(
    meta_id=LONG,
    tweet_handle=STRING,
    category=STRING,
    region=STRING,
    updated_at=TIMESTAMP,
)
ACCOUNT_LABELS_SCHEMA = columns(user_id=LONG, automated=BOOLEAN)

# Store schemas and layouts.

_DAY_KEY_SCHEMA = columns(year=SHORT, month=SHORT, date=SHORT)
_ROW_KEY_SCHEMA = columns(_DAY_KEY_SCHEMA, hour=SHORT, id=LONG)
_POST_SCHEMA = columns(
    id_str=STRING,
    created_at=STRING,
    tweet_handle=STRING,
    text=STRING,
    favourite_count=SHORT,
    retweet_count=SHORT,
    entities=STRING,
    user=STRING,
    raw_tweet=STRING,
)
_TIME_KEY_SCHEMA = columns(timestamp=LONG, id=LONG)
_DAY_PARTITIONING = {name: name for name in DAY_KEY}

DOCUMENTS_LAYOUT = TableLayout(
    columns(_id=LONG, tweet_handle=STRING, retweet=BOOLEAN, doc=STRING),
    ("_id",),
    partition_by_id_block("_id"),
)
NESTED_DOCUMENTS_LAYOUT = TableLayout(
    columns(_id=LONG, members=VARIANT, exact_json=STRING),
    ("_id",),
    partition_by_id_block("_id"),
)
WIDE_LAYOUT = TableLayout(
    columns(_ROW_KEY_SCHEMA, _POST_SCHEMA), ROW_KEY, _DAY_PARTITIONING
)
BY_TIME_LAYOUT = TableLayout(
    columns(_DAY_KEY_SCHEMA, _TIME_KEY_SCHEMA, _POST_SCHEMA),
    (*DAY_KEY, "timestamp", "id"),
    _DAY_PARTITIONING,
)
BY_TIME_WITH_ORIGIN_LAYOUT = TableLayout(
    columns(BY_TIME_LAYOUT.schema, origin=STRING), BY_TIME_LAYOUT.key, _DAY_PARTITIONING
)
BY_HANDLE_LAYOUT = TableLayout(
    columns(columns(handle_key=STRING), _TIME_KEY_SCHEMA, _POST_SCHEMA),
    ("handle_key", "timestamp", "id"),
    partition_by_hash("handle_key", 32),
)

# Archive files and change data feed for the wide table.

ARCHIVE_FILES_SCHEMA = columns(
    columns(file_id=LONG), _DAY_KEY_SCHEMA, archived_at=TIMESTAMP, body=BINARY
)
WIDE_CHANGES_SCHEMA = columns(
    columns(change_id=LONG, batch_no=INT, changed_at=TIMESTAMP, deleted=BOOLEAN),
    WIDE_LAYOUT.schema,
)

# Quarantine tables. Rejected records are keyed by their source location, so reruns don't create duplicates.

REJECTED_RECORDS_LAYOUT = TableLayout(
    columns(
        log_partition=INT,
        log_offset=LONG,
        store=STRING,
        reason=STRING,
        msg_value=STRING,
    ),
    (*POSITION_COLUMNS, "store"),
)
REJECTED_ROWS_LAYOUT = TableLayout(
    columns(_ROW_KEY_SCHEMA, reason=STRING, raw_tweet=STRING), ROW_KEY
)
REJECTED_DOCUMENTS_LAYOUT = TableLayout(
    columns(_id=LONG, reason=STRING, doc=STRING), ("_id",)
)
REJECTED_FILES_LAYOUT = TableLayout(columns(file_id=LONG, reason=STRING), ("file_id",))
REJECTED_LINES_LAYOUT = TableLayout(
    columns(file_id=LONG, line_number=LONG, reason=STRING, line=STRING),
    ("file_id", "line_number"),
)
