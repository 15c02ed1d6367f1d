"""Pass-through consumers that forward records unchanged. Both write each record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.activity import field, is_non_reply, is_reply
from postflow.operators.parsing import parse_activity
from postflow.schemas import ARRIVAL_SCHEMA, LONG, STRING, columns
from postflow.sources import files
from postflow.sources.interfaces import MicroBatch, MessageLog, StartPosition
from postflow.streaming.runner import StreamSettings, start_foreach_batch

ROUTED_RECORDS_SCHEMA = columns(
    ARRIVAL_SCHEMA, msg_value=STRING, parent_id=LONG, route=STRING
)


def tail_log(
    spark: SparkSession,
    log: MessageLog,
    start: StartPosition,
    output_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Subscribe to the log at ``start`` and copy its records to ``output_path``, one subdirectory per batch.

    Restarts reuse the original start position.
    """
    records, filter_batch = log.subscribe(
        settings.first_start(spark, start), settings.checkpoint
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        files.write_atomically(
            spark, filter_batch(batch_df).write, f"{output_path}/batch={batch.label}"
        )

    return start_foreach_batch(records, write_batch, settings)


def route_records(
    records: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Write each record to one partition of ``output_path``: ``route=reply``, ``route=kept`` or ``route=broken``.

    Both stores drop replies, so use this job to retain them.
    """
    route = F.when(is_reply(), "reply").when(is_non_reply(), "kept").otherwise("broken")
    parsed_df = parse_activity(records, "msg_value", ["is_reply", "parent_id"])
    routed_df = parsed_df.withColumns(
        {"parent_id": field("parent_id"), "route": route}
    ).select(*ROUTED_RECORDS_SCHEMA.fieldNames())
    return (
        settings.writer(routed_df)
        .format("parquet")
        .partitionBy("route")
        .start(output_path)
    )
