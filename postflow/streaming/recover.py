"""Recover from a consumer failure by rereading the log and backfilling a range of post times."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.activity import (
    WIDE_FIELDS,
    field,
    in_range,
    is_non_reply,
    is_post,
    may_have_timestamp,
    post_defect,
    timestamp_error_reason,
)
from postflow.jobs.validate import setting_aside
from postflow.metrics import count_where, log_metrics
from postflow.operators.lineage import cached
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import to_wide_rows
from postflow.schemas import ARRIVAL_ORDER
from postflow.sources import files
from postflow.sources.interfaces import MicroBatch, MessageLog, Store
from postflow.streaming.runner import StreamSettings, start_foreach_batch


def recover(
    log: MessageLog,
    target: Store,
    start_ms: int,
    end_ms: int,
    quarantine: Store | None,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert non-replies with ``start_ms < timestamp_ms < end_ms`` into a new or existing wide table.

    The whole log is scanned, because a replayed post can be logged days after its post time. The stream stops once
    it has caught up. Lines with no timestamp field are skipped. Lines with an invalid timestamp,
    and in-range lines that aren't valid posts, are rejected.
    """
    if start_ms >= end_ms:
        raise ValueError(
            f"the lower bound {start_ms} must be below the upper bound {end_ms}"
        )
    stream = log.stream().select(*ARRIVAL_ORDER, "msg_value")
    # Reusing another range's checkpoint would make the job skip the log and appear to succeed.
    bounds = f"{start_ms} to {end_ms}"
    if (
        saved_bounds := files.remember(
            stream.sparkSession, f"{settings.checkpoint}/bounds", bounds
        )
    ) != bounds:
        raise ValueError(
            f"{settings.checkpoint} belongs to the recovery of {saved_bounds}"
        )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_in_range = in_range(start_ms, end_ms)
        input_observation = Observation()
        prefiltered_df = batch_df.observe(
            input_observation, F.count("*").alias("n_records")
        ).where(may_have_timestamp("msg_value"))
        candidates = parse_activity(prefiltered_df, "msg_value", WIDE_FIELDS).where(
            is_in_range | F.isnull(field("timestamp_ms"))
        )
        reject_reason = F.coalesce(
            timestamp_error_reason("msg_value"),
            F.when(is_non_reply(), post_defect("msg_value")),
        )
        with cached(candidates), ExitStack() as pending_writes:
            counts = count_where(
                candidates,
                n_in_range=is_in_range,
                n_posts=is_non_reply() & is_post(),
                n_rejected=F.isnotnull(reject_reason),
            )
            log_metrics(
                "recover", batch=batch.number, **input_observation.get, **counts
            )
            if counts["n_rejected"]:
                rejects = candidates.withColumns(
                    {"store": F.lit("wide"), "reason": reject_reason}
                ).dropna(subset="reason")
                pending_writes.enter_context(setting_aside(rejects, quarantine, batch))
            if counts["n_posts"]:
                target.upsert(
                    to_wide_rows(candidates, "msg_value", keep=ARRIVAL_ORDER), batch
                )

    return start_foreach_batch(stream, write_batch, settings.bounded())
