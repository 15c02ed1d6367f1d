"""Consume the log and persist its records to the document store and the wide table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.activity import (
    DOCUMENT_FIELDS,
    WIDE_FIELDS,
    is_document,
    is_non_reply,
    is_post,
    is_reply,
)
from postflow.jobs.validate import setting_aside
from postflow.metrics import count_where, log_metrics
from postflow.operators.lineage import cached
from postflow.operators.nested import to_nested_documents
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import to_documents, to_rejected_records, to_wide_rows
from postflow.operators.runs import get_last_consumer_stop
from postflow.schemas import ARRIVAL_ORDER, NESTED_DOCUMENTS_LAYOUT
from postflow.session import meanwhile
from postflow.sources.interfaces import MicroBatch, MessageLog, Store, Subscription
from postflow.streaming.runner import StreamSettings, start_foreach_batch


@dataclass(frozen=True)
class Stores:
    """The consumer's sinks. Either store may be omitted. Without a ``quarantine``, a rejected record fails the job.

    The document store's layout determines whether each line is stored as text or as nested fields.
    ``extra_wide_columns`` are expressions over the parsed line, for a wide table with additional columns.
    """

    docs: Store | None = None
    wide: Store | None = None
    quarantine: Store | None = None
    extra_wide_columns: Sequence[Column] = ()

    def __post_init__(self) -> None:
        if not self.names:
            raise ValueError(
                "the consumer needs a document store, a wide table or both"
            )

    @property
    def names(self) -> list[str]:
        return [
            name
            for name, store in (("docs", self.docs), ("wide", self.wide))
            if store is not None
        ]


def persist(
    records: DataFrame | Subscription, stores: Stores, settings: StreamSettings
) -> StreamingQuery:
    """Write each non-reply in a log stream to both stores, reading and validating it once.

    The document store keeps the first delivery per id; the wide table keeps the last delivery per row
    key. Both writes are idempotent, so retrying the batch recovers from a failure between them.
    """
    stream, filter_batch = (
        records if isinstance(records, Subscription) else Subscription(records)
    )
    projected_df = stream.select(*ARRIVAL_ORDER, "msg_value")
    return start_foreach_batch(
        projected_df,
        lambda batch_df, batch: persist_batch(filter_batch(batch_df), stores, batch),
        settings,
    )


def resume_after_stop(
    job_runs: DataFrame, log: MessageLog, stores: Stores, settings: StreamSettings
) -> StreamingQuery:
    """Resume from a consumer that saved no offsets, using its stop time from the run history."""
    resume_time = get_resume_time(job_runs, settings)
    return persist(
        log.stream() if resume_time is None else log.backlog(resume_time),
        stores,
        settings,
    )


def get_resume_time(job_runs: DataFrame, settings: StreamSettings) -> datetime | None:
    """Return the last stop time minus one trigger interval, as that batch may be incomplete. Restarts reuse the value."""
    stopped_at = get_last_consumer_stop(job_runs)
    resume_time = stopped_at and stopped_at - timedelta(
        seconds=settings.interval_seconds
    )
    return settings.first_start(job_runs.sparkSession, resume_time)


def persist_batch(records: DataFrame, stores: Stores, batch: MicroBatch) -> None:
    """Write one micro-batch of log records, skipping any sink with no rows to write."""
    parsed_df = parse_activity(records, "msg_value", DOCUMENT_FIELDS + WIDE_FIELDS)
    is_valid_for_all_stores = is_document() if stores.wide is None else is_post()
    with cached(parsed_df), ExitStack() as pending_writes:
        counts = count_where(
            parsed_df,
            n_records=F.lit(True),
            n_non_replies=is_non_reply(),
            n_documents=is_non_reply() & is_document(),
            n_posts=is_non_reply() & is_post(),
            n_rejected=~is_reply() & ~is_valid_for_all_stores,
        )
        log_metrics("persist", batch=batch.number, **counts)
        if counts["n_rejected"]:
            pending_writes.enter_context(
                setting_aside(
                    to_rejected_records(parsed_df, stores.names),
                    stores.quarantine,
                    batch,
                )
            )
        if stores.docs is not None and counts["n_documents"]:
            documents = to_documents(parsed_df, "msg_value", keep=ARRIVAL_ORDER)
            if stores.docs.layout == NESTED_DOCUMENTS_LAYOUT:
                documents = to_nested_documents(documents)
            pending_writes.enter_context(
                meanwhile(
                    records.sparkSession, lambda: stores.docs.insert(documents, batch)
                )
            )
        if stores.wide is not None and counts["n_posts"]:
            extra_cols = [*ARRIVAL_ORDER, *stores.extra_wide_columns]
            stores.wide.upsert(to_wide_rows(parsed_df, "msg_value", extra_cols), batch)
