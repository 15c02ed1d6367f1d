"""Handle records that fail a store's validation by quarantining them or failing the job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from postflow.functions.activity import POST_FIELDS
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import STORE_DEFECT_CHECKS, to_rejected_records
from postflow.schemas import POSITION_COLUMNS, ROW_KEY
from postflow.session import meanwhile
from postflow.sources.interfaces import MicroBatch, Store

_REJECT_COLUMNS = (*POSITION_COLUMNS, *ROW_KEY, "_id", "file_id", "store", "reason")


class RejectedRecord(ValueError):
    """Raised when a job in strict mode encounters an invalid record."""


def handle_rejects(
    rejects: DataFrame, quarantine: Store | None, batch: MicroBatch | None = None
) -> None:
    """Write rejects to the quarantine table. Without one, the job runs in strict mode and fails on any reject."""
    if quarantine is not None:
        # Rejects are a small fraction of each task's input, so rebalance to avoid one small file per task.
        quarantine.upsert(rejects.hint("rebalance"), batch)
    elif first_reject := rejects.select(
        *(name for name in _REJECT_COLUMNS if name in rejects.columns)
    ).first():
        raise RejectedRecord(
            ", ".join(
                f"{name}={value}" for name, value in first_reject.asDict().items()
            )
        )


@contextmanager
def setting_aside(
    rejects: DataFrame, quarantine: Store | None, batch: MicroBatch | None = None
) -> Iterator[None]:
    """Quarantine rejects concurrently while the block writes valid rows. Strict mode fails before the block runs."""
    if quarantine is None:
        handle_rejects(rejects, None)
        yield
    else:
        with meanwhile(
            rejects.sparkSession, lambda: handle_rejects(rejects, quarantine, batch)
        ):
            yield


def validate_log(records: DataFrame, quarantine: Store | None) -> None:
    """Validate every record against the requirements of both stores, without writing to either."""
    handle_rejects(
        to_rejected_records(
            parse_activity(records, "msg_value", POST_FIELDS), STORE_DEFECT_CHECKS
        ),
        quarantine,
    )
