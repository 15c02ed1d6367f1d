"""Backend-independent interfaces for the message logs and keyed stores used by the jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Literal, NamedTuple, Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame

from postflow.schemas import TableLayout

DEFAULT_TOPIC = "posts"

# A new consumer starts at a timestamp, after the latest offsets (END), or at the earliest offsets (None).
END = "end"
StartPosition = datetime | Literal["end"] | None


class MicroBatch(NamedTuple):
    """The identifier of a stream's micro-batch. Both fields are stable across retries."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.stream_id}-{self.number}"


class Subscription(NamedTuple):
    """A stream of log records and a per-batch filter that selects the records the consumer should process."""

    records: DataFrame
    admit: Callable[[DataFrame], DataFrame] = lambda df: df


class MessageLog(Protocol):
    """A message log whose records match ``LOG_RECORDS_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all records retained in the log."""

    def stream(self) -> DataFrame:
        """Stream the log from its earliest records."""

    def subscribe(self, start: StartPosition, checkpoint: str) -> Subscription:
        """Create a subscription for the consumer that owns ``checkpoint``.

        ``start`` only determines the starting offsets; all records at higher offsets are delivered.
        """

    def backlog(self, since: datetime) -> DataFrame:
        """Stream only the records logged at or after ``since``."""

    def append(self, lines: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append each row's ``line`` column as a record with a null key."""


class Store(Protocol):
    """A keyed store used by the consumer and the migrations.

    Input with the arrival columns may contain duplicate keys. Those columns resolve conflicts, both within the input
    and against stored rows. Input without them must have unique keys and is ordered by write time.
    """

    layout: TableLayout

    def read(self) -> DataFrame:
        """Read the current rows."""

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Write rows with last-write-wins semantics per key."""

    def insert(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Write rows with first-write-wins semantics per key. Return the inserted rows if ``batch`` is ``None``."""


@runtime_checkable
class Table(Store, Protocol):
    """A store that also supports deletes, as required by repair and retention jobs."""

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``deleted`` and then upsert the rows, in a single commit."""

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Delete the rows with the given keys and return those keys."""

    def drop_partitions(self, condition: Column) -> None:
        """Drop all partitions that match a predicate on the partition columns."""
