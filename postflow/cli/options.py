"""``argparse`` definitions for all CLI options. Each option has the same meaning in every command."""

from __future__ import annotations

from argparse import BooleanOptionalAction
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.instants import to_epoch_ms
from postflow.sources.feed import JsonLinesLandingZone, ParquetLandingZone
from postflow.sources.files import DEFAULT_BATCH_BYTES
from postflow.sources.interfaces import DEFAULT_TOPIC, END, MessageLog, StartPosition
from postflow.sources.locations import open_log
from postflow.streaming import views
from postflow.streaming.runner import DEFAULT_INTERVAL_SECONDS, StreamSettings, consume

LANDING_FORMATS = {"parquet": ParquetLandingZone, "files": JsonLinesLandingZone}
VIEWS = {
    "hourly-counts": views.HourlyCounts,
    "trending-hashtags": views.TrendingHashtags,
    "author-sessions": views.AuthorSessions,
    "early-reposts": views.EarlyReposts,
    "replies-to-stored": views.StoredPostReplies,
}


@dataclass(frozen=True)
class StreamOptions:
    """Options shared by the streaming commands, passed to each as its ``stream`` parameter."""

    log: str
    checkpoint: str
    topic: str = DEFAULT_TOPIC
    interval: float = DEFAULT_INTERVAL_SECONDS
    until_caught_up: bool = False
    batch_bytes: int = DEFAULT_BATCH_BYTES

    @property
    def settings(self) -> StreamSettings:
        return StreamSettings(self.checkpoint, self.interval, self.until_caught_up)

    def open_log(self, spark: SparkSession) -> MessageLog:
        """Open the message log that the stream reads from or writes to."""
        return open_log(spark, self.log, self.topic, self.batch_bytes)

    def consume(
        self,
        spark: SparkSession,
        start_query: Callable[[MessageLog, StreamSettings], StreamingQuery],
    ) -> None:
        """Run a log consumer and block until it terminates."""
        consume(self.open_log(spark), start_query, self.settings)


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO 8601 timestamp, defaulting to UTC if no time zone is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def log_start(text: str) -> StartPosition:
    """Parse a start position: ``now`` for the current end of the log, or a timestamp accepted by ``instant``."""
    return END if text == "now" else instant(text)


def epoch_ms(text: str) -> int:
    """Parse epoch milliseconds from a string of digits or a timestamp accepted by ``instant``."""
    return int(text) if text.isdigit() else to_epoch_ms(instant(text))


def seconds(text: str) -> float:
    """Parse a positive duration in seconds."""
    if float(text) <= 0:
        raise ValueError(text)
    return float(text)


OPTIONS: dict[str, dict[str, Any]] = {
    "log": {"help": "the message log: a folder or kafka://HOSTS"},
    "topic": {"help": "the log's topic"},
    "docs": {
        "help": "the document store: a folder, table://NAME or connector://FORMAT?OPTIONS"
    },
    "wide": {
        "help": "the wide table: a folder, table://NAME or connector://FORMAT?OPTIONS"
    },
    "source": {"help": "where to read from"},
    "target": {"help": "where to write to"},
    "quarantine": {
        "help": "the table for this job's rejects; without one, the first reject fails the job"
    },
    "job_runs": {"help": "the run history, as Parquet"},
    "archive_folder": {"help": "the folder of compressed JSON lines"},
    "checkpoint": {"help": "the shared folder in which the stream saves its position"},
    "interval": {"type": seconds, "help": "seconds between batches"},
    "until_caught_up": {
        "action": BooleanOptionalAction,
        "help": "end once everything there is has been read",
    },
    "batch_bytes": {
        "type": int,
        "help": "how many bytes of files one batch takes at most",
    },
    "mode": {
        "help": "replay, in any case, reads replay files and ends; anything else reads the live feed"
    },
    "landed_as": {
        "choices": LANDING_FORMATS,
        "help": "whether the source is a Parquet table or a folder of plain files",
    },
    "drop_repeats": {
        "action": BooleanOptionalAction,
        "help": "leave out the posts repeated after a reconnect",
    },
    "nested": {
        "action": BooleanOptionalAction,
        "help": "store documents as variants, whose members can be queried",
    },
    "since": {
        "type": log_start,
        "help": "where a new stream starts: now for the log's end, or an ISO time",
    },
    "cut_over": {
        "type": instant,
        "help": "the log time from which records go to the new table",
    },
    "after": {
        "type": epoch_ms,
        "help": "lower bound of the post time, excluded: epoch ms or an ISO time",
    },
    "before": {
        "type": epoch_ms,
        "help": "upper bound of the post time, excluded: epoch ms or an ISO time",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day to take"},
    "last_day": {"type": date.fromisoformat, "help": "the last day to take"},
    "before_day": {"type": date.fromisoformat, "help": "the first day not to take"},
    "key": {"choices": ("time", "handle"), "help": "what the new table is keyed by"},
    "kind": {"choices": VIEWS, "help": "which view to maintain"},
    "model": {"help": "the folder that a plan was given as its model_path"},
    "plan": {"help": "one of the names that the command plans lists"},
    "data": {"help": "a folder with the exported tables, each named TABLE.parquet"},
    "parameters": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "values for the plan's parameters",
    },
}
