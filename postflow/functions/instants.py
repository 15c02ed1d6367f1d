"""UTC date and time helpers that are independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def from_epoch_ms(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return EPOCH + timedelta(milliseconds=epoch_ms)


def bucket_start(value: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def bucket_index(value: Column, width: int) -> Column:
    """Floor-divide by ``width`` using integer arithmetic; ``/`` would cast to double and lose precision."""
    return F.call_function("div", bucket_start(value, width), F.lit(width))


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(bucket_index(epoch_ms, DAY_MS).cast("int"))


def utc_hour(epoch_ms: Column) -> Column:
    """Extract the UTC hour of day (0-23) from epoch milliseconds."""
    return F.pmod(bucket_index(epoch_ms, HOUR_MS), F.lit(24))


def hour_key(epoch_ms: Column) -> dict[str, Column]:
    """Derive the wide table's ``year``, ``month``, ``date`` and ``hour`` key columns from epoch milliseconds."""
    day = utc_day(epoch_ms)
    key_cols = {
        "year": F.year(day),
        "month": F.month(day),
        "date": F.dayofmonth(day),
        "hour": utc_hour(epoch_ms),
    }
    return {name: col.cast("smallint") for name, col in key_cols.items()}


def format_minute(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyyMMddHHmm`` in UTC, the format used for replay requests."""
    day = utc_day(epoch_ms)
    minute = F.pmod(bucket_index(epoch_ms, MINUTE_MS), F.lit(60))
    return F.format_string(
        "%04d%02d%02d%02d%02d",
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        utc_hour(epoch_ms),
        minute,
    )


def parse_minute(text: Column) -> Column:
    """Parse a 12-digit ``yyyyMMddHHmm`` UTC timestamp into epoch milliseconds, or null if invalid."""
    pattern = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
    parts = [
        F.regexp_extract(text, pattern, group).try_cast("int") for group in range(1, 6)
    ]
    return F.unix_millis(F.try_make_timestamp(*parts, F.lit(0), F.lit("UTC")))


def key_before(
    key_cols: Sequence[str], upper_bound: Sequence[int], inclusive: bool = False
) -> Column:
    """Check whether the key columns sort lexicographically before ``upper_bound``.

    Compares column by column because Spark doesn't push struct comparisons down to Parquet scans.
    """
    predicate = F.lit(inclusive)
    for name, value in reversed(list(zip(key_cols, upper_bound, strict=True))):
        predicate = (F.col(name) < value) | ((F.col(name) == value) & predicate)
    return predicate
