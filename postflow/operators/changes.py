"""Resolve conflicts between rows written with the same key, regardless of write order.

Every delivery is stored with a ``RANK``, and the highest rank wins::

    last write wins     [ 1,  logged_at,  log_partition,  log_offset]
    pre-existing row    [ 0]
    first write wins    [-1, ~logged_at, ~log_partition, ~log_offset]

Batches can therefore be split, reordered and replayed safely. A row without ordering information, such as a repair,
is a correction: it overwrites the previously written row and inherits its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from postflow.schemas import ARRIVAL_ORDER, BOOLEAN, LONG, TableLayout, columns

RANK = "arrival_rank"
CORRECTS = "_corrects"
DELETED = "_deleted"
WRITE = "write"


def change_schema(layout: TableLayout) -> StructType:
    """Return the table schema plus the conflict resolution columns. A ``DELETED`` row is a tombstone for its key."""
    return columns(
        layout.schema, **{RANK: ArrayType(LONG), CORRECTS: BOOLEAN, DELETED: BOOLEAN}
    )


def build_rank(order_by: Sequence[Column], last_wins: bool = True) -> Column:
    """Build a delivery's rank from its integer ordering columns."""
    sort_keys = [
        column.cast("bigint") if last_wins else F.bitwise_not(column.cast("bigint"))
        for column in order_by
    ]
    return F.array(F.lit(1 if last_wins else -1).cast("bigint"), *sort_keys)


def stored_rank() -> Column:
    """Return a stored row's ``RANK``, defaulting to the neutral rank if it is null."""
    return F.coalesce(RANK, _neutral_rank())


def to_changes(df: DataFrame, last_wins: bool) -> DataFrame:
    """Rank rows by their arrival columns, unless they already have a rank.

    Rows with neither are corrections under last-write-wins, and otherwise get the lowest rank.
    """
    if RANK in df.columns:
        return df
    if set(ARRIVAL_ORDER) <= set(df.columns):
        logged_at, *log_position = map(F.col, ARRIVAL_ORDER)
        return df.withColumn(
            RANK, build_rank([F.unix_micros(logged_at), *log_position], last_wins)
        )
    if not last_wins:
        return df.withColumn(RANK, build_rank([], last_wins))
    return df.withColumns({RANK: _neutral_rank(), CORRECTS: F.lit(True)})


def to_deletions(keys: DataFrame, layout: TableLayout) -> DataFrame:
    """Build corrections that delete the given keys."""
    return to_changes(
        keys.select(*layout.key, F.lit(True).alias(DELETED)), last_wins=True
    )


def mark_deleted_unless(df: DataFrame, condition: Column) -> DataFrame:
    """Mark rows as tombstones where the condition is false."""
    return df.withColumn(DELETED, F.when(~condition, True))


def resolve_changes(changes: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the winning row or tombstone per key, from changes that have a ``WRITE`` sequence number.

    Rank ties go to the earliest write, so a replayed delivery never undoes a correction. Within one write, an upsert
    takes precedence over a deletion. This runs as a single aggregation with map-side partial aggregation.
    """
    payload = F.struct(
        *(name for name in layout.names if name not in layout.key), DELETED, WRITE
    )
    candidates = changes.groupBy(*layout.key).agg(
        F.max(stored_rank()).alias(RANK),
        F.max_by(payload, F.struct(stored_rank(), -F.col(WRITE))).alias("ranked"),
        F.max_by(
            payload, F.when(F.col(CORRECTS), F.struct(WRITE, F.isnull(DELETED)))
        ).alias("correction"),
    )
    winner = F.expr(f"IF(correction.{WRITE} >= ranked.{WRITE}, correction, ranked)")
    return (
        candidates.select(*layout.key, RANK, winner.alias("winner"))
        .select(*layout.key, RANK, "winner.*")
        .drop(WRITE)
    )


def _neutral_rank() -> Column:
    return F.array(F.lit(0).cast("bigint"))
