"""Joins for skewed data, where one key may account for a third of the large side's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.keyed import semi_join
from postflow.operators.lineage import cached
from postflow.operators.spans import compute_covering_ranges, in_ranges
from postflow.schemas import LONG, STRING

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
HOT_KEY_FRACTION = 0.001
SALT_BUCKETS = 256
_BYTES_PER_VALUE = 16
_SALT_COLUMN = "_salt"


def fits_broadcast(rows: DataFrame, n_rows: int | None = None) -> bool:
    """Check whether a DataFrame of numeric and string columns is small enough to broadcast.

    The size is measured from the data, not estimated. Without string columns, passing ``n_rows`` avoids that scan.
    """
    fixed_row_bytes = _BYTES_PER_VALUE * len(rows.columns)
    string_sizes = [
        F.zeroifnull(F.octet_length(field.name))
        for field in rows.schema
        if field.dataType == STRING
    ]
    if n_rows is not None and not string_sizes:
        return n_rows * fixed_row_bytes <= BROADCAST_LIMIT_BYTES
    return (
        rows.agg(F.sum(sum(string_sizes, F.lit(fixed_row_bytes)))).first()[0] or 0
    ) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the limit. Larger ones fall back to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows, n_rows) else rows


def fetch_rows_by_keys(
    stored: DataFrame,
    wanted: DataFrame,
    key: Sequence[str],
    range_col: str,
    block_size: int,
) -> DataFrame:
    """Fetch the rows of a large table that match a batch's keys, at a cost that scales with the batch.

    The batch's ranges of the key column ``range_col``, in blocks of ``block_size``, are pushed down to the
    scan, and its keys are broadcast if they fit. The batch is read several times, so it should be cached.
    """
    pruned = stored.where(
        in_ranges(
            range_col, compute_covering_ranges(wanted.select(range_col), block_size)
        )
    )
    return semi_join(pruned, broadcast_if_small(wanted.select(*key)), key)


def skew_aware_join(
    rows: DataFrame,
    entries: DataFrame,
    key: str,
    how: str = "inner",
    n_entries: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to the lookup table ``entries``, which has few rows per key.

    ``how`` is ``inner`` or ``left``. The lookup table is broadcast if it fits. Otherwise each hot key (at most
    ``1 / HOT_KEY_FRACTION`` of them) is salted into ``SALT_BUCKETS`` buckets, and only the entries for
    those keys are replicated. Either side may be read twice, so both should be scans or materialized.
    """
    if fits_broadcast(entries, n_entries):
        return rows.join(F.broadcast(entries), key, how)
    n_salts = _salts_per_key(rows, key)
    return _salted_join(_with_salt(rows, n_salts), entries, key, how, n_salts)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, entries_fit: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs a skew-aware inner join of the same rows against successive lookup tables.

    ``entries_fit`` is the result of ``fits_broadcast`` for the largest table. The rows are cached and, if the entries
    can't be broadcast, salted and repartitioned up front, so that each call shuffles only the entries.
    """
    if entries_fit:
        with cached(rows):
            yield lambda entries: rows.join(F.broadcast(entries), key)
    else:
        n_salts = _salts_per_key(rows, key)
        with cached(
            _with_salt(rows, n_salts)
            .repartition(key, _SALT_COLUMN)
            .sortWithinPartitions(key, _SALT_COLUMN)
        ) as salted:
            # The planner only sees a cache's partitioning once the cache is materialized.
            salted.count()
            yield lambda entries: _salted_join(salted, entries, key, "inner", n_salts)


def _salts_per_key(rows: DataFrame, key: str) -> Column:
    hot_keys = rows.freqItems([key], HOT_KEY_FRACTION).first()[0]
    is_hot = F.isnull(key) | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    return F.when(is_hot, SALT_BUCKETS).otherwise(1)


def _with_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Add a salt column. It must be deterministic so that a retried task sends rows to the same partitions."""
    long_cols = [field.name for field in rows.schema if field.dataType == LONG]
    return rows.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *long_cols), n_salts)
    )


def _salted_join(
    salted: DataFrame, entries: DataFrame, key: str, how: str, n_salts: Column
) -> DataFrame:
    replicated = entries.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
