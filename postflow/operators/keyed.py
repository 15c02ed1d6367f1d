"""Top-N selection, deduplication and filtering by key.

Spark plans a filter on ``row_number`` as a window group limit that also runs before the shuffle. Each task
therefore shuffles only its local top rows per key, so even heavy key skew is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_key_id_first(key: Sequence[str]) -> list[str]:
    """Put ``id`` first in the key for faster sorting: Spark compares whole rows only when the first column ties."""
    return sorted(key, key=lambda name: name != "id")


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based row number in the column ``place``."""
    row_number = F.row_number().over(
        Window.partitionBy(*order_key_id_first(key)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``."""
    return top_n_per_key(df, key, order_by, 1).drop("place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Null sorts below any other value."""
    return first_per_key(df, key, [F.desc_nulls_last(name) for name in order_by])


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``. Only the key columns of ``other`` are read."""
    return df.join(other.select(*key), order_key_id_first(key), "left_anti").select(
        *df.columns
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``other``. Only the key columns of ``other`` are read."""
    return df.join(other.select(*key), order_key_id_first(key), "left_semi").select(
        *df.columns
    )
