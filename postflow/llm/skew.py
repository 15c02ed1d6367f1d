"""Hand each row the facts about its group when a single group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.lineage import materialize_parquet

_BUCKETS_PER_TASK = 4
_MIN_BUCKET_ROWS = 64


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets needed for hash partitioning to load shuffle tasks evenly."""
    return _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_rows_per_key(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum number of rows that should share a shuffle key."""
    return max(_MIN_BUCKET_ROWS, -(-n_rows // get_bucket_count(spark)))


def salted_join(
    df: DataFrame,
    n_rows: int,
    groups: DataFrame,
    join_keys: list[str],
    salt_hash: Column,
) -> DataFrame:
    """Inner-join a materialized ``df`` of ``n_rows`` rows to ``groups``, salting hot keys.

    ``groups`` must have one row per join key, with its member count in ``size``. A group larger than one bucket gets
    one salt per bucket it needs, and its rows are distributed over them by ``salt_hash``. At most ``get_bucket_count``
    groups can be that large, which bounds both the hot-key broadcast and the number of replicated rows.
    """
    bucket_size = max_rows_per_key(df.sparkSession, n_rows)
    groups = materialize_parquet(groups)
    n_salts = F.ceil(F.col("size") / bucket_size)
    hot_keys = groups.where(F.col("size") > bucket_size).select(
        *join_keys, n_salts.alias("n_salts")
    )
    salted = df.join(F.broadcast(hot_keys), join_keys, "left").withColumn(
        "salt", F.pmod(salt_hash, F.nvl("n_salts", F.lit(1)))
    )
    replicated = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated.hint("shuffle_hash"), [*join_keys, "salt"]).drop(
        "salt", "n_salts"
    )
