"""Data retention jobs: apply delete notices, archive old partitions and compact the log."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.activity import (
    POST_FIELDS,
    field,
    is_document,
    is_non_reply,
    is_post,
)
from postflow.functions.instants import HOUR_MS, key_before, bucket_index
from postflow.functions.json_values import may_have_field
from postflow.metrics import count_where, log_metrics
from postflow.operators.joins import broadcast_if_small
from postflow.operators.keyed import (
    first_per_key,
    order_key_id_first,
    semi_join,
    anti_join,
)
from postflow.operators.lineage import materialize_with_metrics
from postflow.operators.parsing import parse_activity
from postflow.schemas import (
    BOOLEAN,
    DAY_KEY,
    LOG_RECORDS_SCHEMA,
    POSITION_COLUMNS,
    ROW_KEY,
    WIDE_LAYOUT,
    columns,
    empty_dataframe,
)
from postflow.sources import files
from postflow.sources.interfaces import Table

COMPACTED_RECORDS = columns(LOG_RECORDS_SCHEMA, first_doc=BOOLEAN, last_wide=BOOLEAN)


class ArchiveMismatch(RuntimeError):
    """Raised when the archived rows don't match the rows about to be dropped from the table."""


def get_deleted_ids(records: DataFrame) -> DataFrame:
    """Return the distinct post ``id`` values referenced by delete notices in the log."""
    notices = parse_activity(
        records.where(may_have_field(F.col("msg_value"), "delete")),
        "msg_value",
        ["deleted_id"],
    )
    return notices.select(field("deleted_id").alias("id")).dropna().distinct()


def apply_delete_notices(
    records: DataFrame, stores: Mapping[str, Table]
) -> dict[str, int]:
    """Delete the posts referenced by the log's delete notices, and return the number of rows deleted per store.

    The last column of each store's key must be the post id. Reposts of a deleted post are kept.
    """
    deleted_ids, metrics = materialize_with_metrics(
        get_deleted_ids(records), n=F.count("*")
    )
    deleted_counts = {}
    for name, store in stores.items():
        id_column = store.layout.key[-1]
        ids_to_delete = broadcast_if_small(deleted_ids.toDF(id_column), metrics["n"])
        deleted_counts[name] = store.delete(
            semi_join(store.read(), ids_to_delete, [id_column])
        ).count()
    log_metrics("delete_notices", n_ids=metrics["n"], **deleted_counts)
    return deleted_counts


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the wide rows in an archive. A malformed line fails the read instead of producing nulls."""
    if not files.exists(spark, archive_path):
        return empty_dataframe(spark, WIDE_LAYOUT.schema)
    return (
        spark.read.schema(WIDE_LAYOUT.schema)
        .json(archive_path, mode="FAILFAST")
        .select(*WIDE_LAYOUT.names)
    )


def archive_days(table: Table, cutoff_date: date, archive_path: str) -> None:
    """Move rows dated before ``cutoff_date`` to a gzipped JSON Lines archive, partitioned by day.

    Whole day partitions are dropped only after verifying that each row is in the archive exactly once and unchanged.
    Rows that are already archived are skipped, so a rerun resumes after a failure.
    """
    expired_rows = table.read().where(_is_before(cutoff_date))
    first_day = expired_rows.agg(F.min(F.struct(*DAY_KEY))).first()[0]
    if first_day is None:
        log_metrics("archive", n_rows=0)
        return

    def read_archived_rows() -> DataFrame:
        return read_archive(expired_rows.sparkSession, archive_path).where(
            ~key_before(DAY_KEY, first_day)
        )

    # Rebalancing coalesces a small day into one file and splits a large one across many tasks.
    pending_rows = anti_join(expired_rows, read_archived_rows(), ROW_KEY).hint(
        "rebalance", *DAY_KEY
    )
    # Each line also includes the partition columns, so that a file stays self-contained if it is moved.
    lines = pending_rows.select(
        *DAY_KEY, F.to_json(F.struct(*WIDE_LAYOUT.names)).alias("line")
    )
    # With the default attempt id, this write would also commit files that a killed job left in ``_temporary``.
    writer = lines.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*DAY_KEY).text(archive_path, compression="gzip")

    # ``xxhash64`` skips nulls, so also hash a null indicator for each column.
    checksum = F.xxhash64(
        *WIDE_LAYOUT.names, *(F.isnull(name) for name in WIDE_LAYOUT.names)
    )
    archived_by_key = read_archived_rows().groupBy(*ROW_KEY)
    archived_checksums = archived_by_key.agg(
        F.when(F.count("*") == 1, F.min(checksum)).alias("archived")
    )
    comparison = expired_rows.select(*ROW_KEY, checksum.alias("stored")).join(
        archived_checksums, order_key_id_first(ROW_KEY), "left"
    )
    counts = count_where(
        comparison, n_rows=F.lit(True), n_wrong=~F.equal_null("stored", "archived")
    )
    if counts["n_wrong"]:
        raise ArchiveMismatch(
            f"{counts['n_wrong']} rows are missing, repeated or different in {archive_path}"
        )
    table.drop_partitions(_is_before(cutoff_date))
    log_metrics("archive", n_rows=counts["n_rows"])


def compact_records(records: DataFrame) -> DataFrame:
    """Return the records needed to rebuild both stores, flagged ``first_doc``, ``last_wide`` or both.

    Keeps the first document per id and the last post per row key, excluding replies. Deduplication
    runs on log positions alone, so the payload is shuffled only in the final join.
    """
    parsed = parse_activity(records, "msg_value", POST_FIELDS).where(
        is_non_reply() & is_document()
    )
    # Every record is deduplicated by document id (marked by a null hour), and posts also by row key.
    document_buckets = F.array(F.lit(None).cast("bigint"))
    post_buckets = F.array_append(
        document_buckets, bucket_index(field("timestamp_ms"), HOUR_MS)
    )
    dedup_bucket = F.explode(
        F.when(is_post(), post_buckets).otherwise(document_buckets)
    )
    candidates = parsed.select(
        field("id").alias("id"),
        dedup_bucket.alias("hour"),
        "logged_at",
        *POSITION_COLUMNS,
    )
    arrival_columns = [F.unix_micros("logged_at"), *map(F.col, POSITION_COLUMNS)]
    order_by = [
        F.when(F.isnull("hour"), column).otherwise(F.bitwise_not(column))
        for column in arrival_columns
    ]
    flags = (
        first_per_key(candidates, ["id", "hour"], order_by)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.bool_or(F.isnull("hour")).alias("first_doc"),
            F.bool_or(F.isnotnull("hour")).alias("last_wide"),
        )
    )
    return records.join(flags, list(POSITION_COLUMNS)).select(
        *COMPACTED_RECORDS.fieldNames()
    )


def compact_log(records: DataFrame, output_path: str) -> None:
    """Write the compacted records to a new directory, which can be read as a log."""
    if files.exists(records.sparkSession, output_path):
        raise FileExistsError(output_path)
    files.write_atomically(
        records.sparkSession, compact_records(records).write, output_path
    )


def _is_before(day: date) -> Column:
    return key_before(DAY_KEY, (day.year, day.month, day.day))
