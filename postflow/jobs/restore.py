"""Restore archived days to the wide table, exactly as archived and without overwriting existing rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.instants import key_before
from postflow.functions.text import is_not_keepalive
from postflow.jobs.validate import handle_rejects
from postflow.operators.keyed import last_per_key
from postflow.operators.lineage import cached
from postflow.operators.parsing import parse_row
from postflow.operators.spans import any_of
from postflow.operators.unpack import (
    explode_lines,
    unpack_and_repartition,
    get_invalid_files,
)
from postflow.schemas import (
    ARCHIVE_FILES_SCHEMA,
    DAY_KEY,
    ROW_KEY,
    SHORT,
    WIDE_LAYOUT,
    columns,
)
from postflow.sources.feed import BINARY_FILES_SCHEMA
from postflow.sources.interfaces import Store


def list_archive_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """List the files in an archive's day partitions as ``ARCHIVE_FILES_SCHEMA``. The file id is the path's ``xxhash64``."""
    binary_files = (
        spark.read.format("binaryFile")
        .schema(columns(BINARY_FILES_SCHEMA, **dict.fromkeys(DAY_KEY, SHORT)))
        .load(archive_path)
    )
    return binary_files.select(
        F.xxhash64("path"), *DAY_KEY, "modificationTime", "content"
    ).toDF(*ARCHIVE_FILES_SCHEMA.fieldNames())


def restore_days(
    archive_files: DataFrame,
    start_date: date,
    end_date: date,
    table: Store,
    file_quarantine: Store | None = None,
    line_quarantine: Store | None = None,
) -> DataFrame:
    """Restore rows from ``start_date`` to ``end_date`` inclusive, and return the inserted rows.

    ``archive_files`` must match ``ARCHIVE_FILES_SCHEMA``. Only days in the range are read. Invalid gzip files are
    rejected entirely, as are lines that aren't valid rows for their file's day. If a key was archived more than once,
    the latest copy is kept. No columns are recomputed from the raw text.
    """
    in_range = ~key_before(DAY_KEY, start_date.timetuple()[:3]) & key_before(
        DAY_KEY, end_date.timetuple()[:3], inclusive=True
    )
    reject_reason = (
        F.when(F.isnull("row"), "not_object")
        .when(any_of([F.isnull(f"row.{name}") for name in ROW_KEY]), "bad_key")
        .when(
            any_of([F.col(name) != F.col(f"row.{name}") for name in DAY_KEY]),
            "other_day",
        )
    )
    order_by = ["archived_at", "file_id", "line_number"]
    with cached(unpack_and_repartition(archive_files.where(in_range))) as chunks:
        handle_rejects(get_invalid_files(chunks), file_quarantine)
        parsed = parse_row(
            explode_lines(chunks).where(is_not_keepalive("line")),
            "line",
            WIDE_LAYOUT.schema,
        )
        rejected_text = F.when(F.isnotnull(reject_reason), F.col("line")).alias("line")
        with cached(
            parsed.select(
                *order_by, "row", reject_reason.alias("reason"), rejected_text
            )
        ) as lines:
            handle_rejects(lines.where(F.isnotnull("reason")), line_quarantine)
            valid_rows = lines.where(F.isnull("reason")).select("row.*", *order_by)
            return table.insert(last_per_key(valid_rows, ROW_KEY, order_by))
