"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from bisect import bisect_left

from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Approximate input size per micro-batch when processing a backlog. Progress is checkpointed after each batch.
DEFAULT_BATCH_BYTES = 64 * 1024**3

# Files copied in from elsewhere may have arbitrarily old modification times.
UNLIMITED_FILE_AGE = "36500d"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _open(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_children(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """Return the sorted, non-hidden relative paths ``depth`` levels below ``folder``, or ``[]`` if it is missing."""
    fs, pattern = _open(spark, folder + "/[!_.]*" * depth)
    split_paths = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(pattern) or []
    )
    return sorted("/".join(parts[-depth:]) for parts in split_paths)


def write_atomically(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    file_format: str = "parquet",
) -> None:
    """Write ``folder`` atomically, skipping the write if it already exists."""
    if not exists(spark, folder):
        commit(spark, write_draft(writer, folder, file_format), folder)


def write_draft(
    writer: DataFrameWriter, beside: str, file_format: str = "parquet"
) -> str:
    """Write to a new staging directory hidden from readers, and return its path."""
    staging_path = _new_staging_path(beside)
    writer.format(file_format).save(staging_path)
    return staging_path


def commit(spark: SparkSession, draft: str, path: str) -> None:
    """Move staged output to its final path. Like Spark's streaming checkpoints, this requires atomic renames."""
    fs, source = _open(spark, draft)
    _, target = _open(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"another writer has created {path}")
    if not (
        fs.mkdirs(fs.makeQualified(target).getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"could not rename {draft} to {path}")


def remember(spark: SparkSession, path: str, value: str | None) -> str | None:
    """Return the text stored at ``path``. If the file is missing, persist ``value`` (unless ``None``) and return it."""
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        input_stream = fs.open(hadoop_path)
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()
    if value is not None:
        staging_path = _new_staging_path(path)
        output_stream = fs.create(_open(spark, staging_path)[1], False)
        try:
            output_stream.write(value.encode())
        finally:
            output_stream.close()
        commit(spark, staging_path, path)
    return value


def count_numbered_paths(spark: SparkSession, prefix: str) -> int:
    """Count the consecutive paths ``<prefix>1``, ``<prefix>2``, ... by binary search, avoiding a directory listing."""
    upper_bound = 1
    while exists(spark, f"{prefix}{upper_bound}"):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        upper_bound // 2,
        key=lambda n: not exists(spark, f"{prefix}{n}"),
    )


def claim_sequence_number(spark: SparkSession, prefix: str) -> int:
    """Claim the next sequence number, unique across writers, by exclusively creating its marker file."""
    sequence_number = count_numbered_paths(spark, prefix)
    while True:
        sequence_number += 1
        fs, marker_path = _open(spark, f"{prefix}{sequence_number}")
        if fs.createNewFile(marker_path):
            return sequence_number


def recursive_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that loads files recursively, without partition discovery."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true")


def stream_reader(
    spark: SparkSession,
    schema: StructType,
    batch_bytes: int,
    max_age: str = UNLIMITED_FILE_AGE,
) -> DataStreamReader:
    """Return the streaming equivalent of ``recursive_reader``.

    Each micro-batch reads the oldest unprocessed files up to ``batch_bytes``, and always at least one file.
    Files more than ``max_age`` older than the newest processed file are no longer tracked and are ignored.
    """
    limits = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": max_age}
    return spark.readStream.schema(schema).options(recursiveFileLookup="true", **limits)


def to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``, so a file stream accepts a single file or a directory not yet created."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def glob_numbers_from(digits: str) -> str:
    """Return a glob matching numbers of the same width that are greater than or equal to ``digits``."""
    greater_patterns = [
        f"{digits[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join([digits, *greater_patterns]) + "}"


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _new_staging_path(path: str) -> str:
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"
