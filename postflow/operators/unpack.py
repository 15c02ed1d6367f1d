"""Decompress replay or archive files stored in a binary column.

Spark has no SQL function for gzip, so this step runs in Python on Arrow batches. Each file is streamed
and emitted in chunks of lines, so task memory doesn't depend on the decompressed size.
"""

from __future__ import annotations

import gzip
import io
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from postflow.schemas import LONG, STRING, columns

CHUNK_BYTES = 4 * 1024 * 1024

_CHUNK_SCHEMA = columns(
    reason=STRING, n_bytes=LONG, first_line=LONG, lines=ArrayType(STRING)
)

# Pickle this module by value so executors only need PySpark installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack_files(files: DataFrame) -> DataFrame:
    """Decompress each file into one or more rows, keeping all input columns except ``body``.

    A complete, valid gzip file yields its decompressed size ``n_bytes`` and its ``lines`` in chunks,
    each starting at line number ``first_line``. An invalid file yields one row with only a ``reason``:
    all of its content is discarded as unreliable, including any lines before the corruption.
    """
    return files.mapInArrow(
        _unpack_batches, columns(files.drop("body").schema, _CHUNK_SCHEMA)
    )


def unpack_and_repartition(files: DataFrame) -> DataFrame:
    """Run ``unpack_files`` and rebalance the chunks across partitions.

    Gzip isn't splittable, but parsing costs several times as much as decompression and can be parallelized.
    """
    return unpack_files(files).hint("rebalance")


def explode_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``line`` with its ``line_number``, including keep-alives."""
    metadata_cols = chunks.drop(*_CHUNK_SCHEMA.fieldNames()).columns
    exploded = chunks.select(
        *metadata_cols, "first_line", F.posexplode("lines").alias("index", "line")
    )
    return exploded.select(
        *metadata_cols,
        (F.col("first_line") + F.col("index")).alias("line_number"),
        "line",
    )


def get_invalid_files(chunks: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``reason`` of each file that failed to decompress."""
    return chunks.where(F.isnotnull("reason")).select("file_id", "reason")


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, chunks, total_bytes = [], [], 0
        for index, body in enumerate(batch["body"]):
            for chunk in _iter_chunks(body.as_py()):
                row_indices.append(index)
                chunks.append(chunk)
                total_bytes += chunk.get("n_bytes", 0)
                if total_bytes >= CHUNK_BYTES:
                    yield _to_record_batch(batch, row_indices, chunks)
                    row_indices, chunks, total_bytes = [], [], 0
        if chunks:
            yield _to_record_batch(batch, row_indices, chunks)


def _to_record_batch(
    source: pa.RecordBatch, row_indices: list[int], chunks: list[dict]
) -> pa.RecordBatch:
    metadata = source.drop_columns("body").take(row_indices)
    content = pa.RecordBatch.from_pylist(chunks, to_arrow_schema(_CHUNK_SCHEMA))
    return pa.record_batch(
        metadata.columns + content.columns,
        names=metadata.column_names + content.column_names,
    )


def _iter_chunks(body: bytes | None) -> Iterator[dict]:
    if not body:
        yield {"reason": "no_body"}
        return
    try:
        content, n_bytes = _open_validated_gzip(body)
    except EOFError:
        yield {"reason": "cut_short"}
        return
    except (OSError, zlib.error):
        yield {"reason": "corrupt" if body.startswith(b"\x1f\x8b") else "not_gzip"}
        return
    # Universal newlines mode splits only on CRLF, LF and a lone CR.
    reader = io.TextIOWrapper(content, encoding="utf-8", errors="replace", newline=None)
    first_line = 0
    while lines := reader.readlines(CHUNK_BYTES):
        yield {
            "n_bytes": n_bytes,
            "first_line": first_line,
            "lines": [line.removesuffix("\n") for line in lines],
        }
        first_line += len(lines)
    if first_line == 0:
        yield {"n_bytes": n_bytes, "first_line": 0, "lines": []}


def _open_validated_gzip(body: bytes) -> tuple[io.BufferedIOBase, int]:
    """Validate a whole gzip file and return its content stream and size. Only large files are decompressed twice."""
    content = gzip.GzipFile(fileobj=io.BytesIO(body))
    first_chunk = content.read(CHUNK_BYTES)
    if len(first_chunk) < CHUNK_BYTES:
        return io.BytesIO(first_chunk), len(first_chunk)
    n_bytes = content.seek(0, io.SEEK_END)
    content.seek(0)
    return content, n_bytes
