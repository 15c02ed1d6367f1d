"""Test helpers for streaming a table in chunks and injecting write failures."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

# Every file exceeds this byte limit, so each micro-batch reads exactly one file.
SINGLE_FILE_BATCH_BYTES = 1


class ChunkedFileSource:
    """Split a dataset table into Parquet files and write them incrementally to a directory."""

    def __init__(self, data_dir, table, output_dir, n_files, sort_by=()):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        rows = (
            rows.sort_by([(name, "ascending") for name in sort_by]) if sort_by else rows
        )
        chunk_size = -(-len(rows) // n_files)
        self._waiting = [
            (index, rows.slice(index * chunk_size, chunk_size))
            for index in range(n_files)
        ]
        self.path = str(output_dir)
        Path(output_dir).mkdir(parents=True)

    def land(self, n_files=None):
        """Write the next ``n_files`` files, or all remaining files by default."""
        for _ in range(len(self._waiting) if n_files is None else n_files):
            index, rows = self._waiting.pop(0)
            path = f"{self.path}/piece-{index}.parquet"
            pq.write_table(rows, path)
            os.utime(path, (1_000_000 + index, 1_000_000 + index))
        return self


class Outage(Exception):
    """A failure injected by a test."""


class FaultInjector:
    """Proxy a store or log so that the given call to ``method`` fails, either just before or just after it runs."""

    def __init__(self, target, method, call, after=False):
        self._target = target
        self._method = method
        self._calls_left = call
        self._after = after

    def __getattr__(self, name):
        return self._call if name == self._method else getattr(self._target, name)

    def _call(self, *args, **kwargs):
        self._calls_left -= 1
        if self._calls_left == 0 and not self._after:
            raise Outage
        result = getattr(self._target, self._method)(*args, **kwargs)
        if self._calls_left == 0:
            raise Outage
        return result


def await_injected_failure(query):
    """Wait for a streaming query to terminate and assert that an injected failure caused it."""
    with pytest.raises(StreamingQueryException, match=Outage.__name__):
        query.awaitTermination()
