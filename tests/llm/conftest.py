from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(sample_dirs):
    return str(sample_dirs / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
