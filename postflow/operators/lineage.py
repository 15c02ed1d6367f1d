"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation

from postflow.session import new_work_dir, ensure_checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared checkpoint directory, truncating their lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also evaluate the named aggregates in the same pass."""
    observed, observation = _observe_metrics(rows, metrics)
    return materialize(observed), observation.get


def materialize_parquet_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but write Parquet to the shared directory, for iterative self-joins.

    A checkpoint retains the optimizer's size estimate, which each self-join squares. After about twenty iterations
    the estimate has millions of digits and planning stalls. A Parquet table's estimate is the size of its files.
    """
    observed, observation = _observe_metrics(rows, metrics)
    return materialize_parquet(observed), observation.get


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Write the rows to a new Parquet table in the shared directory and read them back."""
    work_dir = new_work_dir(rows.sparkSession)
    rows.write.parquet(work_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(work_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows in memory or on disk for reuse within the context, and unpersist them on exit."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )
