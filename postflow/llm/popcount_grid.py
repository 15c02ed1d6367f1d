"""Connect 64-bit fingerprints within a Hamming distance using a grid range join on per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' popcounts. Flipping
a bit changes one coordinate by one, so the Manhattan distance between points is a lower bound on the Hamming distance.

A single grid over all coordinates would have too many neighbouring cells, so the coordinates are assigned round-robin
to a few grids. Their radii are chosen so that points within range must be within the radius on at least one grid. Each
point is replicated to its own cell and adjacent cells on every grid, so any two points within range share a cell.
Candidate pairs in a cell are filtered by the full lower bound and then verified by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.joins import skew_aware_join
from postflow.operators.lineage import materialize_parquet_with_metrics

# Per-axis cell offsets, indexed by radius (0, 1 or 2), that ensure two points within that radius share a cell.
_CELL_OFFSETS = ((), (-1,), (-1, 1))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges (``high``, ``low``) between distinct ``fingerprint`` values in the same connected component.

    The edges give exactly the same components as all pairs within ``max_distance`` would. Each cell emits a spanning
    forest instead of all its pairs, so the edge count grows linearly with the number of points, not quadratically.
    ``segment_bits`` must be a power of two up to 32. Popcounts concentrate around their mean, so wider segments put
    more points in a cell. No task holds more than about two blocks of ``block_size`` points from any cell.
    """
    bucketed = _split_skewed_cells(
        _assign_cells(fingerprints, max_distance, segment_bits), block_size
    )
    build_forests = partial(
        _build_spanning_forests, max_distance=max_distance, segment_bits=segment_bits
    )
    partitioned = bucketed.repartition("meeting").sortWithinPartitions("meeting")
    return partitioned.mapInArrow(build_forests, "high bigint, low bigint").distinct()


def segment_popcounts(fingerprint: Column, segment_bits: int) -> list[Column]:
    """Return the popcount of each fingerprint segment, for use as grid coordinates."""
    mask = 2**segment_bits - 1
    return [
        F.bit_count(F.shiftrightunsigned(fingerprint, shift).bitwiseAND(mask))
        for shift in range(0, 64, segment_bits)
    ]


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per assigned ``cell``.

    If two points are outside the radius on every grid, their distance is at least the sum of the radii plus the
    number of grids, which exceeds ``max_distance``.
    """
    n_grids = max(2, max_distance // len(_CELL_OFFSETS) + 1)
    point = F.array(*segment_popcounts(F.col("fingerprint"), segment_bits))
    base_cells, assigned_cells = [], []
    for grid in range(n_grids):
        axes = [
            F.col("point")[axis] for axis in range(grid, 64 // segment_bits, n_grids)
        ]
        strides = [
            F.lit(n_grids * (segment_bits + 1) ** i).cast("bigint")
            for i in range(len(axes))
        ]
        base_cells.append(
            sum(
                (axis * stride for axis, stride in zip(axes, strides)),
                F.lit(grid).cast("bigint"),
            )
        )
        base_cell, radius = F.col("homes")[grid], max(0, max_distance - grid) // n_grids
        assigned_cells.append(base_cell)
        for offset in _CELL_OFFSETS[radius]:
            assigned_cells += [
                F.when(
                    (axis + offset).between(0, segment_bits),
                    base_cell + stride * offset,
                )
                for axis, stride in zip(axes, strides)
            ]
    points = fingerprints.withColumn("point", point).withColumn(
        "homes", F.array(*base_cells)
    )
    return points.select(
        "fingerprint", F.explode(F.array(*assigned_cells)).alias("cell")
    ).where("cell IS NOT NULL")


def _split_skewed_cells(cells: DataFrame, block_size: int) -> DataFrame:
    """Assign bucket keys (``meeting``). Skewed cells are split into blocks, with one bucket per pair of blocks."""
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_cells, metrics = materialize_parquet_with_metrics(
        block_counts.where("n_blocks > 2"), n=F.count("*")
    )
    n_blocks = F.nvl("n_blocks", F.lit(1))
    block_pairs = skew_aware_join(
        cells, skewed_cells, "cell", "left", metrics["n"]
    ).select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    bucket_key = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.where("n_blocks IS NULL OR own != other").select(
        bucket_key.alias("meeting"), "fingerprint"
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int, segment_bits: int
) -> Iterator[pa.RecordBatch]:
    for bucket_keys, fingerprints in _rebatch_by_group(batches):
        roots = fingerprints[
            _find_component_roots(
                bucket_keys, fingerprints.view(np.uint64), max_distance, segment_bits
            )
        ]
        is_child = fingerprints != roots
        yield pa.record_batch(
            [
                np.maximum(fingerprints, roots)[is_child],
                np.minimum(fingerprints, roots)[is_child],
            ],
            ["high", "low"],
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no bucket is split across batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([remainder, [column.to_numpy() for column in batch]])
        complete_buckets, remainder = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_buckets
    yield remainder


def _find_component_roots(
    bucket_keys: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    segment_bits: int,
) -> np.ndarray:
    """Return, for each row, the lowest row index in its connected component within its bucket."""
    segments = fingerprints[:, None] >> np.arange(
        0, 64, segment_bits, dtype=np.uint64
    ) & np.uint64(2**segment_bits - 1)
    points = np.bitwise_count(segments).astype(np.int8)
    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < len(fingerprints)]
        rows = rows[bucket_keys[rows] == bucket_keys[rows + offset]]
        if not len(rows):
            return roots
        candidates = rows[roots[rows] != roots[rows + offset]]
        candidates = candidates[
            np.abs(points[candidates] - points[candidates + offset]).sum(axis=1)
            <= max_distance
        ]
        candidates = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        _union_components(roots, candidates, candidates + offset)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
