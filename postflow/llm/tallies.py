"""Count hash occurrences in a corpus that has roughly one hash per word.

A Spark row per hash costs far more than computing the hash. Each block of texts therefore pre-aggregates its hashes,
and Spark shuffles the partial aggregates as arrays to hash partitions. Blocks and partitions grow in number with the
corpus, not in size, and a hash that occurs in every text has only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from postflow.llm.batches import (
    SLICE_BYTES,
    BatchResult,
    differs_from_previous,
    map_texts,
)

Tally = dict[str, np.ndarray]

_BLOCK_CHARS = SLICE_BYTES // 2
_PARTITION_CHARS = 4 * SLICE_BYTES
_FAN_OUT = 256
_AGGREGATIONS = {
    "size": np.add,
    "earliest": np.minimum,
    "latest": np.maximum,
    "least": np.minimum,
}
_RESULT_COLUMNS = ("hash", "size", "earliest", "least")


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes entries with the given integer ``columns`` to target partitions, packed into rows of arrays.

    With one row per source and target, a large corpus would degrade to one row per entry. Instead, each row covers
    ``reach`` targets, and each further shuffle stage divides that by ``fan_out``. The sources for those targets are
    salted across ``reach`` values of ``lane``, which keeps each intermediate group the size of one target's entries.
    """

    columns: tuple[str, ...]
    reach: int
    fan_out: int

    @property
    def schema(self) -> str:
        """The DDL schema of the packed rows."""
        return ", ".join(
            [
                "bundle bigint, lane bigint",
                *(f"{name} array<bigint>" for name in ("to", *self.columns)),
            ]
        )

    def packed(
        self, source_id: int, targets: np.ndarray, entries: Tally
    ) -> pa.RecordBatch:
        """Pack one source's entries into one row per bundle of targets."""
        order = np.argsort(targets)
        bundles = targets[order] // self.reach
        bundle_starts = np.flatnonzero(differs_from_previous(bundles))
        offsets = pa.array(np.append(bundle_starts, len(order)), pa.int32())
        arrays = {
            "bundle": bundles[bundle_starts],
            "lane": np.full(len(bundle_starts), source_id % self.reach),
        }
        for name, values in [
            ("to", targets),
            *((name, entries[name]) for name in self.columns),
        ]:
            arrays[name] = pa.ListArray.from_arrays(
                offsets, pa.array(values[order], pa.int64())
            )
        return pa.record_batch(arrays)

    def delivered(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the packed rows into one group per target, with the target id in ``bundle``."""
        if self.reach == 1:
            return packed_df.drop("lane", "to").groupBy("bundle")
        next_stage = replace(self, reach=self.reach // self.fan_out)

        def split_bundle(group: pa.Table) -> pa.Table:
            entries = _flatten_arrays(group)
            return pa.table(
                next_stage.packed(group["lane"][0].as_py(), entries["to"], entries)
            )

        return next_stage.delivered(
            packed_df.groupBy("bundle", "lane").applyInArrow(split_bundle, self.schema)
        )


def find_duplicate_hashes(
    docs: DataFrame,
    n_chars: int,
    extract_hashes: Callable[[pa.Array], BatchResult],
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return each ``hash`` that occurs more than once, with its count as ``size``. ``n_chars`` is the corpus size."""
    n_partitions, reach = _plan_partitions(n_chars, fan_out)
    router = _ShuffleRouter(("hash", "size"), reach, fan_out)

    def pre_aggregate(texts: pa.Array) -> BatchResult:
        hashes, counts = np.unique(extract_hashes(texts)[1][0], return_counts=True)
        return (
            None,
            router.packed(
                hashes.sum(), hashes % n_partitions, {"hash": hashes, "size": counts}
            ).columns,
        )

    def select_duplicates(partition: pa.Table) -> pa.Table:
        aggregates, _ = _aggregate_by_hash(_flatten_arrays(partition))
        return pa.table(aggregates).filter(aggregates["size"] > 1)

    partial_counts = map_texts(
        docs.select("text"), pre_aggregate, router.schema, _BLOCK_CHARS
    )
    return router.delivered(partial_counts).applyInArrow(
        select_duplicates, "hash bigint, size bigint"
    )


def map_with_tallies(
    docs: DataFrame,
    corpus: DataFrame,
    n_chars: int,
    extract_hashes: Callable[[pa.Array], BatchResult],
    process_block: Callable[[pa.RecordBatch, Tally], pa.RecordBatch],
    schema: str,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Apply ``process_block`` to blocks of ``docs``, a subset of a ``corpus`` of ``n_chars`` characters.

    Both DataFrames need ``doc_id`` and ``text``. The first column from ``extract_hashes`` is a hash and the last is
    an arbitrary integer value. Each block receives corpus-wide aggregates for every ``hash`` it shares with an earlier
    document: the occurrence count (``size``), the minimum id (``earliest``) and the minimum value (``least``).
    """
    n_partitions, reach = _plan_partitions(n_chars, fan_out)
    hash_router = _ShuffleRouter(("block", "hash", *_AGGREGATIONS), reach, fan_out)
    result_router = _ShuffleRouter(_RESULT_COLUMNS, reach, fan_out)
    block_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + n_chars // _BLOCK_CHARS))

    def pre_aggregate(block: pa.Table) -> pa.Table:
        row_indices, (hashes, *_, values) = extract_hashes(
            block["text"].combine_chunks()
        )
        doc_ids = block["doc_id"].to_numpy()[row_indices]
        ones = np.ones_like(hashes)
        aggregates, _ = _aggregate_by_hash(
            {
                "hash": hashes,
                "size": ones,
                "earliest": doc_ids,
                "latest": doc_ids,
                "least": values,
            }
        )
        block_id = block["block"][0].as_py()
        aggregates["block"] = np.full(len(aggregates["hash"]), block_id)
        return pa.table(
            hash_router.packed(block_id, aggregates["hash"] % n_partitions, aggregates)
        )

    def merge_aggregates(partition: pa.Table) -> pa.Table:
        entries = _flatten_arrays(partition)
        aggregates, group_indices = _aggregate_by_hash(entries)
        duplicate_indices = np.flatnonzero(
            aggregates["earliest"][group_indices] < entries["latest"]
        )
        results = {
            name: aggregates[name][group_indices[duplicate_indices]]
            for name in _RESULT_COLUMNS
        }
        return pa.table(
            result_router.packed(
                partition["bundle"][0].as_py(),
                entries["block"][duplicate_indices],
                results,
            )
        )

    def process_cogroup(block: pa.Table, results: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            {
                name: block[name].combine_chunks()
                for name in block.column_names
                if name != "block"
            }
        )
        return pa.table(process_block(batch, _flatten_arrays(results)))

    blocks = corpus.select("doc_id", "text", block_key.alias("block")).groupBy("block")
    merged = hash_router.delivered(
        blocks.applyInArrow(pre_aggregate, hash_router.schema)
    ).applyInArrow(merge_aggregates, result_router.schema)
    return (
        docs.withColumn("block", block_key)
        .groupBy("block")
        .cogroup(result_router.delivered(merged))
        .applyInArrow(process_cogroup, schema)
    )


def find_previously_seen(
    tally: Tally, hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, Tally]:
    """Return the indices of the hashes that also occur in an earlier document, and the aggregates for each."""
    tally_indices = (
        pc.index_in(pa.array(hashes), pa.array(tally["hash"])).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(tally_indices >= 0)
    matches = matches[tally["earliest"][tally_indices[matches]] < doc_ids[matches]]
    return matches, {
        name: values[tally_indices[matches]] for name, values in tally.items()
    }


def _aggregate_by_hash(entries: Tally) -> tuple[Tally, np.ndarray]:
    """Return the aggregates per distinct hash, and each entry's index into them."""
    order = np.argsort(entries["hash"])
    is_group_start = differs_from_previous(entries["hash"][order])
    group_indices = np.empty_like(order)
    group_starts = np.flatnonzero(is_group_start)
    group_indices[order] = np.cumsum(is_group_start) - 1
    aggregates = {
        name: ufunc.reduceat(entries[name][order], group_starts)
        for name, ufunc in _AGGREGATIONS.items()
        if name in entries
    }
    return {"hash": entries["hash"][order[group_starts]], **aggregates}, group_indices


def _plan_partitions(n_chars: int, fan_out: int) -> tuple[int, int]:
    """Return the number of hash partitions, and how many of them a packed row covers in the first shuffle stage."""
    n_partitions = max(fan_out, n_chars // _PARTITION_CHARS)
    reach = 1
    while reach * fan_out < n_partitions:
        reach *= fan_out
    return n_partitions, reach


def _flatten_arrays(table: pa.Table) -> Tally:
    array_columns = (
        field.name for field in table.schema if pa.types.is_list(field.type)
    )
    return {
        name: table[name].combine_chunks().flatten().to_numpy()
        for name in array_columns
    }
