"""Deduplicate posts by first delivery in Spark's state store, and pass each batch's deltas to a materialized view.

``dropDuplicates`` is unsuitable: it keeps an arbitrary record within a batch, and with a watermark it evicts ids that a
replay redelivers days later. Log partitions are also read at different rates, so a later batch can contain an earlier
arrival. The state therefore holds the earliest arrival per id. It is mirrored to a regular table, so that the rare batch
that supersedes a delivery can look up the previous values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.metrics import count_where, log_metrics
from postflow.operators.joins import fetch_rows_by_keys
from postflow.operators.keyed import anti_join
from postflow.operators.lineage import cached, materialize_with_metrics
from postflow.operators.parsing import extract_post_deliveries
from postflow.schemas import (
    ARRIVAL_ORDER,
    ID_BLOCK_SIZE,
    TableLayout,
    partition_by_id_block,
)
from postflow.sources import files
from postflow.sources.interfaces import MicroBatch
from postflow.sources.tables import ParquetTable
from postflow.streaming.runner import StreamSettings, start_update_stream


@dataclass(frozen=True)
class PostChanges:
    """The changes that one micro-batch makes to the set of first deliveries.

    ``rows`` contains the ``id``, the view's fact columns and a ``sign``: 1 for an addition, -1 for a
    retraction. ``n_withdrawn`` is the number of retractions.
    """

    rows: DataFrame
    n_withdrawn: int
    batch: MicroBatch
    earlier: ParquetTable
    folder: str

    def posts(self, condition: Column) -> DataFrame:
        """Return the matching first deliveries, including this batch's. ``condition`` is pushed down to the scan."""
        retained_df = anti_join(
            self.earlier.read().where(condition), self.rows.where("sign < 0"), ["id"]
        )
        return retained_df.unionByName(
            self.rows.where("sign > 0").where(condition).drop("sign")
        )

    def counts(self, layout: TableLayout) -> ParquetTable:
        """Open the view's table of partial counts."""
        return ParquetTable(self.earlier.spark, f"{self.folder}/counts", layout)


class MaterializedView(Protocol):
    """A table maintained incrementally from first deliveries."""

    layout: TableLayout
    fields: Sequence[str]

    def facts(self) -> Sequence[Column | str]:
        """Return the columns the view needs, derived from a delivery's arrival columns and the post ``fields``."""

    def update(self, changes: PostChanges, target: ParquetTable) -> None:
        """Apply the batch's changes to ``target`` in a single write."""


def maintain_view(
    records: DataFrame,
    view: MaterializedView,
    target: ParquetTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Incrementally materialize the view over the log stream into ``target``, which must start empty.

    Updates are additive. Each table skips a batch it has already committed, so retries don't double-count.
    """
    deliveries = extract_post_deliveries(records, *view.fields)
    layout = TableLayout(
        deliveries.select("id", *view.facts()).schema.toNullable(),
        ("id",),
        partition_by_id_block("id"),
    )
    posts_table = ParquetTable(
        records.sparkSession, f"{settings.checkpoint}/posts", layout
    )
    if target.is_written() and not files.exists(
        records.sparkSession, settings.checkpoint
    ):
        raise ValueError(
            f"{target.path} was filled under another checkpoint; its posts would count twice"
        )

    def write_batch(first_deliveries: DataFrame, batch: MicroBatch) -> None:
        with cached(first_deliveries):
            counts = count_where(
                first_deliveries, n_posts=F.lit(True), n_displacing=F.col("displaces")
            )
            log_metrics("view", batch=batch.number, **counts)
            if counts["n_posts"]:
                if not target.holds(batch):
                    deltas, n_retracted = _build_signed_deltas(
                        first_deliveries, posts_table, counts["n_displacing"]
                    )
                    view.update(
                        PostChanges(
                            deltas, n_retracted, batch, posts_table, settings.checkpoint
                        ),
                        target,
                    )
                posts_table.upsert(first_deliveries, batch)

    return start_update_stream(
        _find_new_first_deliveries(deliveries, view.facts()), write_batch, settings
    )


def _find_new_first_deliveries(
    deliveries: DataFrame, fact_cols: Sequence[Column | str]
) -> DataFrame:
    """Return each batch's new first deliveries, with ``displaces`` set on those that supersede a previous one.

    In a stream, ``current_timestamp`` is the batch timestamp and is stable across retries, so it identifies the batch.
    """
    delivery = F.struct(
        *ARRIVAL_ORDER, "batch_time", F.struct(*fact_cols).alias("facts")
    )
    by_id = deliveries.withColumn("batch_time", F.current_timestamp()).groupBy("id")
    first_deliveries = by_id.agg(
        F.min(delivery).alias("first"),
        (F.min("batch_time") != F.max("batch_time")).alias("displaces"),
    )
    return first_deliveries.where(
        F.col("first.batch_time") == F.current_timestamp()
    ).select("id", "first.facts.*", "displaces")


def _build_signed_deltas(
    first_deliveries: DataFrame, posts_table: ParquetTable, n_superseded: int
) -> tuple[DataFrame, int]:
    """Return net deltas and the retraction count. A superseded delivery usually equals its replacement and cancels out."""
    additions = first_deliveries.select(
        *posts_table.layout.names, F.lit(1).cast("bigint").alias("sign")
    )
    if not n_superseded:
        return additions, 0
    superseded_df = fetch_rows_by_keys(
        posts_table.read(),
        first_deliveries.where("displaces"),
        ["id"],
        "id",
        ID_BLOCK_SIZE,
    )
    by_version = additions.union(superseded_df.withColumn("sign", F.lit(-1))).groupBy(
        *posts_table.layout.names
    )
    net_deltas = by_version.agg(F.sum("sign").alias("sign")).where("sign != 0")
    deltas, metrics = materialize_with_metrics(
        net_deltas, n_withdrawn=F.count_if(F.col("sign") < 0)
    )
    return deltas, metrics["n_withdrawn"]
