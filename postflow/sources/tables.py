"""A single-writer keyed sink on plain Parquet, for clusters without a table format that supports ``MERGE``.

Rewriting a daily partition for every ten-second batch is too slow for a large table. Instead, writes append changes that
are merged on read and periodically compacted into the affected partitions. ``fold`` is the compaction version::

    table/
      rows/fold=3/year=2016/month=11/date=7/     base data; the latest version of each partition is read
      changes/fold=3/write=1/                    changes written since the latest compaction

Files are immutable, so a previously read DataFrame stays valid and can be recomputed. Files are never
deleted either: ``superseded_folders`` lists the directories that a retention policy may remove.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.changes import (
    CORRECTS,
    DELETED,
    WRITE,
    to_changes,
    to_deletions,
    change_schema,
    resolve_changes,
)
from postflow.operators.joins import fits_broadcast
from postflow.operators.keyed import semi_join, anti_join
from postflow.schemas import ARRIVAL_SCHEMA, LONG, TableLayout, columns, empty_dataframe
from postflow.sources import files
from postflow.sources.interfaces import MicroBatch

# An hour of ten-second batches.
DEFAULT_COMPACT_EVERY = 360


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since this writer opened it."""


class ParquetTable:
    """A directory-backed ``Table`` that compacts automatically after every ``fold_every`` writes.

    Commits fail if another writer has committed since the table was opened. ``seed`` is the path of existing Parquet
    data to use as a new table's initial contents. The path is persisted; the data is never copied or modified. The
    ``layout`` is persisted on the first write and any other is rejected; if omitted, the persisted layout is used.
    """

    SUBFOLDERS = ("rows", "changes")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout | None = None,
        seed: str | None = None,
        fold_every: int = DEFAULT_COMPACT_EVERY,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = self._checked_layout(layout)
        self._seed = files.remember(spark, f"{self.path}/_seed", seed)
        self._fold_every = fold_every
        self._own_position = self._position()

    def read(self) -> DataFrame:
        """Return the current snapshot. Partitions without pending changes are scanned without a shuffle."""
        version, n_writes = self._position()
        df = self._merged(version) if n_writes else self._folded(version)
        return df.where(F.isnull(DELETED)).select(*self.layout.names)

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert whole rows and delete any other keys listed in ``deleted``, in a single commit."""
        changes = to_changes(df, last_wins=True)
        if deleted is not None:
            changes = changes.unionByName(
                to_deletions(deleted, self.layout), allowMissingColumns=True
            )
        if (
            batch is None
            and CORRECTS in changes.columns
            and not (self._seed or self.is_written())
        ):
            self._write_fold(changes)
        else:
            self._write_changes(changes, batch)

    def insert(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Insert rows with new keys, leaving existing rows unchanged.

        A batch job writes and returns only the new rows. A stream writes the whole micro-batch without reading the
        table, ranked so that existing rows and earlier arrivals take precedence.
        """
        if batch is not None:
            self._write_changes(to_changes(df, last_wins=False), batch)
            return df
        new_rows = to_changes(
            anti_join(df, self.read(), self.layout.key), last_wins=True
        )
        result_schema = StructType(
            [
                field
                for field in columns(self.layout.schema, ARRIVAL_SCHEMA)
                if field.name in df.columns
            ]
        )
        commit_path = self._write_changes(
            new_rows.withColumn(CORRECTS, F.lit(True)), None, also=result_schema
        )
        return self.spark.read.schema(result_schema).parquet(commit_path)

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete the rows with the given keys and return the keys as written."""
        commit_path = self._write_changes(to_deletions(keys, self.layout), None)
        return (
            self.spark.read.schema(self.layout.schema)
            .parquet(commit_path)
            .select(*self.layout.key)
        )

    def drop_partitions(self, condition: Column) -> None:
        """Truncate the partitions matching a predicate on the partition columns. Later reads skip their data."""
        self.compact()
        self._write_fold(
            empty_dataframe(self.spark, self.layout.schema),
            self._rows_per_partition(self.read(), condition),
        )

    def compact(self) -> None:
        """Merge pending changes into the affected partitions, writing files clustered by key range.

        Ranks and tombstones are retained, so compaction never affects the outcome of a later write.
        """
        version, n_writes = self._own_position
        if n_writes:
            self._write_fold(
                self._merged(version, only_touched=True).repartitionByRange(
                    *self.layout.clustering
                )
            )

    def is_written(self) -> bool:
        """Return whether the table has any commits."""
        return self._own_position != (0, 0)

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether the latest write was this batch, in which case a retry must not reapply it."""
        return self._latest_batch() == batch.label

    def superseded_folders(self) -> list[str]:
        """List the directories that ``read`` no longer needs. Deleted rows remain on disk there and in the seed."""
        current_version, _ = self._position()
        change_paths = [
            f"{self.path}/changes/fold={version}"
            for version in self._numbers("changes")
            if version < current_version
        ]
        return change_paths + [
            path
            for paths in self._partition_folders(current_version).values()
            for path in paths[:-1]
        ]

    def _checked_layout(self, wanted: TableLayout | None) -> TableLayout:
        layout_json = files.remember(self.spark, f"{self.path}/_layout", None)
        layout = TableLayout.from_json(layout_json) if layout_json else wanted
        if layout is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if wanted not in (None, layout):
            raise ValueError(
                f"{self.path} holds another kind of table, keyed by {', '.join(layout.key)}"
            )
        return layout

    def _numbers(self, subdir: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_children(self.spark, f"{self.path}/{subdir}")
        )

    def _position(self) -> tuple[int, int]:
        """Return the latest compaction version and the number of writes since it."""
        version = max(self._numbers("rows"), default=0)
        return version, files.count_numbered_paths(
            self.spark, f"{self.path}/changes/fold={version}/{WRITE}="
        )

    def _folder(self, version: int, write_number: int) -> str:
        return (
            f"{self.path}/changes/fold={version}/{WRITE}={write_number}"
            if write_number
            else f"{self.path}/rows/fold={version}"
        )

    def _latest_batch(self) -> str | None:
        return files.remember(
            self.spark, f"{self._folder(*self._own_position)}/_batch", None
        )

    def _partition_folders(self, max_version: int) -> dict[str, list[str]]:
        """Map each partition to its directories up to and including ``max_version``, oldest first."""
        depth = len(self.layout.partition_by)
        partition_paths: dict[str, list[str]] = {}
        for version_path in (
            self._folder(version, 0)
            for version in self._numbers("rows")
            if version <= max_version
        ):
            for partition in (
                files.list_children(self.spark, version_path, depth) if depth else [""]
            ):
                partition_paths.setdefault(partition, []).append(
                    f"{version_path}/{partition}"
                )
        return partition_paths

    def _partition(self) -> Column:
        return F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{name}="), name) for name in self.layout.partition_by),
        )

    def _is_in(self, partitions: Collection[str]) -> Column:
        return self._partition().isin(*partitions) if partitions else F.lit(False)

    def _rows_per_partition(self, df: DataFrame, condition: Column) -> dict[str, int]:
        filtered_df = self.layout.with_partition_columns(df).where(condition)
        return dict(filtered_df.groupBy(self._partition()).count().collect())

    def _folded(self, version: int) -> DataFrame:
        """Read the latest base data of each partition, falling back to the seed for partitions that have none."""
        schema = change_schema(self.layout)
        partition_paths = self._partition_folders(version)
        seed_df = (
            self.spark.read.schema(schema).parquet(self._seed)
            if self._seed
            else empty_dataframe(self.spark, schema)
        )
        fallback_df = self.layout.with_partition_columns(seed_df).where(
            ~self._is_in(partition_paths)
        )
        if not partition_paths:
            return fallback_df
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
        base_df = self.layout.with_partition_columns(
            reader.parquet(*(paths[-1] for paths in partition_paths.values()))
        )
        return base_df.select(*fallback_df.columns).union(fallback_df)

    def _merged(self, version: int, only_touched: bool = False) -> DataFrame:
        """Merge pending changes with the base rows, for all partitions or only those with changes.

        Only base rows with changed keys are shuffled, or their whole partitions if the keys are too large to broadcast.
        """
        schema = columns(change_schema(self.layout), **{WRITE: LONG})
        pending_df = self.spark.read.schema(schema).parquet(
            f"{self.path}/changes/fold={version}"
        )
        if not (version or self._seed):
            return resolve_changes(pending_df, self.layout)
        partition_counts = self._rows_per_partition(pending_df, F.lit(True))
        key_cols = self.layout.key
        in_changed_partition = self._is_in(partition_counts)
        base_df = self._folded(version).where(
            in_changed_partition if only_touched else F.lit(True)
        )
        affected_df = base_df.where(in_changed_partition)
        unaffected_df = base_df.where(~in_changed_partition)
        if fits_broadcast(pending_df.select(*key_cols), sum(partition_counts.values())):
            changed_keys = F.broadcast(pending_df.select(*key_cols))
            affected_df = semi_join(affected_df, changed_keys, key_cols)
            unaffected_df = anti_join(base_df, changed_keys, key_cols)
        candidates = pending_df.unionByName(
            affected_df.withColumn(WRITE, F.lit(0)), allowMissingColumns=True
        )
        return resolve_changes(candidates, self.layout).unionByName(
            unaffected_df, allowMissingColumns=True
        )

    def _write_changes(
        self,
        changes: DataFrame,
        batch: MicroBatch | None,
        also: StructType = StructType(),
    ) -> str:
        if batch is None or not self.holds(batch):
            version, n_writes = self._own_position
            staging_path = files.write_draft(
                self._stored_columns(changes, also).write, beside=f"{self.path}/changes"
            )
            self._commit(staging_path, (version, n_writes + 1), batch and batch.label)
        commit_path = self._folder(*self._own_position)
        if self._own_position[1] >= self._fold_every:
            self.compact()
        return commit_path

    def _write_fold(
        self, df: DataFrame, dropped_partitions: Collection[str] = ()
    ) -> None:
        output_df = self.layout.with_partition_columns(
            self._stored_columns(df.drop(CORRECTS))
        )
        writer = output_df.sortWithinPartitions(
            *dict.fromkeys([*self.layout.partition_by, *self.layout.key])
        ).write
        staging_path = files.write_draft(
            writer.partitionBy(*self.layout.partition_by), beside=f"{self.path}/rows"
        )
        for partition in dropped_partitions:
            files.remember(self.spark, f"{staging_path}/{partition}/_emptied", "")
        self._commit(staging_path, (self._own_position[0] + 1, 0), self._latest_batch())

    def _stored_columns(
        self, df: DataFrame, also: StructType = StructType()
    ) -> DataFrame:
        fields = {
            field.name: field for field in columns(change_schema(self.layout), also)
        }
        return df.to(
            StructType([fields[name] for name in df.columns if name in fields])
        )

    def _commit(
        self, staging_path: str, position: tuple[int, int], batch_label: str | None
    ) -> None:
        files.remember(self.spark, f"{staging_path}/_batch", batch_label)
        if self._position() != self._own_position:
            raise ConcurrentWriteError(
                f"another job has written to {self.path}; run one writer at a time"
            )
        files.remember(self.spark, f"{self.path}/_layout", self.layout.to_json())
        files.commit(self.spark, staging_path, self._folder(*position))
        self._own_position = position
