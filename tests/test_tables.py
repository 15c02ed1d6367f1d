"""Tests for Parquet-backed keyed tables."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postflow.schemas import ARRIVAL_SCHEMA, INT, LONG, STRING, TableLayout, columns
from postflow.sources.interfaces import MicroBatch
from postflow.sources.tables import ParquetTable, ConcurrentWriteError
from tests.brute_force import instant
from tests.compare import assert_rows

NOTES_SCHEMA = columns(day=INT, id=LONG, note=STRING)
LAYOUTS = {
    "flat": TableLayout(NOTES_SCHEMA, ("day", "id")),
    "by_column": TableLayout(NOTES_SCHEMA, ("day", "id"), {"day": "day"}),
    "by_expression": TableLayout(NOTES_SCHEMA, ("day", "id"), {"pair": "id DIV 2"}),
}


def make_notes_df(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES_SCHEMA).coalesce(1)


def make_incoming_df(spark, *rows):
    """Build a notes DataFrame with arrival columns. The last value of each row is its log time in milliseconds."""
    return spark.createDataFrame(
        [(*row[:3], 0, 0, instant(row[3])) for row in rows],
        columns(NOTES_SCHEMA, ARRIVAL_SCHEMA),
    )


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), LAYOUTS["by_column"])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_table_operations_match_dict_semantics(spark, tmp_path, layout):
    rng = random.Random(layout)
    keys = [(day, note_id) for day in range(4) for note_id in range(4)]
    expected = dict.fromkeys(rng.sample(keys, 8), "seed")
    make_notes_df(
        spark, *((*key, note) for key, note in expected.items())
    ).write.parquet(str(tmp_path / "seed"))
    ParquetTable(
        spark, str(tmp_path / "table"), LAYOUTS[layout], seed=str(tmp_path / "seed")
    )
    actions = "insert delete insert upsert compact delete insert insert compact compact upsert delete compact"
    for i, action in enumerate(actions.split()):
        table = ParquetTable(spark, str(tmp_path / "table"), LAYOUTS[layout])
        changes = dict.fromkeys(rng.sample(keys, 4), f"{action} {i}")
        if action == "compact":
            table.compact()
        else:
            getattr(table, action)(
                make_notes_df(spark, *((*key, note) for key, note in changes.items()))
            )
        remaining = {key: note for key, note in expected.items() if key not in changes}
        expected = {
            "insert": changes | expected,
            "upsert": expected | changes,
            "delete": remaining,
            "compact": expected,
        }[action]
        assert_rows(table.read(), [(*key, note) for key, note in expected.items()])


def test_table_persists_layout_and_rejects_mismatch(spark, table):
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, table.path)
    table.insert(make_notes_df(spark, (1, 1, "one")))
    assert_rows(ParquetTable(spark, table.path).read(), [(1, 1, "one")])
    with pytest.raises(ValueError, match="another kind of table"):
        ParquetTable(spark, table.path, LAYOUTS["flat"])


def test_arrival_order_resolves_conflicts_across_micro_batches(spark, table):
    table.upsert(
        make_incoming_df(spark, (1, 1, "late", 9), (1, 2, "early", 1)),
        MicroBatch("overwriting", 0),
    )
    table.upsert(
        make_incoming_df(
            spark, (1, 1, "early", 1), (1, 2, "late", 9), (1, 2, "middle", 5)
        ),
        MicroBatch("overwriting", 1),
    )
    table.insert(
        make_incoming_df(spark, (1, 1, "refused", 0), (2, 1, "late", 9)),
        MicroBatch("inserting", 0),
    )
    table.insert(
        make_incoming_df(spark, (2, 1, "early", 1)), MicroBatch("inserting", 1)
    )
    assert_rows(table.read(), [(1, 1, "late"), (1, 2, "late"), (2, 1, "early")])


@pytest.mark.parametrize("between", ["a_fold", "another_job", "a_correction"])
def test_arrival_order_resolves_conflicts_after_intervening_writes(
    spark, table, between
):
    table.upsert(
        make_incoming_df(spark, (1, 1, "late", 9)), MicroBatch("overwriting", 0)
    )
    table.insert(make_incoming_df(spark, (2, 1, "late", 9)), MicroBatch("inserting", 0))
    intervening_rows = {
        "a_fold": [],
        "another_job": [(1, 2, "other")],
        "a_correction": [(1, 1, "corrected")],
    }[between]
    if intervening_rows:
        ParquetTable(spark, table.path).upsert(make_notes_df(spark, *intervening_rows))
    table = ParquetTable(spark, table.path)
    if between != "another_job":
        table.compact()
    table.upsert(
        make_incoming_df(spark, (1, 1, "early", 1)), MicroBatch("overwriting", 1)
    )
    table.insert(
        make_incoming_df(spark, (2, 1, "early", 1)), MicroBatch("inserting", 1)
    )
    assert_rows(
        table.read(),
        {
            row[:2]: row for row in [(1, 1, "late"), (2, 1, "early"), *intervening_rows]
        }.values(),
    )


def test_retried_batch_does_not_undo_later_writes(spark, table):
    batch_df = make_incoming_df(spark, (1, 1, "streamed", 1))
    table.upsert(batch_df, MicroBatch("stream", 0))
    table.delete(batch_df)
    table.upsert(batch_df, MicroBatch("stream", 0))
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_notes_df(spark, (1, 1, "first")))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "1 AS day", "id", "IF(id < 7, 'second', raise_error('x')) AS note"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    table.compact()
    assert_rows(table.read(), [(1, 1, "first")])


def test_read_snapshot_is_isolated_from_later_writes(spark, table):
    table.upsert(make_notes_df(spark, (1, 1, "first")))
    snapshot_df = table.read()
    table.upsert(snapshot_df.withColumn("note", F.lit("second")))
    table.compact()
    assert_rows(snapshot_df, [(1, 1, "first")])


@pytest.mark.parametrize("keys_fit", [True, False])
def test_compaction_rewrites_only_changed_partitions(spark, table, request, keys_fit):
    if not keys_fit:
        request.getfixturevalue("no_broadcast")
    table.upsert(make_notes_df(spark, (1, 1, "old"), (2, 1, "old"), (3, 1, "old")))
    table.upsert(
        make_notes_df(spark, (2, 2, "new")), deleted=make_notes_df(spark, (3, 1, None))
    )
    table.compact()
    assert_rows(table.read(), [(1, 1, "old"), (2, 1, "old"), (2, 2, "new")])
    latest_dir = max(Path(table.path, "rows").iterdir())
    assert sorted(folder.name for folder in latest_dir.glob("day=*")) == [
        "day=2",
        "day=3",
    ]
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    assert not [
        file
        for file in table.read().inputFiles()
        if any(folder in file for folder in superseded)
    ]


def test_auto_compaction_leaves_unchanged_partitions_in_seed(spark, tmp_path):
    make_notes_df(spark, (1, 1, "seed"), (2, 1, "seed")).write.parquet(
        str(tmp_path / "seed")
    )
    table = ParquetTable(
        spark,
        str(tmp_path / "table"),
        LAYOUTS["by_column"],
        str(tmp_path / "seed"),
        fold_every=2,
    )
    for batch_id in range(2):
        table.upsert(
            make_incoming_df(spark, (2, 2, f"batch {batch_id}", batch_id)),
            MicroBatch("stream", batch_id),
        )
    assert [folder.name for folder in tmp_path.glob("table/rows/*/day=*")] == ["day=2"]
    assert not [file for file in table.read().inputFiles() if "/changes/" in file]
    assert table.holds(MicroBatch("stream", 1))
    assert_rows(table.read(), [(1, 1, "seed"), (2, 1, "seed"), (2, 2, "batch 1")])


def test_scan_count_does_not_grow_with_writes(spark, table, explained):
    row_df = spark.sql("SELECT 1 AS day, 1L AS id, 'note' AS note")
    scan_counts = set()
    for n_writes in range(1, 41):
        (
            table.upsert(row_df)
            if n_writes % 2
            else table.insert(row_df, MicroBatch("stream", n_writes))
        )
        if n_writes in (5, 40):
            scan_counts.add(explained(table.read()).count("FileScan"))
    assert len(scan_counts) == 1


def test_dropped_partitions_are_not_scanned(spark, table):
    table.upsert(make_notes_df(spark, (1, 1, "old"), (2, 1, "old"), (3, 1, "new")))
    table.upsert(make_notes_df(spark, (2, 2, "pending")))
    table.drop_partitions(F.col("day") < 3)
    assert_rows(table.read(), [(3, 1, "new")])
    assert all("/day=3/" in file for file in table.read().inputFiles())


@pytest.mark.parametrize("action", ["upsert", "insert", "delete", "compact"])
def test_stale_writer_raises_concurrent_write_error(spark, table, action):
    table.upsert(make_incoming_df(spark, (1, 1, "stored", 1)), MicroBatch("stream", 0))
    stale_table = ParquetTable(spark, table.path)
    table.upsert(make_incoming_df(spark, (1, 1, "newer", 2)), MicroBatch("stream", 1))
    with pytest.raises(ConcurrentWriteError):
        (
            stale_table.compact()
            if action == "compact"
            else getattr(stale_table, action)(make_notes_df(spark, (1, 1, "stale")))
        )
    assert_rows(table.read(), [(1, 1, "newer")])
