"""Apply NumPy functions to size-bounded Arrow batches of whole texts, and tokenize those batches into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm.documents import text_or_empty

SLICE_BYTES = 2**20

# A task holds several off-heap copies of each Arrow batch, and by default a batch of texts can reach 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000

BatchResult = tuple[np.ndarray | None, Sequence[Sequence]]


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], BatchResult],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns declared in ``added_ddl``.

    ``batch_fn`` receives about ``slice_bytes`` of whole, non-null texts. It returns the source text index of each
    output row (or None for one row per text) and the added columns. No rows are shuffled.
    """
    _limit_arrow_batch_bytes(df.sparkSession)
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(schema)
    added_types = arrow_schema.types[len(passthrough_schema) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_bytes):
                text_indices, added_columns = batch_fn(batch_slice["text"])
                passthrough_columns = [
                    column if text_indices is None else column.take(text_indices)
                    for column in batch_slice.drop_columns("text")
                ]
                yield pa.record_batch(
                    [*passthrough_columns, *map(pa.array, added_columns, added_types)],
                    schema=arrow_schema,
                )
        pa.default_memory_pool().release_unused()

    safe_names = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(df.columns)
    ]
    return (
        df.toDF(*safe_names)
        .withColumn("text", text_or_empty())
        .mapInArrow(process_batches, schema)
    )


def measure_texts(
    spark: SparkSession, metric_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Compute one numeric metric per ``text``, sliced as in ``map_texts``. The row, with its text, stays in the JVM."""
    _limit_arrow_batch_bytes(spark)

    @F.arrow_udf("double")
    def compute_metric(texts: pa.Array) -> pa.Array:
        batch_slices = _slice_batch(pa.record_batch({"text": texts}), SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(metric_fn(batch_slice["text"]) for batch_slice in batch_slices),
                ]
            )
        )

    return compute_metric(text_or_empty())


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set a small byte limit for Arrow batches unless the session already configures one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    slice_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // slice_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(differs_from_previous(slice_ids)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_not_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of code points that aren't ASCII whitespace (space, tab, line break or page break)."""
    return (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))


def is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    """Return a mask of code points that are Unicode letters or digits."""
    return np.strings.isalnum(codes.view("U1"))


class WordOffsets:
    """Flat arrays holding each word's text index and start and end code point offsets, for a batch of texts."""

    def __init__(
        self, texts: pa.Array, is_word_char: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        strings = texts.to_pylist()
        codes = np.frombuffer(" ".join(strings).encode("utf-32-le"), np.uint32)
        word_mask = is_word_char(codes)
        word_boundaries = np.flatnonzero(
            np.diff(word_mask, prepend=False, append=False)
        )
        text_offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
        self.bounds = np.searchsorted(word_boundaries[::2], text_offsets)
        self.owners = np.repeat(np.arange(len(strings)), np.diff(self.bounds))
        self.starts, self.ends = (
            word_boundaries[::2] - text_offsets[self.owners],
            word_boundaries[1::2] - text_offsets[self.owners],
        )
        self.lengths = self.ends - self.starts
        self._firsts = np.cumsum(self.lengths) - self.lengths
        word_chars = codes[word_mask]
        char_positions = np.arange(len(word_chars)) - np.repeat(
            self._firsts, self.lengths
        )
        self._sums = np.cumulative_sum(
            mix64((char_positions << 32 | word_chars).view(np.uint64) + 1),
            include_initial=True,
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return self._sums[self._firsts + lengths] - self._sums[self._firsts]
