"""Blocked Bloom filters over 64-bit hashes, built with built-in functions and probed with those or with NumPy.

A hash owns four bits of one 64-bit word. A filter is the table of its non-empty words, so building it is an
aggregation that every task starts on its own rows, and probing it is a broadcast join that moves no row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.documents import unique_column_name
from postflow.operators.lineage import materialize_parquet_with_metrics

MAX_WORDS = 2**22
_BITS_PER_HASH = 4
_SET_BITS_PER_WORD = 12


@dataclass(frozen=True)
class BloomFilter:
    """At most ``n_words`` rows of ``word`` and ``bits``. It never misses a hash that was put in."""

    words: DataFrame
    n_words: int

    def split(self, rows: DataFrame, hashed: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose hash may be in the filter, and those whose hash certainly isn't."""
        word = unique_column_name(rows, "bloom_word")
        bits = unique_column_name(rows, "bloom_bits")
        probed = rows.join(
            F.broadcast(self.words.toDF(word, bits)),
            _word_index(hashed, self.n_words) == F.col(word),
            "left",
        )
        present = (
            F.col(bits).bitwiseAND(_bit_mask(hashed)).eqNullSafe(_bit_mask(hashed))
        )
        return probed.where(present).drop(word, bits), probed.where(~present).drop(
            word, bits
        )

    def for_arrays(self) -> Callable[[np.ndarray], np.ndarray]:
        """The test of ``split`` as a function of hashes, for tasks that would make many rows only to lose them."""
        filled = self.words.toArrow()
        dense = np.zeros(self.n_words, np.int64)
        dense[filled["word"].to_numpy()] = filled["bits"].to_numpy()
        words = self.words.sparkSession.sparkContext.broadcast(dense)

        def may_hold(hashes: np.ndarray) -> np.ndarray:
            hashes = hashes.view(np.int64)
            bits = words.value[hashes & (len(words.value) - 1)]
            places = (
                (hashes >> (48 + 4 * i) & 15) + 16 * i for i in range(_BITS_PER_HASH)
            )
            return reduce(
                np.bitwise_and, (bits >> place for place in places), 1
            ).astype(bool)

        return may_hold


def build_bloom_filter(
    rows: DataFrame, hashed: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """A filter that holds the hash of every row."""
    return _folded(_to_word_masks(rows, hashed, 2**48), 2**48, max_words)


def build_duplicate_filter(
    rows: DataFrame, hashed: Column, n_rows: int, max_words: int = MAX_WORDS
) -> BloomFilter:
    """A filter that holds every hash that occurs more than once among about ``n_rows`` rows, from one pass.

    It keeps the bits that were set at least twice. OR and XOR of a word's marks show the bits set an even number
    of times. If those don't account for all marks, some bit was set three times or more, and all of the word's
    bits are kept. The three aggregates merge in any order, so a hash shared by most rows costs one row per task.
    """
    n_words = _next_power_of_two(n_rows)
    seen = F.bit_or("bits")
    even = F.bit_or("bits").bitwiseXOR(F.bit_xor("bits"))
    at_most_twice = F.count("*") * _BITS_PER_HASH == F.bit_count(seen) + F.bit_count(
        even
    )
    twice = (
        _to_word_masks(rows, hashed, n_words)
        .groupBy("word")
        .agg(F.when(at_most_twice, even).otherwise(seen).alias("bits"))
    )
    return _folded(
        twice.where(F.bit_count("bits") >= _BITS_PER_HASH), n_words, max_words
    )


def _folded(words: DataFrame, n_words: int, max_words: int) -> BloomFilter:
    """Lay a sparse filter over itself until it is dense or has ``max_words``. That adds only false positives."""
    words, figures = materialize_parquet_with_metrics(
        words, n_bits=F.zeroifnull(F.sum(F.bit_count("bits")))
    )
    n_words = min(
        n_words,
        _next_power_of_two(figures["n_bits"] // _SET_BITS_PER_WORD),
        _next_power_of_two(max_words + 1) // 2,
    )
    folded = words.groupBy(_word_index(F.col("word"), n_words).alias("word")).agg(
        F.bit_or("bits").alias("bits")
    )
    return BloomFilter(folded, n_words)


def _to_word_masks(rows: DataFrame, hashed: Column, n_words: int) -> DataFrame:
    value = F.col("hash")
    return rows.select(hashed.alias("hash")).select(
        _word_index(value, n_words).alias("word"), _bit_mask(value).alias("bits")
    )


def _word_index(hashed: Column, n_words: int) -> Column:
    return hashed.bitwiseAND(n_words - 1)


def _bit_mask(hashed: Column) -> Column:
    """One bit in each quarter of a word, chosen by the top sixteen bits of the hash."""
    places = [
        F.shiftrightunsigned(hashed, 48 + 4 * i).bitwiseAND(15) + 16 * i
        for i in range(_BITS_PER_HASH)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))
        for place in places
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _next_power_of_two(least: int) -> int:
    return 1 << max(least - 1, 0).bit_length()
