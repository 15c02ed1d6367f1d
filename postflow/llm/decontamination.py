"""Find short benchmark items inside long documents by size-partitioned MinHash containment search.

An item that is fully contained in a long document still has a low Jaccard similarity to it, which decreases as the
document grows. As in LSH Ensemble (Zhu et al., 2016), documents are therefore partitioned by shingle count, here at
powers of two, and each partition's signature length is derived from its upper size bound.
Signatures use one-permutation hashing (Li et al., 2012): the hash range is split into bins and each keeps its minimum,
so a signature of any length costs one sort. A document and an item form a candidate pair if one of those minima is the
hash of one of the item's less frequent shingles. Candidates are then verified against the full sets of shingles.

Words are lowercased sequences of letters and digits. A text of fewer than ``shingle_words`` words is one shingle, so
such an item only matches a document with exactly the same words. Null texts and texts without words match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.documents import DOC_KEY, select_keyed_texts, text_or_empty
from postflow.llm.facts import join_documents
from postflow.operators.joins import broadcast_if_small, skew_aware_join
from postflow.operators.lineage import (
    materialize_parquet,
    materialize_parquet_with_metrics,
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles.
    ``miss_rate`` bounds the false negative probability for the shortest item at exactly that threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per document and benchmark item it contains.

    ``items`` must have ``item_id`` and ``text`` columns. The output has ``doc_id``, ``item_id``, ``n_shared``,
    ``n_shingles`` and ``containment``. Null ids are preserved, and duplicate rows are reported once.
    """
    return _find_matches(docs, items, rule).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, regardless of their id. All columns are preserved."""
    contaminated_df, metrics = materialize_parquet_with_metrics(
        _find_matches(docs, items, rule).select(*DOC_KEY).distinct(), n=F.count("*")
    )
    return join_documents(docs, contaminated_df, "left_anti", metrics["n"])


def extra_bin_bits(n_shared: int, miss_rate: float) -> int:
    """Return the smallest e for which 2^e bins per document shingle satisfy ``miss_rate``.

    A miss occurs when none of the ``n_shared`` shingles is the minimum of its bin. With a load of x shingles per bin,
    a given shingle is the minimum with probability (1 - exp(-x)) / x.
    """
    loads = {bits: 2.0**-bits for bits in range(-30, 33)}
    sufficient_bits = (
        bits
        for bits, load in loads.items()
        if (1 + math.expm1(-load) / load) ** n_shared <= miss_rate
    )
    return next(sufficient_bits, max(loads))


def minhash_signature(hashes: Column, extra_bits: int) -> Column:
    """Return the minimum of each non-empty bin of sorted, distinct ``hashes``. Their size partition sets the bin count."""

    def select_bin_minima(values: Column) -> Column:
        partition = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1))))
        shift = 64 - F.least(
            F.greatest(partition + extra_bits, F.lit(1)), F.lit(64)
        ).cast("int")
        return _let(
            shift,
            lambda bits: F.filter(
                values, lambda x, i: _is_first_in_bin(x, F.get(values, i - 1), bits)
            ),
        )

    return _let(hashes, select_bin_minima)


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    """Generate and verify candidate document-item pairs.

    Texts are scanned twice and never shuffled, provided the items and candidates are small enough to broadcast.
    """
    docs = select_keyed_texts(docs)
    items = items.select("item_id", text_or_empty().alias("text")).distinct()
    keyed_items_df = items.select(
        "item_id",
        F.xxhash64("item_id", "text").alias("item"),
        _text_shingles(rule).alias("shingles"),
    )
    item_shingles_df, metrics = materialize_parquet_with_metrics(
        keyed_items_df.selectExpr(
            "item_id",
            "item",
            "bigint(size(shingles)) AS n_shingles",
            "explode(shingles) AS shingle",
        ),
        least=F.min("n_shingles"),
        total=F.count("*"),
    )
    extra_bits = extra_bin_bits(
        math.ceil(rule.threshold * (metrics["least"] or 1) / 2), rule.miss_rate
    )
    hashes = F.sort_array(_build_shingles(rule.shingle_words, F.xxhash64))
    min_hashes_df = docs.select(
        *DOC_KEY, F.explode(minhash_signature(hashes, extra_bits)).alias("hash")
    )
    candidates = min_hashes_df.join(
        broadcast_if_small(
            _select_probe_hashes(item_shingles_df, rule), metrics["total"]
        ),
        "hash",
    )
    return _verified(
        docs,
        materialize_parquet(candidates.drop("hash").distinct()),
        item_shingles_df,
        rule,
    )


def _select_probe_hashes(wanted: DataFrame, rule: ContainmentConfig) -> DataFrame:
    """Select the ``hash`` values used to probe for each ``item``.

    A prompt shared by many items would make them all candidates for every document that contains it. To avoid this,
    each item drops its most frequent shingles, up to half the number needed to match. The other half remain as probes.
    """
    shared_counts_df = wanted.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("item").orderBy(
        F.desc_nulls_last("count"), "shingle"
    )
    ranked_df = skew_aware_join(wanted, shared_counts_df, "shingle", "left").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    probes_df = ranked_df.where(
        F.isnull("count") | (F.col("place") > F.col("n_shingles") * rule.threshold / 2)
    )
    words = [F.get(F.split("shingle", " "), i) for i in range(rule.shingle_words)]
    return probes_df.select("item", F.xxhash64(*words).alias("hash"))


def _verified(
    docs: DataFrame, candidates: DataFrame, wanted: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    """Filter candidates by exact containment. Each document is shingled once, however many items it may contain."""
    candidate_docs_df = join_documents(docs, candidates.select(*DOC_KEY), "left_semi")
    doc_shingles_df = candidate_docs_df.select(
        *DOC_KEY, F.explode(_text_shingles(rule)).alias("shingle")
    )
    doc_shingles_df = doc_shingles_df.join(
        broadcast_if_small(wanted.select("shingle")), "shingle", "left_semi"
    )
    item_shingles_df = candidates.join(broadcast_if_small(wanted), "item")
    item_shingles_df, doc_shingles_df = (
        df.withColumn("document", F.struct(*DOC_KEY))
        for df in (item_shingles_df, doc_shingles_df)
    )
    grouped = item_shingles_df.join(
        doc_shingles_df, ["document", "shingle"], "left_semi"
    ).groupBy(*DOC_KEY, "item", "item_id", "n_shingles")
    containment = (F.col("count") / F.col("n_shingles")).alias("containment")
    scored_df = grouped.count().select(
        *DOC_KEY, "item_id", F.col("count").alias("n_shared"), "n_shingles", containment
    )
    return scored_df.where(F.col("containment") >= rule.threshold)


def _text_shingles(rule: ContainmentConfig) -> Column:
    return _build_shingles(rule.shingle_words, lambda *words: F.concat_ws(" ", *words))


def _build_shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each word n-gram in ``text`` and deduplicate the results. Short texts are null-padded."""

    def combine_ngrams(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            first_words,
            lambda word, i: combine(
                word, *(F.get(words, i + k) for k in range(1, width))
            ),
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(_let(words, combine_ngrams))


def _is_first_in_bin(value: Column, previous: Column, shift: Column) -> Column:
    return previous.isNull() | (
        F.call_function("shiftrightunsigned", value.bitwiseXOR(previous), shift) != 0
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]
