"""Find and remove passages that are near-duplicates of a passage in an earlier document.

1. Reduce each distinct text to compact windows; a later exact copy counts as a single duplicate passage. A Bloom filter
   of the min-hashes shared between texts drops most windows before the shuffle.
2. Pair each window with the earliest one in its bucket, so the number of pairs is linear rather than quadratic in the
   number of copies. Full-signature buckets pair a passage with its true source even when each of its individual
   min-hashes first appeared in unrelated text.
3. For each document pair, join the window intervals across hash functions. Runs where enough intervals overlap become
   candidates.
4. Fetch excerpts for the candidates only, and verify each run by its exact Jaccard similarity.
5. The earliest window may be the wrong match, so index by shingle the stretches whose min-hashes occur in any other
   text. Compare each uncovered run against a growing number of possible sources, until one covers it or none remain.

Words are split on ASCII whitespace and compared in lowercase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import sha256_digest
from postflow.llm.batches import BatchResult, differs_from_previous, map_texts
from postflow.llm.bloom import build_bloom_filter
from postflow.llm.compact_windows import (
    SHINGLE_SLICE_BYTES,
    CONTEXT_COLUMNS,
    WINDOW_COLUMNS,
    SimilarityConfig,
    repetitive_runs,
    root_shingles,
    shingle_uses,
    surroundings,
    windows,
)
from postflow.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    unique_column_name,
    deterministic_uniform,
)
from postflow.llm.facing_runs import find_near_duplicate_spans
from postflow.llm.facts import join_documents
from postflow.llm.probes import PROBED_COLUMNS, first_probes, next_probes
from postflow.llm.skew import max_rows_per_key, salted_join
from postflow.llm.spans import redact_spans
from postflow.llm.tallies import (
    Tally,
    map_with_tallies,
    find_duplicate_hashes,
    find_previously_seen,
)
from postflow.operators.joins import broadcast_if_small, skew_aware_join
from postflow.operators.lineage import (
    materialize_parquet,
    materialize_parquet_with_metrics,
)

_EXCERPT_KEY = (*DOC_KEY, "start", "end")
_SOURCE_EXCERPT_KEY = ["source_id", "source_hash", "source_start", "source_end"]
_PAIR_KEY = (*DOC_KEY, "source_id", "source_hash")
_VERIFIED_SCHEMA = "doc_id bigint, text_hash bigint, source_id bigint, start bigint, end bigint, similarity double"
_CANDIDATE_SCHEMA = (
    "doc_id bigint, text_hash bigint, source_id bigint, source_hash bigint, shift int, "
    "first int, start int, source_first int, source_start int, end int, source_end int"
)
_WHITESPACE = " \t\n\v\f\r"
_PROBE_GROWTH_FACTOR = 16


def find_duplicate_passages(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per passage that is a near-duplicate of text in a document with a smaller id.

    Each row has the ``doc_id``, the ``start`` and ``end`` in code points, the ``source_ids`` and the minimum
    ``similarity`` of its runs. A passage merges overlapping verified runs, begins and ends with a shared shingle, and
    has at least ``rule.run_words`` words. First occurrences, repeats within one document, and null, empty or shorter
    texts produce no rows. Rows with a null id cannot be ordered and are ignored. Duplicate rows are reported once.
    """
    return _find_passages(docs, rule).drop("text_hash")


def remove_duplicate_passages(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove duplicate passages from each ``text``, preserving all rows and columns. A null text stays null."""
    spans_col = unique_column_name(docs, "cuts")
    spans_json = F.to_json(F.collect_list(F.struct("start", "end"))).alias(spans_col)
    spans_by_doc = materialize_parquet(
        _find_passages(docs, rule).groupBy(*DOC_KEY).agg(spans_json)
    )
    redacted_text = redact_spans(
        F.col("text"), F.from_json(spans_col, "array<struct<start: int, end: int>>")
    )
    return (
        join_documents(docs, spans_by_doc, "left")
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def _find_passages(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    docs = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    digests, text_metrics = materialize_parquet_with_metrics(
        _digest_long_texts(docs, rule.run_words),
        n=F.count("*"),
        n_chars=_sum_span_lengths(),
    )
    exact_duplicates, metrics = materialize_parquet_with_metrics(
        _find_exact_duplicate_spans(digests, text_metrics["n"]), n=F.count("*")
    )
    unique_docs = join_documents(
        docs, exact_duplicates.select(*DOC_KEY), "left_anti", metrics["n"]
    )
    shared_windows = _find_shared_windows(unique_docs, text_metrics["n_chars"], rule)
    shared_windows, metrics = materialize_parquet_with_metrics(
        shared_windows, n_hot=F.count_if("is_hot")
    )
    candidates = _interval_join_windows(
        _find_bucket_collisions(shared_windows, metrics["n_hot"]), rule.min_votes
    )
    verified = _verified(candidates, docs, docs, rule)
    stretches, metrics = materialize_parquet_with_metrics(
        _find_shared_stretches(shared_windows, docs, rule), n_chars=_sum_span_lengths()
    )
    verified = verified.union(_find_repetitive_duplicates(stretches, rule))
    return _merge_overlapping_spans(
        _add_missed_spans(verified, stretches, metrics["n_chars"], docs, rule).union(
            exact_duplicates
        )
    )


def _sum_span_lengths() -> Column:
    return F.zeroifnull(F.sum(F.col("end") - F.col("start")))


def _merge_overlapping_spans(verified: DataFrame) -> DataFrame:
    """Merge overlapping verified spans into passages."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        verified.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
            F.min("similarity").alias("similarity"),
        )
        .drop("passage")
    )


def _digest_long_texts(docs: DataFrame, min_words: int) -> DataFrame:
    """Compute the ``digest`` and the whitespace-trimmed span of each text with at least ``min_words`` words."""
    has_trailing_space = F.greatest(*map(F.col("text").endswith, _WHITESPACE))
    return docs.where(F.col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}")).select(
        *DOC_KEY,
        sha256_digest("text").alias("digest"),
        (F.regexp_instr("text", F.lit(r"\S")) - 1).alias("start"),
        F.length(
            F.when(has_trailing_space, F.rtrim("text", F.lit(_WHITESPACE))).otherwise(
                F.col("text")
            )
        ).alias("end"),
    )


def _find_exact_duplicate_spans(digests: DataFrame, n_texts: int) -> DataFrame:
    """Return the span of each long text that is an exact duplicate of an earlier document."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("size")
    )
    joined = salted_join(
        digests, n_texts, groups.where("size > 1"), ["digest"], F.xxhash64("doc_id")
    )
    return joined.where("source_id < doc_id").select(
        *DOC_KEY, "source_id", "start", "end", F.lit(1.0)
    )


def _find_bucket_collisions(shared_windows: DataFrame, n_hot: int) -> DataFrame:
    """Pair each window with its bucket's earliest window as ``source``, skipping those in the source's document.

    Regular buckets need a single shuffle. Hot buckets use partial aggregation and a salted join to avoid skew.
    """
    regular, hot = (
        shared_windows.where(F.col("is_hot") == value).drop("is_hot")
        for value in (False, True)
    )
    window_struct = F.struct(*DOC_KEY, "root", "first", "start", "end")
    regular = regular.withColumn(
        "source", F.min(window_struct).over(Window.partitionBy("bucket"))
    )
    buckets = hot.groupBy("bucket").agg(
        F.min(window_struct).alias("source"), F.count("*").alias("size")
    )
    hot = salted_join(
        hot, n_hot, buckets, ["bucket"], F.xxhash64("doc_id", "root")
    ).drop("size")
    return regular.unionByName(hot).where("source.doc_id < doc_id")


def _find_shared_windows(
    docs: DataFrame, n_chars: int, rule: SimilarityConfig
) -> DataFrame:
    """Return the windows whose shingle may also be a min-hash of another text.

    Computing all windows twice is cheaper than materializing them. A window ``is_hot`` if its shingle's count exceeds
    ``max_rows_per_key``, which only a bounded number of shingles can do.
    """
    shingle_counts = find_duplicate_hashes(
        docs, n_chars, partial(root_shingles, rule=rule)
    ).toDF("shingle", "count")
    shingle_counts, metrics = materialize_parquet_with_metrics(
        shingle_counts, n=F.zeroifnull(F.sum("count"))
    )
    bloom_filter = build_bloom_filter(shingle_counts, F.col("shingle")).for_arrays()
    shared_windows = map_texts(
        docs,
        partial(windows, rule=rule, wanted=bloom_filter),
        WINDOW_COLUMNS,
        SHINGLE_SLICE_BYTES,
    )
    hot_shingles = F.broadcast(
        shingle_counts.where(
            F.col("count") > max_rows_per_key(docs.sparkSession, metrics["n"])
        )
    )
    return (
        shared_windows.join(hot_shingles, "shingle", "left")
        .withColumn("is_hot", F.isnotnull("count"))
        .drop("shingle", "count")
    )


def _find_shared_stretches(
    shared_windows: DataFrame, docs: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Extract the ``text`` of each ``stretch`` of runs with enough shared min-hashes, whichever texts share them.

    Each stretch begins at word ``first`` and character ``start``. Stretches within a document do not overlap.
    """
    endpoints_expr = (
        "stack(2, first, 1, start, last + 1, -1, end) AS (place, change, character)"
    )
    intervals = (
        shared_windows.where("votes = 1")
        .select(*_EXCERPT_KEY, "first", "last")
        .repartition(*DOC_KEY)
    )
    sweep_window = Window.partitionBy(*DOC_KEY).orderBy("place", "change")
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    is_start = F.col("change") > 0
    spans, metrics = materialize_parquet_with_metrics(
        intervals.selectExpr(*DOC_KEY, endpoints_expr)
        .withColumn("votes", F.sum("change").over(running_window))
        .where(F.col("votes") + (~is_start).cast("int") == rule.min_votes)
        .withColumn(
            "opens",
            is_start
            & (F.col("place") - F.lag("place").over(sweep_window) > rule.run_words),
        )
        .withColumn(
            "stretch", F.xxhash64(*DOC_KEY, F.count_if("opens").over(running_window))
        )
        .groupBy(*DOC_KEY, "stretch")
        .agg(
            F.min("place").alias("first"),
            F.min("character").alias("start"),
            F.max("character").alias("end"),
        ),
        n=F.count("*"),
    )
    return join_documents(docs, spans, "inner", metrics["n"]).withColumn(
        "text", _excerpt()
    )


def _find_repetitive_duplicates(
    stretches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find repetitive runs that occur verbatim in an earlier document. A shingle join would match at every shift."""
    extract_runs = partial(repetitive_runs, rule=rule)
    merge_runs = partial(_merge_duplicate_runs, rule=rule)

    def filter_repetitive_texts(texts: pa.Array) -> BatchResult:
        row_indices = np.unique(extract_runs(texts)[0])
        return row_indices, [texts.take(row_indices)]

    repetitive, metrics = materialize_parquet_with_metrics(
        map_texts(
            stretches, filter_repetitive_texts, "text string", SHINGLE_SLICE_BYTES
        ),
        n_chars=_sum_span_lengths(),
    )
    return materialize_parquet(
        map_with_tallies(
            repetitive,
            repetitive,
            metrics["n_chars"],
            extract_runs,
            merge_runs,
            _VERIFIED_SCHEMA,
        )
    )


def _merge_duplicate_runs(
    stretches: pa.RecordBatch, tally: Tally, rule: SimilarityConfig
) -> pa.RecordBatch:
    """Merge each chain of overlapping repetitive runs that first occur in the same document into one span."""
    row_indices, (run_hashes, starts, ends) = repetitive_runs(stretches["text"], rule)
    seen_indices, totals = find_previously_seen(
        tally, run_hashes, stretches["doc_id"].to_numpy()[row_indices]
    )
    order = np.argsort(totals["earliest"], kind="stable")
    source_ids, (row_indices, starts, ends) = totals["earliest"][order], (
        values[seen_indices[order]] for values in (row_indices, starts, ends)
    )
    is_span_start = (
        differs_from_previous(source_ids)
        | differs_from_previous(row_indices)
        | (starts > np.roll(ends, 1))
    )
    spans = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        np.ones(is_span_start.sum()),
    )
    return _to_document_offsets(
        stretches, row_indices[is_span_start], source_ids[is_span_start], *spans
    )


def _add_missed_spans(
    verified: DataFrame,
    stretches: DataFrame,
    n_chars: int,
    docs: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Add spans that match any earlier stretch and cover text that the ``verified`` spans missed.

    Each pass tries ``_PROBE_GROWTH_FACTOR`` times as many occurrences of a probed shingle, and the last tries them all.
    A run with a million sources therefore exits early, after only a few comparisons.
    """
    extract_shingles = partial(shingle_uses, rule=rule)
    select_probes = partial(first_probes, rule=rule)
    pending = map_with_tallies(
        _find_uncovered_stretches(stretches, verified),
        stretches,
        n_chars,
        extract_shingles,
        select_probes,
        PROBED_COLUMNS,
    )
    candidate_docs, sample_size = docs, 1
    while True:
        pending, metrics = materialize_parquet_with_metrics(
            pending, n=F.zeroifnull(F.sum(F.size("probes")))
        )
        if not (n_probes := metrics["n"]):
            return verified
        sample_size *= _PROBE_GROWTH_FACTOR
        probes = pending.select("stretch", F.inline("probes"))
        occurrences = _find_shingle_occurrences(probes, stretches, rule)
        sources = _deduplicate_sources(occurrences)
        probe_windows = _filter_by_keys(
            occurrences, probes.select("stretch", "place"), n_probes
        )
        sampled_sources = sources.where(F.col("turn") < sample_size).select(
            "shingle", "source"
        )
        collisions = probe_windows.join(sampled_sources, "shingle").where(
            "source.doc_id < doc_id"
        )
        candidates = _interval_join_windows(
            collisions.withColumn("votes", F.lit(rule.min_votes)), rule.min_votes
        )
        candidate_docs = materialize_parquet(
            join_documents(
                candidate_docs, pending.select(*DOC_KEY), "left_semi", n_probes
            )
        )
        verified = verified.union(_verified(candidates, candidate_docs, docs, rule))
        remaining_shingles = (
            sources.where(F.col("turn") >= sample_size).select("shingle").distinct()
        )
        unresolved = _filter_by_keys(
            pending,
            _filter_by_keys(probes, remaining_shingles, n_probes).select("stretch"),
            n_probes,
        ).drop("probes")
        unresolved = _find_uncovered_stretches(
            unresolved, _filter_by_keys(verified, pending.select(*DOC_KEY), n_probes)
        )
        pending = unresolved.mapInArrow(partial(next_probes, rule=rule), PROBED_COLUMNS)


def _filter_by_keys(df: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join ``df`` to ``keys``, which has at most ``max_keys`` rows and is broadcast if small enough."""
    return df.join(broadcast_if_small(keys, max_keys), keys.columns, "left_semi")


def _find_uncovered_stretches(stretches: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the stretches not contained in a single passage, along with their document's ``covered`` spans."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("covered")
    is_covered = F.exists(
        "covered",
        lambda span: (span["start"] <= F.col("start")) & (F.col("end") <= span["end"]),
    )
    spans_by_doc = _merge_overlapping_spans(verified).groupBy(*DOC_KEY).agg(spans)
    return stretches.join(spans_by_doc, list(DOC_KEY), "left").where(
        ~is_covered.eqNullSafe(True)
    )


def _find_shingle_occurrences(
    probes: DataFrame, stretches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return a window around each occurrence of the probed shingles, including a few Bloom filter false positives."""
    bloom_filter = build_bloom_filter(probes, F.col("shingle")).for_arrays()
    occurrences = map_texts(
        stretches,
        partial(surroundings, rule=rule, wanted=bloom_filter),
        CONTEXT_COLUMNS,
        SHINGLE_SLICE_BYTES,
    )
    word_offsets = (
        "first + place AS root",
        "first + place - n_before AS first",
        "first + place + n_after AS last",
    )
    char_offsets = "start + low AS start", "start + high AS end"
    return materialize_parquet(
        occurrences.selectExpr(
            *DOC_KEY,
            "stretch",
            "place",
            "shingle",
            "context",
            *word_offsets,
            *char_offsets,
        )
    )


def _deduplicate_sources(occurrences: DataFrame) -> DataFrame:
    """Keep the earliest of identically worded windows as ``source``, ordered randomly per shingle by ``turn``."""
    window_struct = F.struct(*DOC_KEY, "root", "first", "start", "end")
    sources = materialize_parquet(
        occurrences.groupBy("context", "shingle")
        .agg(F.min(window_struct).alias("source"))
        .drop("context")
    )
    source_counts, metrics = materialize_parquet_with_metrics(
        sources.groupBy("shingle").agg(F.count("*").alias("size")), n=F.count("*")
    )
    with_counts = skew_aware_join(
        sources, source_counts, "shingle", n_entries=metrics["n"]
    )
    return with_counts.select(
        "shingle",
        "source",
        (deterministic_uniform("source.doc_id") * F.col("size")).alias("turn"),
    )


def _verified(
    candidates: DataFrame,
    candidate_docs: DataFrame,
    docs: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return the spans where candidates nearly match their sources. Their documents must be in ``candidate_docs``."""
    return materialize_parquet(
        _with_excerpts(candidates, candidate_docs, docs).mapInArrow(
            partial(_verify_candidates, rule=rule), _VERIFIED_SCHEMA
        )
    )


def _interval_join_windows(collisions: DataFrame, min_votes: int) -> DataFrame:
    """Interval-join the windows of each document pair with a sweep line, summing the votes of overlapping windows.

    A stretch of windows whose votes reach ``min_votes`` produces one candidate for each distinct ``shift``, the word
    offset between a window and its source.
    """
    pairs = collisions.selectExpr(
        *_EXCERPT_KEY,
        "first",
        "last",
        "votes",
        "source.doc_id AS source_id",
        "source.text_hash AS source_hash",
        *(f"source.{name} AS source_{name}" for name in ("first", "start", "end")),
        "source.root - root AS shift",
    )
    by_pair = (
        pairs.repartition(*_PAIR_KEY)
        .withColumn("pair", F.xxhash64(*_PAIR_KEY))
        .sortWithinPartitions("pair")
    )
    candidates = by_pair.mapInArrow(
        lambda batches: (
            _sweep_windows(table, min_votes) for table in _rebatch_by_pair(batches)
        ),
        _CANDIDATE_SCHEMA,
    )
    offset = (F.col("first") + F.col("shift") - F.col("source_first")).alias("offset")
    return candidates.select(*_EXCERPT_KEY, *_SOURCE_EXCERPT_KEY, offset)


def _rebatch_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches of windows into tables so that no ``pair`` is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if last_pair_start := np.flatnonzero(
            differs_from_previous(batch["pair"].to_numpy())
        )[-1]:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_pair_start)])
            buffer = []
        buffer.append(batch.slice(last_pair_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sweep_windows(pairs: pa.Table, min_votes: int) -> pa.RecordBatch:
    """Build ``_CANDIDATE_SCHEMA`` rows from a table containing every window of its document pairs."""
    columns = {name: pairs[name].to_numpy() for name in pairs.column_names}
    pair_offsets = np.cumsum(differs_from_previous(columns["pair"])) << 32
    _, endpoint_ranks = np.unique(
        np.append(pair_offsets + columns["first"], pair_offsets + columns["last"] + 1),
        return_inverse=True,
    )
    votes = np.cumsum(
        np.bincount(endpoint_ranks, np.append(columns["votes"], -columns["votes"]))
    )
    is_stretch_start = np.roll(votes == 0, 1)
    stretch_ids = np.cumsum(is_stretch_start)[endpoint_ranks[: len(pairs)]] - 1
    selected = np.flatnonzero(
        np.maximum.reduceat(votes, np.flatnonzero(is_stretch_start))[stretch_ids]
        >= min_votes
    )
    selected = selected[np.lexsort((columns["shift"][selected], stretch_ids[selected]))]
    group_starts = np.flatnonzero(
        differs_from_previous(stretch_ids[selected])
        | differs_from_previous(columns["shift"][selected])
    )
    min_cols = ("first", "start", "source_first", "source_start")
    max_cols = ("end", "source_end")
    return pa.record_batch(
        {name: columns[name][selected[group_starts]] for name in (*_PAIR_KEY, "shift")}
        | {
            name: np.minimum.reduceat(columns[name][selected], group_starts)
            for name in min_cols
        }
        | {
            name: np.maximum.reduceat(columns[name][selected], group_starts)
            for name in max_cols
        }
    )


def _with_excerpts(
    candidates: DataFrame, candidate_docs: DataFrame, docs: DataFrame
) -> DataFrame:
    """Add ``excerpt`` and ``source_excerpt``. Word i of the excerpt aligns with word i + ``offset`` of the source."""
    candidates, metrics = materialize_parquet_with_metrics(candidates, n=F.count("*"))
    source_counts = (
        candidates.groupBy(*_SOURCE_EXCERPT_KEY).count().toDF(*_EXCERPT_KEY, "size")
    )
    excerpt = _excerpt()
    candidate_excerpts = join_documents(
        candidate_docs,
        candidates.select(*_EXCERPT_KEY).distinct(),
        "inner",
        metrics["n"],
    )
    candidate_excerpts = candidate_excerpts.select(
        *_EXCERPT_KEY, excerpt.alias("excerpt")
    ).repartition(*_EXCERPT_KEY)
    candidate_excerpts = candidate_excerpts.join(
        candidates.hint("shuffle_hash"), list(_EXCERPT_KEY)
    )
    source_excerpts = join_documents(docs, source_counts, "inner", metrics["n"]).select(
        *_EXCERPT_KEY, excerpt, "size"
    )
    source_excerpts = source_excerpts.toDF(
        *_SOURCE_EXCERPT_KEY, "source_excerpt", "size"
    ).distinct()
    paired = salted_join(
        candidate_excerpts,
        metrics["n"],
        source_excerpts,
        _SOURCE_EXCERPT_KEY,
        F.xxhash64(*_EXCERPT_KEY),
    )
    return paired.select(
        *DOC_KEY, "source_id", "start", "offset", "excerpt", "source_excerpt"
    )


def _excerpt() -> Column:
    return F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).to_numpy()
            for name in ("excerpt", "source_excerpt")
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(
                    differs_from_previous(np.cumsum(row_bytes) // SHINGLE_SLICE_BYTES)
                ),
                len(batch),
            ]
        ):
            chunk = batch.slice(start, end - start)
            row_indices, *spans = find_near_duplicate_spans(
                chunk["excerpt"],
                chunk["source_excerpt"],
                chunk["offset"].to_numpy(),
                rule,
            )
            yield _to_document_offsets(
                chunk, row_indices, chunk["source_id"].to_numpy()[row_indices], *spans
            )


def _to_document_offsets(
    excerpts: pa.RecordBatch,
    row_indices: np.ndarray,
    source_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    similarities: np.ndarray,
) -> pa.RecordBatch:
    """Convert excerpt-relative spans to ``_VERIFIED_SCHEMA`` rows with document-relative offsets."""
    *doc_key, excerpt_starts = (
        excerpts[name].to_numpy()[row_indices] for name in (*DOC_KEY, "start")
    )
    columns = [
        *doc_key,
        source_ids,
        excerpt_starts + starts,
        excerpt_starts + ends,
        similarities,
    ]
    return pa.record_batch(
        columns, [*DOC_KEY, "source_id", "start", "end", "similarity"]
    )
