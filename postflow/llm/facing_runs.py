"""Compare aligned runs of excerpts and their sources by the Jaccard similarity of all their 64-bit shingle hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postflow.llm.batches import differs_from_previous
from postflow.llm.compact_windows import (
    Shingles,
    SimilarityConfig,
    argsort_by_hash,
    enumerate_ragged,
)


def find_near_duplicate_spans(
    excerpts: pa.Array, sources: pa.Array, offsets: np.ndarray, rule: SimilarityConfig
) -> list[np.ndarray]:
    """Return the pair index, start, end and minimum similarity of each chain of overlapping near-duplicate runs.

    Word i of an excerpt is aligned with word i + offset of its source. An excerpt equal to its source yields one span.
    """
    is_equal = pc.equal(pc.utf8_lower(excerpts), pc.utf8_lower(sources)).to_numpy(
        zero_copy_only=False
    )
    equal_indices = np.flatnonzero(is_equal)
    unequal_indices = np.flatnonzero(~is_equal)
    exact_spans = (
        equal_indices,
        np.zeros_like(equal_indices),
        pc.utf8_length(excerpts.take(equal_indices)).to_numpy(),
        np.ones(len(equal_indices)),
    )
    pair_indices, *spans = _find_chain_spans(
        excerpts.take(unequal_indices),
        sources.take(unequal_indices),
        offsets[unequal_indices],
        rule,
    )
    return list(
        map(np.concatenate, zip(exact_spans, (unequal_indices[pair_indices], *spans)))
    )


def _find_chain_spans(
    excerpts: pa.Array, sources: pa.Array, offsets: np.ndarray, rule: SimilarityConfig
) -> list[np.ndarray]:
    """Return the spans of unequal pairs, trimming each chain to the first and last shingle shared with the source."""
    texts = pa.concat_arrays([excerpts, sources]).dictionary_encode()
    width = rule.run_shingles
    index = Shingles(texts.dictionary, rule)
    text_indices = texts.indices.to_numpy().reshape(2, len(offsets))
    words = index.words
    aligned_starts = words.bounds[text_indices] + np.maximum([-offsets, offsets], 0)
    lengths = np.maximum(
        (words.bounds[text_indices + 1] - aligned_starts).min(axis=0)
        - rule.shingle_words
        + 1,
        0,
    )
    pair_indices, relative_positions = enumerate_ragged(lengths)
    excerpt_positions, source_positions = (
        starts[pair_indices] + relative_positions for starts in aligned_starts
    )
    hashes = np.column_stack(
        [index.hashes[excerpt_positions], index.hashes[source_positions]]
    ).ravel()
    order = argsort_by_hash(hashes)
    hashes, positions, is_source = hashes[order], order >> 1, (order & 1).astype(bool)

    n_excerpt, n_source, n_union = (
        _sliding_distinct_count(
            hashes[selector], positions[selector], len(pair_indices), width
        )
        for selector in (~is_source, is_source, slice(None))
    )
    similarities = (n_excerpt + n_source - n_union) / n_union
    match_starts = np.flatnonzero(
        (relative_positions + width <= lengths[pair_indices])
        & (similarities >= rule.threshold)
    )
    is_chain_start = differs_from_previous(pair_indices[match_starts]) | (
        np.diff(match_starts, prepend=0) > width
    )
    min_similarities = np.minimum.reduceat(
        similarities[match_starts], np.flatnonzero(is_chain_start)
    )

    chain_indices, chain_offsets = enumerate_ragged(
        match_starts[np.roll(is_chain_start, -1)] + width - match_starts[is_chain_start]
    )
    chain_labels = np.full(len(pair_indices), -1)
    chain_labels[match_starts[is_chain_start][chain_indices] + chain_offsets] = (
        chain_indices
    )
    group_ids = np.cumsum(
        differs_from_previous(hashes) | differs_from_previous(chain_labels[positions])
    )
    shared_positions = np.sort(
        positions[
            ~is_source
            & (chain_labels[positions] >= 0)
            & (np.bincount(group_ids, is_source)[group_ids] > 0)
        ]
    )
    is_first_shared = differs_from_previous(chain_labels[shared_positions])
    span_starts = shared_positions[is_first_shared]
    last_words = (
        excerpt_positions[shared_positions[np.roll(is_first_shared, -1)]]
        + rule.shingle_words
        - 1
    )
    spans = (
        pair_indices[span_starts],
        words.starts[excerpt_positions[span_starts]],
        words.ends[last_words],
        min_similarities[chain_labels[span_starts]],
    )
    return [
        values[last_words - excerpt_positions[span_starts] + 1 >= rule.run_words]
        for values in spans
    ]


def _sliding_distinct_count(
    hashes: np.ndarray, positions: np.ndarray, size: int, width: int
) -> np.ndarray:
    """Count the distinct hashes in a sliding window of ``width`` starting at each of ``size`` positions.

    Inputs must be sorted by hash, then by position.
    """
    entry_positions = np.maximum(
        positions - width + 1,
        np.where(differs_from_previous(hashes), 0, np.roll(positions, 1) + 1),
    )
    return np.cumsum(
        np.bincount(entry_positions, minlength=size + 1)
        - np.bincount(positions + 1, minlength=size + 1)
    )[:size]
