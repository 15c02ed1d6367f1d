"""Select the probe shingles used to look up sources for runs not yet covered by a duplicate passage.

MinHash is unsuitable here: a run that is half boilerplate shares min-hashes with every document containing that
boilerplate without being a near-duplicate of any. Knowing which shingles occur in earlier documents, and how often,
prunes such runs and narrows the rest to a few candidate sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postflow.llm.batches import differs_from_previous
from postflow.llm.compact_windows import Shingles, SimilarityConfig
from postflow.llm.tallies import Tally, find_previously_seen

PROBED_COLUMNS = (
    "doc_id bigint, text_hash bigint, stretch bigint, start int, end int, text string, "
    "places array<int>, sizes array<bigint>, fewest array<int>, probes array<struct<place: int, shingle: bigint>>"
)
_STRETCH_COLUMNS = ("doc_id", "text_hash", "stretch", "start", "end", "text")
_SHINGLE_STATS_COLUMNS = ("places", "sizes", "fewest")
_EPSILON = 1e-9
_RUN_BATCH_SIZE = 1024


class _ShingleStats(NamedTuple):
    """Per-shingle position, hash, frequency, minimum distinct shingle count of its runs, and passage index or -1."""

    places: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    fewest: np.ndarray
    passages: np.ndarray


def first_probes(
    stretches: pa.RecordBatch, tally: Tally, rule: SimilarityConfig
) -> pa.RecordBatch:
    """Select initial ``probes`` for stretches that may contain a new or longer passage, returning ``PROBED_COLUMNS``.

    Each input ``stretch`` is a document region with its ``text``, its ``start`` offset and the document's sorted
    ``covered`` spans. For its shingles that occur in earlier documents, the output adds their positions (``places``),
    their frequencies (``sizes``) and the minimum distinct shingle count of any run containing them (``fewest``).
    """
    index = Shingles(stretches["text"], rule)
    word_indices, row_indices, positions = index.followed_by(rule.shingle_words)
    seen, totals = find_previously_seen(
        tally,
        index.hashes[word_indices].view(np.int64),
        stretches["doc_id"].to_numpy()[row_indices],
    )
    stats = (
        positions[seen].astype(np.int32),
        totals["size"],
        totals["least"].astype(np.int32),
    )
    for name, values in zip(_SHINGLE_STATS_COLUMNS, stats):
        stretches = stretches.append_column(
            name, _to_list_array(pa.array(values), row_indices[seen], len(stretches))
        )
    return _select_batch_probes(stretches, index, rule)


def next_probes(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Reselect probes for the stretches returned by ``first_probes``, using the updated ``covered`` spans."""
    for batch in batches:
        yield _select_batch_probes(batch, Shingles(batch["text"], rule), rule)


def _select_batch_probes(
    batch: pa.RecordBatch, index: Shingles, rule: SimilarityConfig
) -> pa.RecordBatch:
    words = index.words
    positions, frequencies, min_distinct = (
        batch[name].flatten().to_numpy() for name in _SHINGLE_STATS_COLUMNS
    )
    offsets = np.cumulative_sum(
        batch["places"].value_lengths().to_numpy(), include_initial=True
    )
    seen_indices = np.repeat(words.bounds[:-1], np.diff(offsets)) + positions
    n_distinct = index.n_distinct()
    n_seen = index.n_distinct(seen_indices)
    is_selected = np.zeros(len(seen_indices), bool)
    rows = zip(
        batch["start"].to_numpy(),
        words.bounds,
        words.bounds[1:],
        map(slice, offsets, offsets[1:]),
    )
    for (doc_offset, word_start, word_end, row_slice), covered in zip(
        rows, _iter_field_arrays(batch["covered"])
    ):
        word_indices = seen_indices[row_slice]
        runs = slice(word_start, word_end - rule.run_words + 1)
        if (
            not len(word_indices)
            or word_indices[-1] - word_indices[0] < rule.run_shingles - 1
        ):
            continue
        passages = (
            np.searchsorted(
                covered[0], doc_offset + words.starts[word_indices], "right"
            )
            - 1
        )
        passages[
            doc_offset + words.ends[word_indices + rule.shingle_words - 1]
            > np.append(covered[1], 0)[passages]
        ] = -1
        stats = _ShingleStats(
            positions[row_slice],
            index.hashes[word_indices],
            frequencies[row_slice],
            min_distinct[row_slice],
            passages,
        )
        for chain, is_probe in _find_uncovered_chains(
            stats, n_distinct[runs], n_seen[runs], rule
        ):
            is_selected[row_slice][chain] |= is_probe
    word_indices = seen_indices[is_selected]
    probes = pa.StructArray.from_arrays(
        [positions[is_selected], index.hashes[word_indices].view(np.int64)],
        ["place", "shingle"],
    )
    with_probes = batch.select(
        [*_STRETCH_COLUMNS, *_SHINGLE_STATS_COLUMNS]
    ).append_column(
        "probes", _to_list_array(probes, words.owners[word_indices], len(batch))
    )
    return with_probes.take(np.unique(words.owners[word_indices]))


def _to_list_array(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _iter_field_arrays(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each list of structs as a tuple with one array per field."""
    bounds = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())[:-1]
    return zip(
        *(np.split(field.to_numpy(), bounds) for field in lists.flatten().flatten())
    )


def _find_uncovered_chains(
    stats: _ShingleStats,
    n_distinct: np.ndarray,
    n_seen: np.ndarray,
    rule: SimilarityConfig,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice into ``stats`` and a probe mask for each chain of runs that may contain uncovered duplicate text.

    Each run has ``n_distinct`` shingles, of which ``n_seen`` occur in earlier documents. A passage's first and last
    shingles are at least a run apart, so one of them falls outside any shorter window. Probing everything outside the
    highest-frequency window is therefore also sufficient, and is cheaper around boilerplate just shorter than a run.
    """
    positions = stats.places
    frequencies = stats.sizes
    passages = stats.passages
    width = rule.run_shingles
    run_starts = np.flatnonzero(
        n_seen >= _min_overlap(n_distinct, stats.fewest.min(), rule)
    )
    starts = np.searchsorted(positions, run_starts)
    ends = np.searchsorted(positions, run_starts + width)
    is_uncovered = (passages[starts] < 0) | (passages[starts] != passages[ends - 1])
    if not is_uncovered.any():
        return
    for runs in np.split(
        np.arange(len(run_starts)), np.flatnonzero(np.diff(run_starts) > width) + 1
    ):
        chain = slice(starts[runs[0]], ends[runs[-1]])
        runs = runs[is_uncovered[runs]]
        if not len(runs) or np.ptp(positions[chain]) < width - 1:
            continue
        is_run_probe = np.zeros(len(positions[chain]), bool)
        for run_batch in np.split(
            runs, range(_RUN_BATCH_SIZE, len(runs), _RUN_BATCH_SIZE)
        ):
            is_run_probe[
                _select_run_probes(
                    stats,
                    starts[run_batch],
                    ends[run_batch],
                    n_distinct[run_starts[run_batch]],
                    rule,
                )
                - chain.start
            ] = True
        prefix_sums = np.cumulative_sum(frequencies[chain], include_initial=True)
        window_ends = np.searchsorted(positions[chain], positions[chain] + width - 1)
        window_start = np.argmax(prefix_sums[window_ends] - prefix_sums[:-1])
        is_outside_window = np.ones_like(is_run_probe)
        is_outside_window[window_start : window_ends[window_start]] = False
        if is_run_probe.any():
            yield chain, min(
                is_run_probe, is_outside_window, key=frequencies[chain].dot
            )


def _select_run_probes(
    stats: _ShingleStats,
    starts: np.ndarray,
    ends: np.ndarray,
    n_distinct: np.ndarray,
    rule: SimilarityConfig,
) -> np.ndarray:
    """Select probes for each run so that every source that could add coverage contains at least one.

    Uses whichever of two filters gives the lowest total frequency. Prefix filter: the rarest shingle shared by two
    near-duplicate runs must be followed by enough more frequent ones to reach the minimum overlap. Coverage filter: a
    source that extends a passage must share a shingle outside that passage.
    """
    batch_slice, indices = slice(starts[0], ends[-1]), starts[:, None] + np.arange(
        rule.run_shingles
    )
    in_run, indices = indices < ends[:, None], np.minimum(indices, ends[:, None] - 1)
    frequency_order = np.lexsort((stats.hashes[batch_slice], stats.sizes[batch_slice]))
    order = np.argsort(np.argsort(frequency_order)[indices - batch_slice.start])
    in_run, indices = np.take_along_axis(in_run, order, 1), np.take_along_axis(
        indices, order, 1
    )
    ranks = np.cumsum(differs_from_previous(stats.hashes[indices].ravel())).reshape(
        indices.shape
    )
    in_prefix = ranks[:, -1:] - ranks + 1 >= _min_overlap(
        n_distinct[:, None], stats.fewest[indices], rule
    )
    boundary_passages = stats.passages[starts, None], stats.passages[ends - 1, None]
    probe_masks = in_run & [
        in_prefix,
        *(
            np.where(passage >= 0, stats.passages[indices] != passage, in_prefix)
            for passage in boundary_passages
        ),
    ]
    return indices[
        probe_masks[
            (probe_masks * stats.sizes[indices]).sum(axis=2).argmin(axis=0),
            np.arange(len(indices)),
        ]
    ]


def _min_overlap(
    n_distinct: np.ndarray | int, min_distinct: np.ndarray | int, rule: SimilarityConfig
) -> np.ndarray:
    """Return the minimum overlap for a run with ``n_distinct`` shingles to match one with at least ``min_distinct``."""
    return (
        rule.threshold
        * np.maximum(n_distinct, (n_distinct + min_distinct) / (1 + rule.threshold))
        - _EPSILON
    )
