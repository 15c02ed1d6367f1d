"""Build compact windows, each representing in one row the runs (fixed-length word sequences) that share a min-hash.

The tokens are word shingles. In the Cartesian tree of their hashes, the root of a range is its minimum, so every run
within the range that covers the root has that min-hash (Peng, Wang and Deng, "Near-Duplicate Sequence Search at
Scale", 2023). Ranges shorter than a run are pruned, which leaves about two windows per run length and hash
function. A window is defined by the interval of word positions at which its runs start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from postflow.llm.batches import BatchResult, differs_from_previous, is_not_space, mix64

WINDOW_COLUMNS = "shingle bigint, bucket bigint, votes int, root int, first int, last int, start int, end int"
CONTEXT_COLUMNS = "shingle bigint, place int, context bigint, n_before int, n_after int, low int, high int"

# Small enough that the arrays for one slice of text fit in the CPU cache.
SHINGLE_SLICE_BYTES = 2**18

_TABLED_PLACES, _TABLED_CODES = 64, 2048
_HASH_BASE = 0x9E3779B97F4A7C15

HashPredicate = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two runs of ``run_words`` words are near duplicates if the Jaccard similarity of their shingles is at least
    ``threshold``. They become candidates if at least ``min_votes`` of ``n_hashes`` min-hashes match, which always holds
    for identical runs. With the defaults, recall for runs exactly at the threshold is 98%.
    """

    run_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_votes: int = 3

    @property
    def run_shingles(self) -> int:
        """The number of shingles in a run."""
        return self.run_words - self.shingle_words + 1


def root_shingles(texts: pa.Array, rule: SimilarityConfig) -> BatchResult:
    """Return the distinct root shingles of each text's windows."""
    index = Shingles(texts, rule)
    roots = np.concatenate([roots for _, roots in index.trees()])
    text_indices = index.words.owners[roots]
    shingles = index.hashes[roots]
    _, unique_indices = np.unique(
        shingles + mix64(text_indices.astype(np.uint64)), return_index=True
    )
    return text_indices[unique_indices], [shingles[unique_indices].view(np.int64)]


def windows(
    texts: pa.Array, rule: SimilarityConfig, wanted: HashPredicate | None = None
) -> BatchResult:
    """Return ``WINDOW_COLUMNS`` for each window, optionally filtered by the shingle predicate ``wanted``.

    Runs that start at words ``first`` to ``last`` share the ``bucket``, have its ``shingle`` at word ``root`` and span
    the characters ``start`` to ``end``. Each hash function has its own windows, with ``votes`` set to 1. Their
    intersections group the runs that share the full signature, and are also emitted, with ``min_votes`` votes each.
    """
    index = Shingles(texts, rule)
    trees = list(index.trees())
    layers = [
        (first_starts, roots, index.hashes[roots] + np.uint64(i), 1)
        for i, (first_starts, roots) in enumerate(trees)
    ]
    boundaries = np.sort(np.concatenate([first_starts for first_starts, _ in trees]))
    boundaries = boundaries[differs_from_previous(boundaries)]
    signatures = np.zeros(len(boundaries), np.uint64)
    for first_starts, roots in trees:
        roots = np.repeat(
            roots,
            np.diff(np.searchsorted(boundaries, first_starts), append=len(boundaries)),
        )
        signatures = mix64(signatures + index.hashes[roots])
    layers.append((boundaries, roots, signatures, rule.min_votes))
    text_indices, *columns = map(
        np.concatenate, zip(*(index.describe(*layer, wanted) for layer in layers))
    )
    return text_indices, columns


def shingle_uses(texts: pa.Array, rule: SimilarityConfig) -> BatchResult:
    """Return each shingle occurrence with the minimum distinct shingle count of the runs that contain it."""
    index = Shingles(texts, rule)
    width = rule.run_shingles
    n_distinct = np.pad(index.n_distinct(), (width - 1, 0), constant_values=width)
    min_distinct = _sliding_minimum(n_distinct, width)
    starts, text_indices, _ = index.followed_by(rule.shingle_words)
    return text_indices, [index.hashes[starts].view(np.int64), min_distinct[starts]]


def repetitive_runs(texts: pa.Array, rule: SimilarityConfig) -> BatchResult:
    """Return the content hash, start and end of runs in which at most half the shingles are distinct.

    Adjacent identical runs are merged.
    """
    index = Shingles(texts, rule)
    words = index.words
    run_starts = np.flatnonzero(2 * index.n_distinct() <= rule.run_shingles)
    content_hashes = index.wording(run_starts, run_starts, run_starts)
    is_group_start = differs_from_previous(content_hashes) | differs_from_previous(
        run_starts - np.arange(len(run_starts))
    )
    ends = words.ends[run_starts[np.roll(is_group_start, -1)] + rule.run_words - 1]
    return words.owners[run_starts[is_group_start]], [
        content_hashes[is_group_start].view(np.int64),
        words.starts[run_starts[is_group_start]],
        ends,
    ]


def surroundings(
    texts: pa.Array, rule: SimilarityConfig, wanted: HashPredicate
) -> BatchResult:
    """Return ``CONTEXT_COLUMNS`` for each shingle occurrence that matches ``wanted``.

    The context covers the runs that contain the shingle and the runs adjacent to them. These start up to ``n_before``
    words before and ``n_after`` words after the shingle, and span the characters ``low`` to ``high``. Occurrences of a
    shingle have the same ``context`` hash if all those words are equal.
    """
    index = Shingles(texts, rule)
    words = index.words
    occurrences = index.followed_by(rule.shingle_words)
    selected = wanted(index.hashes[occurrences[0]])
    roots, text_indices, positions = (values[selected] for values in occurrences)
    first_starts = np.maximum(
        roots - rule.run_shingles - rule.run_words, words.bounds[text_indices]
    )
    last_starts = np.minimum(
        roots + rule.run_words, words.bounds[text_indices + 1] - rule.run_words
    )
    context_hashes = index.wording(first_starts, last_starts, roots)
    extent_columns = [
        roots - first_starts,
        last_starts - roots,
        words.starts[first_starts],
        words.ends[last_starts + rule.run_words - 1],
    ]
    occurrence_columns = [
        index.hashes[roots].view(np.int64),
        positions.astype(np.int32),
        context_hashes.view(np.int64),
    ]
    return text_indices, [
        *occurrence_columns,
        *(values.astype(np.int32) for values in extent_columns),
    ]


def window_starts(
    priorities: np.ndarray, range_starts: np.ndarray, range_ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the first run start of each node in the Cartesian trees of sorted ranges at least ``width`` long.

    A node covers the runs whose minimum is its root, so a node starts with each range and wherever the sliding minimum
    changes. A few array passes find these without traversing the trees. Adjacent nodes of equal priority are merged.
    """
    if not len(range_starts):
        return range_starts
    is_start = differs_from_previous(_sliding_minimum(priorities, width))
    is_start[range_starts] = True
    first_starts = np.flatnonzero(is_start[range_starts[0] :]) + range_starts[0]
    return first_starts[
        first_starts + width
        <= range_ends[np.searchsorted(range_starts, first_starts, "right") - 1]
    ]


def argsort_by_hash(hashes: np.ndarray) -> np.ndarray:
    """Return indices sorted by the low bits of each hash, then by index.

    The top bits are shifted out to pack the index into the same integer, because plain integers sort fastest.
    """
    n_bits = len(hashes).bit_length()
    return np.sort(hashes << n_bits | np.arange(len(hashes), dtype=np.uint64)).view(
        np.int64
    ) & (2**n_bits - 1)


def enumerate_ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row for each element of a ragged array with these row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _hash_chars(positions: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return each code point's contribution to a word hash, given its position in the word. Whitespace gives zero."""
    return mix64((positions.astype(np.uint64) << 32 | code_points) + 1) * is_not_space(
        code_points
    )


@cache
def _build_char_hash_table() -> np.ndarray:
    return _hash_chars(
        *np.divmod(
            np.arange(_TABLED_PLACES * _TABLED_CODES, dtype=np.uint32), _TABLED_CODES
        )
    )


class _WhitespaceWords:
    """A whitespace tokenizer like ``batches.WordOffsets``, but twice as fast because it skips prefix hashes."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        code_points = np.frombuffer(" ".join(strings).encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(
            np.diff(is_not_space(code_points), prepend=False, append=False)
        )
        starts = boundaries[::2]
        text_offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
        self.bounds = np.searchsorted(starts, text_offsets)
        self.owners = np.repeat(np.arange(len(strings)), np.diff(self.bounds))
        text_offsets = text_offsets[self.owners]
        self.starts = starts - text_offsets
        self.ends = boundaries[1::2] - text_offsets
        positions = np.ones(len(code_points), np.uint32)
        positions[starts] = 1 - np.diff(starts, prepend=-1)
        np.cumsum(positions, out=positions)
        char_hashes = _build_char_hash_table().take(
            positions * _TABLED_CODES + code_points, mode="clip"
        )
        table_misses = np.flatnonzero(
            (positions >= _TABLED_PLACES) | (code_points >= _TABLED_CODES)
        )
        char_hashes[table_misses] = _hash_chars(
            positions[table_misses], code_points[table_misses]
        )
        self.hashes = np.add.reduceat(char_hashes, starts)


class Shingles:
    """Shingle hashes at each word position in a batch of texts. Runs never use shingles that cross a text boundary."""

    def __init__(self, texts: pa.Array, rule: SimilarityConfig) -> None:
        self.rule = rule
        self.words = _WhitespaceWords(pc.utf8_lower(texts))
        padded = np.pad(self.words.hashes, (0, rule.run_words))
        self.hashes = np.zeros(len(padded) - rule.shingle_words + 1, np.uint64)
        for column in sliding_window_view(padded, rule.shingle_words).T:
            self.hashes = self.hashes * np.uint64(_HASH_BASE) + column
        self.hashes = mix64(self.hashes)

    def followed_by(self, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch position, text index and position within the text of each n-gram of ``n_words`` words."""
        bounds = self.words.bounds
        text_indices, positions = enumerate_ragged(
            np.maximum(np.diff(bounds) - n_words + 1, 0)
        )
        return bounds[text_indices] + positions, text_indices, positions

    @cached_property
    def lags(self) -> np.ndarray:
        """The distance from each shingle to its previous occurrence, capped at ``run_shingles``."""
        width = self.rule.run_shingles
        order = argsort_by_hash(self.hashes)
        lags = np.full(len(order), width)
        gaps = np.diff(order)
        nearby = np.flatnonzero((0 < gaps) & (gaps < width))
        nearby = nearby[self.hashes[order[nearby]] == self.hashes[order[nearby + 1]]]
        lags[order[nearby + 1]] = gaps[nearby]
        return lags

    def n_distinct(self, subset: np.ndarray | None = None) -> np.ndarray:
        """Count the distinct shingles in the run starting at each word, optionally only those at ``subset`` positions.

        Positions where no run starts default to ``run_shingles``.
        """
        width = self.rule.run_shingles
        size = len(self.hashes)
        lags = self.lags
        positions = np.arange(size) if subset is None else subset
        n_entering, n_leaving = (
            np.bincount(ends, minlength=size + width)
            for ends in (positions - lags[positions] + width, positions + width)
        )
        run_starts = self.followed_by(self.rule.run_words)[0]
        counts = np.full(size, width, np.int32)
        counts[run_starts] = np.cumsum(n_entering - n_leaving)[run_starts + width - 1]
        return counts

    def wording(
        self, first_starts: np.ndarray, last_starts: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Hash the words of the runs from ``first_starts`` to ``last_starts``, along with the root's offset in them."""
        bases = (
            np.full(len(self.hashes), pow(_HASH_BASE, exponent, 2**64), np.uint64)
            for exponent in (1, -1)
        )
        powers, inverse_powers = map(np.cumprod, bases)
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return (
            prefix_sums[last_starts + self.rule.run_shingles]
            - prefix_sums[first_starts]
        ) * inverse_powers[roots]

    def trees(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first run start and the root of every window, for each hash function.

        Adjacent windows with the same shingle are merged, so ties do not affect the result.
        """
        bounds = self.words.bounds
        width = self.rule.run_shingles
        has_run = np.diff(bounds) >= self.rule.run_words
        range_starts = bounds[:-1][has_run]
        range_ends = bounds[1:][has_run] - self.rule.shingle_words + 1
        for multiplier in (
            mix64(np.arange(1, self.rule.n_hashes + 1, dtype=np.uint64)) | 1
        ):
            priorities = (self.hashes * multiplier >> 32).astype(np.uint32)
            first_starts = window_starts(priorities, range_starts, range_ends, width)
            roots = first_starts + sliding_window_view(priorities, width)[
                first_starts
            ].argmin(axis=1)
            is_new_window = differs_from_previous(
                self.hashes[roots]
            ) | differs_from_previous(self.words.owners[first_starts])
            yield first_starts[is_new_window], roots[is_new_window]

    def describe(
        self,
        first_starts: np.ndarray,
        roots: np.ndarray,
        buckets: np.ndarray,
        votes: int,
        wanted: HashPredicate | None,
    ) -> list[np.ndarray]:
        """Return the text index and ``WINDOW_COLUMNS`` of each window, optionally filtered by ``wanted``.

        The input windows must together cover all runs.
        """
        next_starts = np.append(first_starts, len(self.words.owners))[1:]
        selected = np.flatnonzero(wanted(self.hashes[roots])) if wanted else slice(None)
        first_starts, roots, buckets, next_starts = (
            first_starts[selected],
            roots[selected],
            buckets[selected],
            next_starts[selected],
        )
        words = self.words
        text_indices = self.words.owners[first_starts]
        last_starts = np.minimum(
            next_starts - 1, words.bounds[text_indices + 1] - self.rule.run_words
        )
        word_offsets = [
            position - words.bounds[text_indices]
            for position in (roots, first_starts, last_starts)
        ]
        char_offsets = [
            words.starts[first_starts],
            words.ends[last_starts + self.rule.run_words - 1],
        ]
        int_columns = [np.full(len(first_starts), votes), *word_offsets, *char_offsets]
        hash_columns = [self.hashes[roots].view(np.int64), buckets.view(np.int64)]
        return [
            text_indices,
            *hash_columns,
            *(values.astype(np.int32) for values in int_columns),
        ]
