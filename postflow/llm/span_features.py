"""Generate candidate segments for a line of text and extract segment-level features.

An entity's shape, digit count or checksum is more informative than any of its individual tokens. Each such feature is
a difference of prefix sums over the tokens, so it takes constant time regardless of segment length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np

from postflow.llm.batches import mix64
from postflow.llm.semi_crf import N_FEATURES, Segments

_TOKEN = re.compile(r"[^\W_]+|\S")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")
_START_BATCH_SIZE = 2048
_HASH_BASE = 0x9E3779B97F4A7C15


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))


class TokenizedLine:
    """A text tokenized into alphanumeric runs and single symbols. An entity must overlap a match of ``anchor``."""

    def __init__(self, text: str, anchor: re.Pattern[str]) -> None:
        matches = list(_TOKEN.finditer(text))
        self.n_tokens = len(matches)
        self.starts, self.ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        token_features = (
            np.array([_token_features(match[0]) for match in matches], np.uint64)
            .reshape(-1, 10)
            .T
        )
        words, shapes, classes, digits, even_luhn, odd_luhn, *indicators = (
            token_features
        )
        space_before = self.starts > np.append(-1, self.ends[:-1])
        is_anchor = np.zeros(self.n_tokens + 1, bool)
        is_anchor[
            np.searchsorted(
                self.ends, [match.start() for match in anchor.finditer(text)], "right"
            )
        ] = True
        self._anchors = _prefix_sums(is_anchor[:-1])
        self._words, self._shapes, self._classes = (
            np.pad(values, 2) for values in (words, shapes, classes + space_before)
        )
        self._digits = _prefix_sums(digits)
        self._spaces = _prefix_sums(space_before)
        self._counts = [_prefix_sums(values) for values in indicators]
        odd_digit_count = self._digits[1:] % 2 == 1
        self._luhn = np.stack(
            [
                _prefix_sums(np.where(odd_digit_count == odd, even_luhn, odd_luhn))
                for odd in (False, True)
            ]
        )
        powers = np.cumprod(np.full(self.n_tokens, _HASH_BASE, np.uint64))
        self._unshift = np.cumprod(
            np.full(self.n_tokens, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        space_after = np.append(space_before, True)[1:]
        self._outlines = [
            (_prefix_sums(mix64(values + space_after) * powers), values)
            for values in (shapes, classes)
        ]

    def segments(self, max_tokens: int) -> Iterator[Segments]:
        """Yield all segments of up to ``max_tokens`` tokens that contain an anchor, in batches of bounded size."""
        for batch_start in range(0, self.n_tokens, _START_BATCH_SIZE):
            starts = np.arange(
                batch_start, min(batch_start + _START_BATCH_SIZE, self.n_tokens)
            ).repeat(max_tokens)
            ends = starts + np.arange(len(starts)) % max_tokens + 1
            valid = (ends <= self.n_tokens) & (
                self._anchors[np.minimum(ends, self.n_tokens)] > self._anchors[starts]
            )
            yield Segments(
                starts[valid], ends[valid], self._features(starts[valid], ends[valid])
            )

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n_digits = np.minimum(self._digits[ends] - self._digits[starts], 25)
        n_words, n_at_signs, n_dots, n_above_255 = (
            np.minimum(sums[ends] - sums[starts], 7) for sums in self._counts
        )
        n_spaces = self._spaces[ends] - self._spaces[starts + 1]
        parity = self._digits[ends] % 2
        passes_luhn = (self._luhn[parity, ends] - self._luhn[parity, starts]) % 10 == 0
        shape_hash, class_hash = (
            (sums[ends - 1] - sums[starts]) * self._unshift[starts] + values[ends - 1]
            for sums, values in self._outlines
        )
        first, last = starts + 2, ends + 1
        templates = [
            (n_at_signs, n_spaces),
            (shape_hash,),
            (class_hash,),
            (n_digits,),
            (n_digits, n_words),
            (n_digits, passes_luhn & (n_digits > 12)),
            (n_words, n_spaces),
            (n_dots, n_above_255),
            (self._words[first],),
            (self._words[last],),
            (self._words[first - 1],),
            (self._words[last + 1],),
            (self._shapes[first], self._classes[first + 1]),
            (self._shapes[last], self._classes[last], self._classes[last - 1]),
            (self._classes[first], self._shapes[first - 1]),
            (self._classes[first], self._classes[first - 1], self._classes[first - 2]),
            (self._shapes[last], self._classes[last + 1]),
            (self._classes[last + 1], self._classes[last + 2]),
        ]
        hashes = np.zeros((len(templates), len(starts)), np.uint64)
        for template_id, (template_hash, components) in enumerate(
            zip(hashes, templates)
        ):
            template_hash += np.uint64(template_id + 1)
            for component in components:
                template_hash[:] = template_hash * np.uint64(_HASH_BASE) + component
        return (mix64(hashes.T) % N_FEATURES).astype(np.int32)


def _token_features(token: str) -> tuple[int, ...]:
    """Return a token's text, shape and class hashes, digit count, Luhn sums, and flags for word, @, . and over 255."""
    word_hash = crc32(token.lower().encode())
    if token.isascii() and token.isdigit():
        is_above_255 = len(token) > 3 or int(token) > 255
        shape = 100 + 2 * min(len(token), 25)
        return (
            word_hash,
            shape,
            2,
            len(token),
            luhn_sum(token),
            luhn_sum(token + "0"),
            0,
            0,
            0,
            is_above_255,
        )
    if token.isalnum():
        shape = 8 if not token.isalpha() else 6 if token[0].isupper() else 4
        return word_hash, shape, 4, 0, 0, 0, 1, 0, 0, 0
    return (
        word_hash,
        2 * word_hash,
        2 * word_hash,
        0,
        0,
        0,
        0,
        token == "@",
        token == ".",
        0,
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, dtype=np.uint64, include_initial=True)
