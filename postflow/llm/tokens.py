"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from postflow.llm.batches import BatchResult, map_texts

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 2**21
_MAX_CACHED_WORDS = 1_200_000
_WORD_BATCH_SIZE = 256
_SEPARATOR = "\x01"
_PROBE_TEXT = " Two  words,\tit's\n\nThe end. 42 é.\r\nx.y "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, falling back to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of ``max_length``. Only the last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the ``ids`` as little-endian unsigned 32-bit integers.
    A null or empty text yields one chunk containing only ``eos_id``. Duplicate rows each produce their own chunks,
    and a null ``doc_id`` stays null. The tokenizer file is read on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_word if _supports_word_encoding(tokenizer) else _encode_full_texts
    )
    # A worker process reuses its copy of a broadcast variable, so the word cache persists across tasks.
    broadcast_coder = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(tokenizer=tokenizer, memo=None)
    )

    def tokenize_batch(texts: pa.Array) -> BatchResult:
        # Each task has a single core, so the tokenizer's own threads would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _split_into_chunks(
            encode(broadcast_coder.value, texts), max_length, eos_id
        )

    chunk_schema = "piece int, start bigint, length bigint, ids binary"
    return map_texts(
        docs.select("doc_id", "text"), tokenize_batch, chunk_schema, _SLICE_BYTES
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer ignores whitespace and case, so that encoding word by word gives the same ids."""
    coder = SimpleNamespace(tokenizer=tokenizer, memo=None)
    probe = pa.array([_PROBE_TEXT])
    return _encode_by_word(coder, probe) == _encode_full_texts(coder, probe)


def _encode_full_texts(coder: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    return _tokenize_individually(coder.tokenizer, texts.to_pylist())


def _encode_by_word(coder: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Encode texts word by word, tokenizing only the distinct words missing from the worker's cache."""
    coder.memo = coder.memo or _WordTokenCache()
    word_lists = pc.ascii_split_whitespace(_folded(texts))
    dict_encoded = word_lists.flatten().dictionary_encode()
    words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    keys = np.frombuffer(
        b"".join(map(xxh3_128_digest, map(str.encode, words))), np.uint64
    ).reshape(-1, 2)
    is_cached, cached_ids = coder.memo.recall(keys)
    new_ids = pa.chunked_array(
        _tokenize_batched(coder.tokenizer, words[~is_cached]), _TOKEN_IDS_TYPE
    ).combine_chunks()
    coder.memo.remember(keys[~is_cached], new_ids)
    positions = (
        np.where(
            is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
        )
        - 1
    )
    ids_by_word = pa.concat_arrays([cached_ids, new_ids]).take(
        positions[dict_encoded.indices.to_numpy()]
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
    )


def _folded(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and add a space before commas and periods, reducing distinct words by a third.

    Both apply only next to a lowercase ASCII letter, where they cannot affect Unicode normalization.
    """
    padded = pc.binary_join_element_wise("", texts, "", " ")
    offsets = np.cumulative_sum(
        pc.binary_length(padded).to_numpy(), include_initial=True
    )
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]).copy()
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    upper_indices = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    data[
        upper_indices[
            is_lower[upper_indices + 1] & np.isin(data[upper_indices - 1], list(b" \n"))
        ]
    ] += ord("a") - ord("A")
    punct_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    punct_indices = punct_indices[is_lower[punct_indices - 1]]
    buffers = (offsets + np.searchsorted(punct_indices, offsets)).astype(
        np.int32
    ), np.insert(data, punct_indices, ord(" "))
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class _WordTokenCache:
    """A fixed-capacity cache of token ids, keyed by 128-bit word hash, with no eviction.

    It keeps the first words seen, which include all the frequent ones. Each half of a hash selects a slot that may
    point to the word's entry.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(3 * _MAX_CACHED_WORDS, np.int32)
        self._keys = np.zeros((_MAX_CACHED_WORDS, 2), np.uint64)
        self._offsets = np.zeros(_MAX_CACHED_WORDS + 1, np.int32)
        self._ids = np.zeros(5 * _MAX_CACHED_WORDS, np.uint32)
        self._n_entries = 1

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of cache hits and the token ids for those hits."""
        entries = self._slots[keys % len(self._slots)]
        matches = (entries * (self._keys[entries] == keys[:, None]).all(axis=2)).max(
            axis=1
        )
        cached_ids = pa.ListArray.from_arrays(
            self._offsets[: self._n_entries + 1], self._ids
        )
        return matches > 0, cached_ids.take(matches[matches > 0])

    def remember(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        """Add the words to the cache, but only if all of them fit."""
        entries = self._n_entries + np.arange(len(keys))
        offset = self._offsets[self._n_entries]
        values = ids.flatten()
        if self._n_entries + len(keys) <= len(self._keys) and offset + len(
            values
        ) <= len(self._ids):
            first_slot, second_slot = (keys % len(self._slots)).T
            self._slots[
                np.where(self._slots[first_slot] == 0, first_slot, second_slot)
            ] = entries
            self._keys[entries], self._offsets[entries + 1] = keys, offset + np.cumsum(
                ids.value_lengths()
            )
            self._ids[offset : offset + len(values)] = values
            self._n_entries += len(keys)


def _tokenize_batched(
    tokenizer: Tokenizer, words: Sequence[str]
) -> Iterator[pa.ListArray]:
    """Tokenize words joined by a separator, then split at its token id, to amortize the per-call overhead."""
    separator_ids = _ids(tokenizer, _SEPARATOR)
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = words[start : start + _WORD_BATCH_SIZE]
        ids = _ids(tokenizer, f" {_SEPARATOR} ".join(["", *batch, ""]))
        split_indices = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else ()
        )
        if len(split_indices) == len(batch) + 1:
            yield pa.ListArray.from_arrays(
                split_indices - np.arange(len(split_indices)),
                np.delete(ids, split_indices),
            )
        else:
            yield _tokenize_individually(tokenizer, batch)


def _tokenize_individually(
    tokenizer: Tokenizer, strings: Sequence[str]
) -> pa.ListArray:
    return pa.array([_ids(tokenizer, string) for string in strings], _TOKEN_IDS_TYPE)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _split_into_chunks(
    encoded: pa.ListArray, max_length: int, eos_id: int
) -> BatchResult:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    n_chunks = -(-token_counts // max_length)
    row_indices = np.repeat(np.arange(len(token_counts)), n_chunks)
    chunk_indices = np.arange(len(row_indices)) - np.repeat(
        np.cumsum(n_chunks) - n_chunks, n_chunks
    )
    lengths = np.minimum(
        token_counts[row_indices] - chunk_indices * max_length, max_length
    )
    chunk_bytes = [chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])]
    return row_indices, [
        chunk_indices,
        chunk_indices * max_length,
        lengths,
        chunk_bytes,
    ]
