"""Detect credentials with regex rules, and random strings of any format by their low characters-per-token ratio.

A BPE vocabulary encodes words and names at three or more characters per token. It has no merges for random strings,
which need a token for every one or two characters. Digests and identifiers are also random but are not secrets, so
their known formats are excluded before the ratio check.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from postflow.llm.batches import BatchResult, map_texts
from postflow.llm.spans import SPANS_TYPE, Rule, Span, find_matching_spans

_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII),
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    Rule("hex", re.compile(r"[0-9a-f][0-9a-f]{23,}")),
)
RANDOM_KIND = "random"

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ENCODE_CHUNK_CHARS = 1024

_NON_SECRET_FORMATS = re.compile(
    r"""
    [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}  # MD5 and SHA digests
    | (?:md5|sha\d+)-.*                                       # integrity attributes and lock files
    | [0-7][0-9a-hjkmnp-tv-z]{25}                             # ULIDs
    | [a-z]{0,4}[0-9+/_t-]*z?                                 # numbers, dates and serial numbers
    | .*?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}.*        # UUIDs, also within paths and names
    """,
    re.IGNORECASE | re.VERBOSE,
)
_NAME_PART = re.compile(r"(?:[A-Z]?[a-z]{0,15}|[A-Z]{1,15})[0-9]{0,15}")
_DIGEST_LABEL = re.compile(
    r"(?:md5|sha-?\d+|checksum|digest|commit|etag|fingerprint|base64)\W{1,4}$",
    re.IGNORECASE,
)
_LABEL_LOOKBACK_CHARS = 16


def scan_secrets(
    docs: DataFrame,
    ranks_file: str,
    min_length: int = 20,
    max_characters_per_token: float = 1.6,
) -> DataFrame:
    """Scan each row for secrets and return ``doc_id``, ``rule_spans`` (matches of ``RULES``) and ``random_spans``.

    Random spans are runs of at least ``min_length`` base64 or base64url characters that average at most
    ``max_characters_per_token``. ``ranks_file`` is a tiktoken vocabulary, read on the driver. A rule span covers the
    full match, and the two lists may overlap. Null and empty texts have no spans, duplicate rows are each scanned, and
    null ids are preserved. No shuffle is needed.
    """
    encoding = docs.sparkSession.sparkContext.broadcast(_load_encoding(ranks_file))
    candidate_pattern = re.compile(
        f"{_KEY_CHARACTER}{_KEY_CHARACTER}{{{min_length - 1},}}={{0,2}}"
    )

    def find_random_spans(text: str) -> Iterator[Span]:
        for match in candidate_pattern.finditer(text):
            if (
                not _is_digest_or_identifier(match)
                and _characters_per_token(encoding.value, match[0])
                <= max_characters_per_token
            ):
                yield Span(RANDOM_KIND, *match.span())

    def scan_batch(texts: pa.Array) -> BatchResult:
        strings = texts.to_pylist()
        return None, [
            [find_matching_spans(RULES, text) for text in strings],
            [list(find_random_spans(text)) for text in strings],
        ]

    return map_texts(
        docs.select("doc_id", "text"),
        scan_batch,
        f"rule_spans {SPANS_TYPE}, random_spans {SPANS_TYPE}",
    )


def _is_digest_or_identifier(match: re.Match[str]) -> bool:
    """Return whether a candidate follows a digest label, consists of plain names or has a known non-secret format."""
    label_match = _DIGEST_LABEL.search(
        match.string, max(0, match.start() - _LABEL_LOOKBACK_CHARS), match.start()
    )
    is_plain_name = all(map(_NAME_PART.fullmatch, re.split("[+/_=-]", match[0])))
    return bool(label_match or is_plain_name or _NON_SECRET_FORMATS.fullmatch(match[0]))


def _characters_per_token(encoding: tiktoken.Encoding, candidate: str) -> float:
    """Return the mean characters per token. Long strings are encoded in chunks because BPE takes superlinear time."""
    chunks = (
        candidate[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(candidate), _ENCODE_CHUNK_CHARS)
    )
    return len(candidate) / sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )


def _load_encoding(ranks_file: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(ranks_file).name,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
