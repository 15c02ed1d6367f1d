"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.llm.corpus import id_nulls_last_key


def text_digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def get_min_id_row_by_key(rows, keys):
    """Return the row with the smallest ID for each key, where ``keys[i]`` is the key of ``rows[i]``."""
    row_by_key = {}
    for row, key in sorted(
        zip(rows, keys), key=lambda pair: id_nulls_last_key(pair[0])
    ):
        row_by_key.setdefault(key, row)
    return row_by_key


def compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits))
        or "0",
        2,
    )


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_simhash(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    component_ids = find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 4)
    )
    return [component_ids[fingerprint] for fingerprint in fingerprints]


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def leaks(rows, items):
    item_shingles = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    doc_shingles = [(doc_id, extract_shingles(text)) for doc_id, text in set(rows)]
    overlaps = [
        (doc_id, item_id, len(doc & item), len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if item
    ]
    return [(*row, row[2] / row[3]) for row in overlaps if row[2] / row[3] >= 0.8]


def build_span_report(doc_id, spans, kinds):
    """Return the document ID, the span count per kind and a digest of the spans, which must already be sorted."""
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()
