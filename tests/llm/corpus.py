"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu ne pa ri so tu vé wö".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "hash place size key shard slot range rank score text_hash fingerprint item_id count salt start end length "
    "cuts bloom_word bloom_bits fact_doc_id chosen whole odd.name"
).split()


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"changed{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(docs):
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def append_conflicting_values(rows):
    """Append the values added by ``with_conflicting_columns`` to each row."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]


def id_nulls_last_key(row):
    """Return a sort key that orders rows by ID, nulls last."""
    return row[0] is None, row[0] or 0


LONG_TEXT = generate_text("long", 70_000)

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "One"),
    (905, "İstanbul ǅ 😀 no break \x00 ΣΑΣ"),
    (906, LONG_TEXT),
    (907, generate_text("repeated row", 30)),
    (907, generate_text("repeated row", 30)),
    (908, generate_text("one of an id", 30)),
    (908, generate_text("another of that id", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(2**63), generate_text("least id", 30)),
    (2**63 - 1, generate_text("greatest id", 30)),
]
