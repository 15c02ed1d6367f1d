"""Tests for compact windows and the duplicate passage detection built on them."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow.llm import queries
from postflow.llm.batches import WordOffsets, is_not_space
from postflow.llm.bloom import build_bloom_filter
from postflow.llm.compact_windows import (
    Shingles,
    SimilarityConfig,
    window_starts,
    windows,
)
from postflow.llm.documents import select_keyed_texts
from postflow.llm.facing_runs import find_near_duplicate_spans
from postflow.llm.passages import (
    _find_repetitive_duplicates,
    remove_duplicate_passages,
    find_duplicate_passages,
)
from postflow.session import ensure_checkpoint_dir
from tests.compare import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 120)


def embed_passage(seed, passage):
    return f"{generate_text(f'before {seed}', 70 + seed % 9)} first{seed} {passage} last{seed} {generate_text(f'after {seed}', 60)}"


def find_passage_texts(spark, rows):
    texts = dict(rows)
    passages_by_doc = defaultdict(list)
    for row in sorted(find_duplicate_passages(documents(spark, rows)).collect()):
        passages_by_doc[row.doc_id].append(
            (texts[row.doc_id][row.start : row.end], row.source_ids)
        )
    return passages_by_doc


def runs(text, n_words):
    """Return each lowercased word n-gram with its start and end character offsets."""
    words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
    lowercased = [word[0].lower() for word in words]
    return [
        (
            tuple(lowercased[i : i + n_words]),
            words[i].start(),
            words[i + n_words - 1].end(),
        )
        for i in range(len(words) - n_words + 1)
    ]


def find_near_duplicate_ids(rows):
    """Find by brute force the IDs of documents with a 50-word run that has a near-duplicate in an earlier document."""
    runs_by_shingle = defaultdict(list)
    duplicate_ids = set()
    for doc_id, text in sorted(rows):
        shingles = [" ".join(shingle) for shingle, *_ in runs(text, 5)]
        doc_runs = [frozenset(shingles[i : i + 46]) for i in range(len(shingles) - 45)]
        for run in doc_runs:
            if (
                doc_id in duplicate_ids
                or sum(shingle in runs_by_shingle for shingle in run) / len(run) < 0.8
            ):
                continue
            candidates = {
                candidate
                for shingle in run
                for candidate in runs_by_shingle.get(shingle, ())
            }
            if any(
                len(run & candidate) / len(run | candidate) >= 0.8
                for candidate in candidates
            ):
                duplicate_ids.add(doc_id)
        for i, shingle in enumerate(shingles):
            runs_by_shingle[shingle] += doc_runs[max(0, i - 45) : i + 1]
    return duplicate_ids


@pytest.mark.parametrize("n_values", [3, 2**32])
def test_runs_in_same_window_share_minimum_priority(n_values):
    priorities = (
        np.random.default_rng(1).integers(n_values, size=3000).astype(np.uint32)
    )
    lower_bounds = np.array([0, 20, 100])
    upper_bounds = np.array([20, 90, 3000])
    starts = window_starts(priorities, lower_bounds, upper_bounds, 20)
    assert set(lower_bounds) <= set(starts)
    assert len(starts) < 3000 * 2.3 / 21
    for run_start in (
        start
        for low, high in zip(lower_bounds, upper_bounds)
        for start in range(low, high - 19)
    ):
        window_start = starts[np.searchsorted(starts, run_start, "right") - 1]
        assert (
            priorities[run_start : run_start + 20].min()
            == priorities[window_start : window_start + 20].min()
        )


def test_windows_are_independent_of_other_texts_in_batch():
    text = f"{PASSAGE} {'to and fro ' * 5000} {PASSAGE}"
    _, single = windows(pa.array([text]), SimilarityConfig())
    text_indices, batched = windows(
        pa.array([generate_text(1, 333), "", text, "short"]), SimilarityConfig()
    )
    assert len(single[0]) < 300
    assert [column[text_indices == 2].tolist() for column in batched] == [
        column.tolist() for column in single
    ]


def test_finds_only_exact_and_near_duplicates(spark):
    min_length_passage = generate_text("fifty", 50)
    short_passage = generate_text("shorter", 49)
    words = PASSAGE.split()
    with_insertion = " ".join([*words[:60], "inserted", *words[60:]])
    duplicates = {
        2: PASSAGE,
        3: PASSAGE.upper().replace(" ", "\n"),
        4: replace_words(PASSAGE, 40, 80),
        5: with_insertion,
    }
    others = {
        1: PASSAGE,
        6: replace_words(PASSAGE, *range(0, 120, 12)),
        10: min_length_passage,
        11: min_length_passage,
        20: short_passage,
        21: short_passage,
    }
    rows = [
        (doc_id, embed_passage(doc_id, passage))
        for doc_id, passage in (duplicates | others).items()
    ]
    rows += [
        (30, f"{generate_text('own', 80)} {generate_text('own', 80)}"),
        (31, "again " * 900),
        (32, "again " * 900),
    ]
    expected = {doc_id: [(passage, [1])] for doc_id, passage in duplicates.items()}
    actual = find_passage_texts(spark, rows)
    assert {
        doc_id: [(text, source_ids[:1]) for text, source_ids in passages]
        for doc_id, passages in actual.items()
    } == expected | {
        11: [(min_length_passage, [10])],
        32: [(("again " * 900).strip(), [31])],
    }


def test_finds_every_duplicate_of_frequent_passage(spark):
    actual = find_passage_texts(
        spark, [(i, embed_passage(i, PASSAGE)) for i in range(300)]
    )
    assert sorted(actual) == list(range(1, 300))
    assert all(
        [text for text, _ in passages] == [PASSAGE] for passages in actual.values()
    )


def test_finds_duplicate_when_all_shingles_occur_in_earlier_fragments(spark):
    words = PASSAGE.split()[:60]
    fragment_rows = [
        (i, embed_passage(i, " ".join(words[i : i + 12]))) for i in range(49)
    ]
    actual = find_passage_texts(
        spark,
        [*fragment_rows, *((i, embed_passage(i, " ".join(words))) for i in (100, 101))],
    )
    assert actual == {101: [(" ".join(words), [100])]}


def test_earlier_fragment_does_not_mask_exact_duplicates(spark):
    rows, expected = [], {}
    for seed in range(100):
        passage, base_id = generate_text(f"whole {seed}", 55), 10 * seed
        fragment = " ".join(passage.split()[: 45 + seed % 5])
        rows += [
            (base_id + i, embed_passage(base_id + i, text))
            for i, text in enumerate([fragment, passage, passage, passage])
        ]
        expected |= {base_id + 2: [passage], base_id + 3: [passage]}
    assert {
        doc_id: [text for text, _ in passages]
        for doc_id, passages in find_passage_texts(spark, rows).items()
    } == expected


def test_finds_source_among_many_prefix_and_suffix_fragments(spark):
    rows, expected = [], {}
    for seed in range(5):
        words, base_id = generate_text(f"whole {seed}", 50).split(), 1000 * seed
        parts = [*[words[:49], words[1:]] * 60, words, words]
        rows += [
            (base_id + i, embed_passage(base_id + i, " ".join(part)))
            for i, part in enumerate(parts)
        ]
        expected[base_id + 121] = [(" ".join(words), [base_id + 120])]
    assert find_passage_texts(spark, rows) == expected


def test_earlier_fragments_do_not_mask_near_duplicate(spark):
    fragment_rows, passage_rows, expected = [], [], {}
    for seed in range(200):
        passage, base_id = generate_text(f"lines {seed}", 60), 10 * seed
        lines = [" ".join(passage.split()[i : i + 20]) for i in (0, 20, 40)]
        fragment_rows += [
            (base_id + i, embed_passage(base_id + i, line))
            for i, line in enumerate(lines)
        ]
        passage_rows += [
            (base_id + i, embed_passage(base_id + i, text))
            for i, text in enumerate([passage, replace_words(passage, 30)], 3)
        ]
        expected[base_id + 4] = [(replace_words(passage, 30), [base_id + 3])]
    actual = find_passage_texts(spark, fragment_rows + passage_rows)
    assert set(actual) == find_near_duplicate_ids(fragment_rows + passage_rows)
    assert actual == expected


def test_repeated_word_span_extends_beyond_source_length(spark):
    repeated_texts = {
        doc_id: " ".join(["echo"] * n_words)
        for doc_id, n_words in enumerate([49, 50, 400])
    }
    actual = find_passage_texts(
        spark,
        [
            (doc_id, embed_passage(doc_id, text))
            for doc_id, text in repeated_texts.items()
        ],
    )
    assert actual == {2: [(repeated_texts[2], [1])]}


def test_repeated_phrase_yields_single_span(spark):
    repeated_text = " ".join(["to and fro"] * 200)
    texts_df = select_keyed_texts(
        documents(spark, [(i, repeated_text) for i in range(30)])
    )
    spans_df = _find_repetitive_duplicates(
        texts_df.withColumns({"start": F.lit(0), "end": F.lit(len(repeated_text))}),
        SimilarityConfig(),
    )
    assert_rows(
        spans_df.select("doc_id", "source_id", "start", "end"),
        [(i, 0, 0, len(repeated_text)) for i in range(1, 30)],
    )


def test_masked_source_search_checkpoints_fewer_rows_than_input_words(spark):
    rows = []
    for seed in range(40):
        words = generate_text(f"whole {seed}", 50).split()
        parts = [words[:49], words[1:], words, words]
        rows += [
            (4 * seed + i, f"first{i} {' '.join(part)} last{i}")
            for i, part in enumerate(parts)
        ]
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.glob("*/*.parquet"))
    assert sorted(find_passage_texts(spark, rows)) == list(range(3, 160, 4))
    n_checkpointed = sum(
        pq.read_metadata(file).num_rows
        for file in set(checkpoint_dir.glob("*/*.parquet")) - existing_files
    )
    assert 0 < n_checkpointed < sum(len(text.split()) for _, text in rows)


def reference_near_spans(words, source_words, offset, rule):
    """Set-based reference for ``find_near_duplicate_spans``, for non-identical lists of single-character words."""
    width = rule.run_shingles
    n_skipped = max(0, -offset)
    doc_shingles, source_shingles = (
        list(zip(side, side[1:]))
        for side in (words[n_skipped:], source_words[max(0, offset) :])
    )
    merged_spans = []
    for i in range(min(len(doc_shingles), len(source_shingles)) - width + 1):
        left = set(doc_shingles[i : i + width])
        right = set(source_shingles[i : i + width])
        if (similarity := len(left & right) / len(left | right)) >= rule.threshold:
            if not merged_spans or i > merged_spans[-1][1]:
                merged_spans.append([i, i, similarity])
            merged_spans[-1][1:] = i + width, min(similarity, merged_spans[-1][2])
    for start, end, similarity in merged_spans:
        shared_positions = [
            n_skipped + i
            for i in range(start, end)
            if doc_shingles[i] in source_shingles[start:end]
        ]
        if shared_positions[-1] - shared_positions[0] + 1 >= width:
            yield 2 * shared_positions[0], 2 * shared_positions[-1] + 3, similarity


def test_near_duplicate_spans_match_set_based_reference():
    rule = SimilarityConfig(run_words=9, shingle_words=2, threshold=0.6)
    rng = random.Random(1)
    pairs = []
    for _ in range(500):
        words = rng.choices("abcdéfgh😀"[: rng.randint(1, 9)], k=rng.randint(0, 80))
        source_words = [word if rng.random() < 0.9 else "x" for word in words]
        offset = rng.randint(-3, 3)
        pairs.append(
            (words, ["z"] * offset + source_words[max(0, -offset) :] + ["y"], offset)
        )
    *sides, offsets = zip(*pairs)
    actual = find_near_duplicate_spans(
        *(pa.array(map(" ".join, side)) for side in sides), np.array(offsets), rule
    )
    expected = [
        (i, *span)
        for i, pair in enumerate(pairs)
        for span in reference_near_spans(*pair, rule)
    ]
    assert list(zip(*actual)) == expected != []


def test_hashes_unicode_and_long_words_without_truncation():
    texts = pa.array(
        ["", f"  wö 漢字 😀\x00{' ' * 200}{'a' * 300}b {'a' * 300}c\n", " ", "wö"]
    )
    actual = Shingles(texts, SimilarityConfig()).words
    expected = WordOffsets(texts, is_not_space)
    assert actual.hashes.tolist() == expected.hashes().tolist()
    assert (actual.starts.tolist(), actual.ends.tolist()) == (
        expected.starts.tolist(),
        expected.ends.tolist(),
    )


def test_bloom_filter_gives_same_result_for_arrays_and_dataframes(spark):
    df = spark.range(20_000).withColumn("hash", F.xxhash64("id"))
    bloom = build_bloom_filter(df.where("id < 500"), F.col("hash"), max_words=64)
    hashes = df.toArrow()["hash"].to_numpy()
    candidates_df, _ = bloom.split(df, F.col("hash"))
    assert set(hashes[bloom.for_arrays()(hashes)]) == {
        row.hash for row in candidates_df.collect()
    }


def test_passage_removal_preserves_first_occurrences_and_edge_case_rows(spark):
    tail = " ".join(LONG_TEXT.split()[-80:])
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (1, PASSAGE),
        (None, PASSAGE),
        (1002, "another text of that id"),
    ]
    duplicate_rows = [
        (1000, f"😀 İ {PASSAGE} and {tail} end"),
        (1001, PASSAGE),
        (1001, PASSAGE),
        (1002, PASSAGE),
    ]
    deduplicated_df = remove_duplicate_passages(
        with_conflicting_columns(documents(spark, unchanged_rows + duplicate_rows))
    )
    assert_rows(
        deduplicated_df,
        append_conflicting_values(
            [
                *unchanged_rows,
                (1000, "😀 İ  and  end"),
                (1001, ""),
                (1001, ""),
                (1002, ""),
            ]
        ),
    )


def test_query_covers_all_exact_duplicates_and_only_similar_text(
    spark, sample_dir, sample
):
    texts = dict(sample)
    spans_by_doc = defaultdict(list)
    for row in queries.find_repeated_passages(spark, sample_dir).collect():
        spans_by_doc[row.doc_id].append((row.start, row.end))
        passage_shingles = {
            shingle for shingle, *_ in runs(texts[row.doc_id][row.start : row.end], 5)
        }
        source_shingles = {
            shingle
            for source_id in row.source_ids
            for shingle, *_ in runs(texts[source_id], 5)
        }
        assert max(row.source_ids) < row.doc_id
        assert len(passage_shingles & source_shingles) >= 0.8 * len(passage_shingles)
    first_seen, n_duplicates = {}, 0
    for doc_id, text in sorted(sample):
        for run, start, end in runs(text, 50):
            if first_seen.setdefault(hash(run), doc_id) != doc_id:
                n_duplicates += 1
                assert any(
                    span_start <= start and end <= span_end
                    for span_start, span_end in spans_by_doc[doc_id]
                ), (doc_id, start)
    assert n_duplicates
