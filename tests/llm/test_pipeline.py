"""Test the corpus pipeline end to end and every corpus query on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from postflow.llm import queries
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)
from tests.llm.plain import (
    get_min_id_row_by_key,
    leaks,
    cluster_by_simhash,
    text_digest,
)

QUERIES = [
    queries.report_secrets,
    queries.report_personal_data,
    queries.group_near_copies,
    queries.pack_documents,
    queries.find_repeated_passages,
    queries.find_benchmark_leaks,
    queries.assign_shards,
    queries.extract_articles,
    queries.group_exact_copies,
    queries.rate_toxicity,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "labels", "benchmark"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_drops_expected_rows(spark, tmp_path):
    # The toxic word is synthetic test data.
    benchmark_text = generate_text("item", 30)
    original = generate_text("original", 3000)
    toxic_word = "snollygoster"
    rows = [
        (i, f"{generate_text(i, 40)} {toxic_word * (i % 4 == 0)}") for i in range(200)
    ]
    rows += [
        (300, original),
        (301, original.replace(" ", "\n")),
        (302, replace_words(original, 7)),
        (303, f"so {benchmark_text} ends"),
    ]
    rows += EDGE_CASE_ROWS
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, [(1, benchmark_text)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    reference_filters = {
        "toxicity": lambda rows: [
            row for row in rows if toxic_word not in (row[1] or "")
        ],
        "exact_dedup": lambda rows: list(
            get_min_id_row_by_key(
                rows, [text_digest(text) for _, text in rows]
            ).values()
        ),
        "near_dedup": lambda rows: list(
            get_min_id_row_by_key(rows, cluster_by_simhash(rows)).values()
        ),
        "decontamination": lambda rows: [
            row for row in rows if not leaks([row], [(1, benchmark_text)])
        ],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(reference_filters)
    docs = with_conflicting_columns(documents(spark, rows))
    for name, stage in filter_stages:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs, n_before, rows = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            len(rows),
            reference_filters[name](rows),
        )
        assert len(rows) < n_before
        assert_rows(docs, append_conflicting_values(rows))
    assert_rows(
        packing_stage(spark, docs, str(tmp_path)).where("piece = 0").select("doc_id"),
        [row[:1] for row in rows],
    )
