"""Tests for the toxicity model. The insults and group names are synthetic test data."""

from __future__ import annotations

from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm import queries
from postflow.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from postflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.compare import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
DATA = SparseRows(
    3,
    np.array([0, 0, 0, 2, 2]),
    np.array([0, 1, 3, 1, 2]),
    np.array([1.0, 0.5, 2.0, 1.0, 0.3]),
)


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(
        rng.normal(size=1), rng.normal(size=4), rng.normal(size=(2, 4))
    )


def test_linear_time_interactions_match_pairwise_sum(machine):
    for row, probability in enumerate(machine.probabilities(DATA)):
        entries = list(
            zip(DATA.features[DATA.rows == row], DATA.values[DATA.rows == row])
        )
        interactions = sum(
            a @ b
            for a, b in combinations([machine.factors[:, i] * x for i, x in entries], 2)
        )
        logit = (
            machine.bias[0]
            + sum(machine.weights[i] * x for i, x in entries)
            + interactions
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(machine):
    labels = np.array([1, 0, 0])

    def log_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(DATA))).mean()

    for params, gradients in zip(
        (machine.bias, machine.weights, machine.factors), machine.slopes(DATA, labels)
    ):
        for index in np.ndindex(params.shape):
            loss_before = log_loss()
            params[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    """Labels follow an XOR pattern: each word is non-toxic in one pair and toxic in the other."""
    pairs = [
        ("vermin zorblians", 1),
        ("vermin cellar", 0),
        ("praise zorblians", 0),
        ("praise cellar", 1),
    ]
    docs = documents(
        spark,
        [(i, f"{i:x}q {pairs[i % 4][0]} {'very' * (i % 3 == 0)}") for i in range(1200)],
    )
    labels = spark.createDataFrame(
        [(i, pairs[i % 4][1]) for i in range(1000)], LABELS_SCHEMA
    )

    def held_out_accuracy(n_factors):
        model = train_toxicity(
            docs, labels, training=TrainingConfig(n_factors=n_factors)
        )
        scores = score_toxicity(docs.where("doc_id >= 1000"), model).collect()
        return np.mean(
            [(score >= 0.7) == pairs[doc_id % 4][1] for doc_id, score in scores]
        )

    assert held_out_accuracy(4) == 1
    assert held_out_accuracy(0) <= 0.75


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    predictions = queries.rate_toxicity(spark, large_dir).toPandas()
    assert predictions.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    held_out = predictions[predictions.held_out].merge(
        queries.read_table(spark, large_dir, "labels").toPandas()
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.85
    assert positive_rate_by_label[0] <= 0.005


def test_balanced_sampling_keeps_false_positive_rate_low(spark, large_dir):
    docs, labels = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels, max_clean_rows=400, max_toxic_rows=400)
    clean_scores = score_toxicity(
        docs.join(labels.where("toxic = 0"), "doc_id"), model
    ).toPandas()
    assert (clean_scores.score >= 0.7).mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs.repartition(3).withColumn("lang", F.lit(None).cast("string")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(
        queries.rate_toxicity(spark, str(tmp_path)),
        queries.rate_toxicity(spark, sample_dir).collect(),
    )


def test_only_toxic_rows_are_dropped(spark):
    train_rows = [
        (i, f"{generate_text(i, 30)} {'snollygoster' * (i % 4 == 0)}")
        for i in range(400)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(400)),
        (0, 1),
        (None, 1),
        (901, None),
        (902, 0),
        (5000, 1),
    ]
    toxic_rows = [
        (None, "You SNOLLYGOSTER!"),
        (908, "snollygoster"),
        (950, f"{LONG_TEXT} snollygoster"),
    ]
    docs = with_conflicting_columns(
        documents(spark, train_rows + toxic_rows + EDGE_CASE_ROWS)
    )
    model = train_toxicity(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_clean_rows=200,
        max_terms=15_000,
    )
    assert_rows(
        drop_toxic(docs, model),
        append_conflicting_values(
            [row for row in train_rows if row[0] % 4] + EDGE_CASE_ROWS
        ),
    )


def test_drop_toxic_evaluates_udf_once_without_shuffle(spark, explained):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan = explained(
        drop_toxic(docs, train_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA)))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_scores_default_to_one_half_without_labels(spark, explained):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = score_toxicity(
        docs, train_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert "Exchange" not in explained(scores)
    assert_rows(scores, [(doc_id, 0.5) for doc_id, _ in EDGE_CASE_ROWS])
