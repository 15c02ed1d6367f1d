"""Score texts for toxicity with a factorization machine over hashed terms.

Linear weights can only learn that an insult is toxic and a group's name is not. The latent factors also capture
pairwise term interactions. A text's terms are its distinct lowercased words and their stems, which generalize across
spelling variants. A score depends only on the text.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import factorization
from postflow.llm.batches import (
    BatchResult,
    WordOffsets,
    is_alphanumeric,
    differs_from_previous,
    map_texts,
    measure_texts,
)
from postflow.llm.documents import deterministic_uniform
from postflow.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from postflow.operators.lineage import materialize_parquet_with_metrics

THRESHOLD = 0.7
_HASH_BITS = 31
_STEM_LENGTHS = (4, 6)
_G_TEST_CRITICAL_VALUE = 10.83
_COMMON_TERM_FRACTION = 0.02


@dataclass(frozen=True)
class Lexicon:
    """The model's vocabulary: sorted ``terms`` and their feature values, ``strengths``.

    A term significantly associated with the label has the same value regardless of text length. Its strength grows
    with how far it raises the toxic rate from the sample's base rate towards 1. Terms that are only common have
    strength 0 here. They may still matter in interactions, and are jointly L2-normalized within each text.
    """

    terms: np.ndarray
    strengths: np.ndarray

    def rows(
        self, n_texts: int, row_indices: np.ndarray, terms: np.ndarray
    ) -> SparseRows:
        """Build the sparse feature matrix from each text's distinct terms."""
        features = np.searchsorted(self.terms, terms).astype(np.int32)
        in_lexicon = np.append(self.terms, np.int32(-1))[features] == terms
        row_indices = row_indices[in_lexicon]
        features = features[in_lexicon]
        values = self.strengths[features]
        is_common = values == 0
        values[is_common] = (
            np.bincount(row_indices[is_common])[row_indices[is_common]] ** -0.5
        )
        return SparseRows(n_texts, row_indices, features, values)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier, whose size is bounded by the size of the training sample."""

    lexicon: Lexicon
    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_clean_rows: int = 12_000,
    max_toxic_rows: int = 3_000,
    max_terms: int = 10_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a sample of the documents labeled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The sample has at most ``max_clean_rows`` clean and ``max_toxic_rows`` toxic ids. If their texts exceed
    ``max_terms`` terms in total, whole rows are randomly dropped until about that many remain. Duplicate texts count
    once. Null labels and ids are ignored, and a model trained without labels scores every text 0.5.
    """
    examples = _sample_training_examples(
        docs, labels, (max_clean_rows, max_toxic_rows), max_terms
    )
    targets = examples["toxic"].to_numpy()
    term_lists = examples["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(term_lists), dtype=np.int32),
        term_lists.value_lengths().to_numpy(),
    )
    lexicon = _build_lexicon(
        terms, targets.astype(bool)[row_indices], len(targets), targets.sum()
    )
    features = lexicon.rows(len(targets), row_indices, terms)
    return ToxicityModel(
        lexicon, factorization.fit(features, targets, len(lexicon.terms), training)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, computed on the full text.

    Null and empty texts get the score of a text without terms, duplicate rows are each scored, and null ids stay null.
    No shuffle is required.
    """
    return docs.select("doc_id", _score_column(docs.sparkSession, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns.

    Each row is scored on its own text as it is read, so no join or shuffle is needed, however many rows are dropped.
    """
    return docs.where(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(astuple(model))

    def predict_proba(texts: pa.Array) -> np.ndarray:
        lexicon = Lexicon(*broadcast_model.value[0])
        machine = FactorizationMachine(*broadcast_model.value[1])
        return machine.probabilities(
            lexicon.rows(len(texts), *_extract_hashed_terms(texts))
        )

    return measure_texts(spark, predict_proba)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: tuple[int, int], max_terms: int
) -> pa.Table:
    """Collect the training sample. Ids are sampled first, so only their texts are tokenized and no text is shuffled."""
    matched_labels = labels.select("doc_id", F.col("toxic").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    clean, toxic = (
        matched_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(n)
        for label, n in enumerate(max_rows)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    examples = map_texts(
        sample.select(deterministic_uniform("text").alias("draw"), "toxic", "text"),
        _extract_term_lists,
        "terms array<int>",
    )
    examples, metrics = materialize_parquet_with_metrics(
        examples.distinct(), n_terms=F.zeroifnull(F.sum(F.size("terms")))
    )
    downsampled = examples.where(F.col("draw") * metrics["n_terms"] < max_terms)
    return downsampled.toArrow().sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    )


def _build_lexicon(
    terms: np.ndarray, in_toxic_text: np.ndarray, n_texts: int, n_toxic: int
) -> Lexicon:
    """Select the common terms, and those significantly more frequent in toxic texts (G-test at the 0.1% level)."""
    unique_terms, doc_freq = np.unique(terms, return_counts=True)
    toxic_freq = np.diff(
        np.searchsorted(np.sort(terms[in_toxic_text]), unique_terms, "right"), prepend=0
    )
    cells = [
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_texts - n_toxic - doc_freq + toxic_freq,
    ]
    marginals = [doc_freq, n_texts - doc_freq, n_toxic, n_texts - n_toxic]
    g_statistic = 2 * (
        sum(map(_n_log_n, [*cells, n_texts])) - sum(map(_n_log_n, marginals))
    )
    is_significant = (g_statistic >= _G_TEST_CRITICAL_VALUE) & (
        toxic_freq * n_texts > doc_freq * n_toxic
    )
    is_selected = is_significant | (doc_freq >= max(2, _COMMON_TERM_FRACTION * n_texts))
    gain = (toxic_freq * n_texts - doc_freq * n_toxic) / (
        (doc_freq + 2) * max(n_texts - n_toxic, 1)
    )
    strengths = np.where(is_significant, gain**2, 0)
    return Lexicon(unique_terms[is_selected], strengths[is_selected].astype(np.float32))


def _n_log_n(n: np.ndarray | int) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def _extract_hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, term hash) pairs as two parallel arrays."""
    words = WordOffsets(pc.utf8_lower(texts), is_alphanumeric)
    row_bits = words.owners.astype(np.uint64) << _HASH_BITS
    pairs = [row_bits | words.hashes() >> 64 - _HASH_BITS]
    pairs += [
        (row_bits | ~words.hashes(n) >> 64 - _HASH_BITS)[words.lengths >= n]
        for n in _STEM_LENGTHS
    ]
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[differs_from_previous(pairs)]
    return (pairs >> _HASH_BITS).astype(np.intp), (pairs & 2**_HASH_BITS - 1).astype(
        np.int32
    )


def _extract_term_lists(texts: pa.Array) -> BatchResult:
    row_indices, terms = _extract_hashed_terms(texts)
    return None, [
        np.split(terms, np.searchsorted(row_indices, np.arange(1, len(texts))))
    ]
