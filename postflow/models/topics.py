"""Cluster stored posts into topics without labels, to suggest new filter rules for the feed.

Posts are too short to mix topics, so the model is a mixture of unigrams, with one topic per post (Nigam et
al., 2000); k-means over such sparse vectors does little better than chance. The model is a table with one row per
``word`` and its ``counts`` by topic, so vocabulary size is unbounded. It is fitted by expectation maximization (EM),
with one join and two aggregations per iteration. Only topic-level statistics are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import words
from postflow.operators.joins import fits_broadcast, skew_aware_join, repeated_lookup
from postflow.operators.keyed import top_n_per_key
from postflow.operators.lineage import materialize_with_metrics
from postflow.schemas import ROW_KEY

DEFAULT_MAX_TOPICS = 12
MIN_DOC_FREQUENCY = 3
MAX_DOC_FRACTION = 0.2
WORDS_PER_TOPIC = 10
WORDS_PER_RULE = 5

_SMOOTHING = 0.5
_INITIAL_INVERSE_TEMPERATURE = 0.4
_MERGE_CORRELATION_THRESHOLD = 0.3
_MODEL_SCHEMA = "word string, counts array<double>"


class TopicModel:
    """A checkpointed table of ``word`` and ``counts``, with its vocabulary size and total count per topic."""

    def __init__(self, table: DataFrame, n_topics: int) -> None:
        self.topics = range(n_topics)
        totals = F.array(
            *(F.zeroifnull(F.sum(_word_count_in_topic(topic))) for topic in self.topics)
        )
        self.table, metrics = materialize_with_metrics(
            table, n_words=F.count("*"), totals=totals
        )
        self.n_words = metrics["n_words"]
        self.totals = metrics["totals"]

    def share(self, topic: int) -> Column:
        """Return the smoothed probability of a word given the topic."""
        return (_word_count_in_topic(topic) + _SMOOTHING) / (
            self.totals[topic] + _SMOOTHING * max(self.n_words, 1)
        )

    def log_shares(self, inverse_temperature: float = 1.0) -> DataFrame:
        """Return each ``word`` with one temperature-scaled log probability column per topic, named by topic index."""
        return self.table.select(
            "word",
            *(
                (F.log(self.share(t)) * inverse_temperature).alias(str(t))
                for t in self.topics
            ),
        )

    def typical_words(self) -> DataFrame:
        """Return the ``typical`` words per ``topic``: those that are both frequent and overrepresented in it."""
        corpus_prob = (sum(map(_word_count_in_topic, self.topics)) + _SMOOTHING) / (
            sum(self.totals) + _SMOOTHING * max(self.n_words, 1)
        )
        weights = F.array(
            *(
                self.share(topic) * F.log(self.share(topic) / corpus_prob)
                for topic in self.topics
            )
        )
        weighted = self.table.select(
            "word", F.posexplode(weights).alias("topic", "weight")
        )
        top_words = top_n_per_key(
            weighted, ["topic"], [F.desc("weight"), "word"], WORDS_PER_TOPIC
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))
        return top_words.groupBy("topic").agg(sorted_words["word"].alias("typical"))


def discover_topics(
    wide_rows: DataFrame, model_path: str, max_topics: int = DEFAULT_MAX_TOPICS
) -> DataFrame:
    """Fit and save a model, and return each topic's post count, top words and a filter rule built from them.

    Posts with the same words are deduplicated for training, so a viral post doesn't form its own topic. Posts whose
    words are all too rare or too common to distinguish topics are counted in a row whose ``topic`` is null.
    """
    texts = wide_rows.groupBy(
        F.concat_ws(" ", F.sort_array(words("text"))).alias("text")
    ).count()
    indexed = texts.select(
        F.monotonically_increasing_id().alias("text_id"),
        F.col("count").alias("n_posts"),
        "text",
    )
    texts, metrics = materialize_with_metrics(indexed, n=F.count("*"))
    tokens = texts.select(
        "text_id", "n_posts", F.explode(F.split("text", " ")).alias("word")
    )
    model = fit_topics(tokens.drop("n_posts"), metrics["n"], max_topics)
    model.table.write.parquet(model_path)
    topic_stats = (
        assign_topics(tokens, model)
        .groupBy("topic")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.expr(
                "round(sum(confidence * n_posts) / sum(n_posts), 3) AS mean_confidence"
            ),
        )
    )
    return topic_stats.join(model.typical_words(), "topic", "left").select(
        *topic_stats.columns,
        F.array_join("typical", " ").alias("top_words"),
        F.array_join(F.slice("typical", 1, WORDS_PER_RULE), " OR ").alias(
            "suggested_rule"
        ),
    )


def fit_topics(
    tokens: DataFrame,
    n_texts: int,
    max_topics: int,
    n_iterations: int = 12,
    seed: int = 0,
) -> TopicModel:
    """Fit the model to distinct ``text_id`` and ``word`` pairs, starting from random counts.

    Early iterations flatten the topic posteriors to avoid getting stuck in a poor local optimum (Ueda and Nakano,
    "Deterministic annealing EM algorithm", 1998). Similar topics are merged after fitting.
    """
    is_informative = F.col("count").between(
        MIN_DOC_FREQUENCY, MAX_DOC_FRACTION * n_texts
    )
    vocabulary = tokens.groupBy("word").count().where(is_informative)
    initial_counts = [
        F.pmod(F.xxhash64("word", F.lit(seed), F.lit(topic)), F.lit(4000)) / 1000
        for topic in range(max_topics)
    ]
    model = TopicModel(
        vocabulary.select("word", F.array(*initial_counts).alias("counts")), max_topics
    )
    if not model.n_words:
        return model
    expected_counts = F.array(
        *(F.sum(F.col("chances")[topic]) for topic in model.topics)
    ).alias("counts")
    with repeated_lookup(
        tokens, "word", fits_broadcast(model.log_shares())
    ) as join_tokens:
        for inverse_temperature in np.linspace(
            _INITIAL_INVERSE_TEMPERATURE, 1.0, n_iterations
        ).tolist():
            by_text = join_tokens(model.log_shares(inverse_temperature)).groupBy(
                "text_id"
            )
            texts = by_text.agg(
                _topic_probabilities(model), F.collect_list("word").alias("words")
            )
            weighted = texts.select(F.explode("words").alias("word"), "chances")
            model = TopicModel(
                weighted.groupBy("word").agg(expected_counts), max_topics
            )
    return _merge_similar_topics(model)


def predict_post_topics(wide_rows: DataFrame, model_path: str) -> DataFrame:
    """Return each wide row's key with the ``topic`` and ``confidence`` predicted by a saved model."""
    table = wide_rows.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path)
    model = TopicModel(
        table, max([len(row.counts) for row in table.take(1)], default=1)
    )
    return assign_topics(
        wide_rows.select(*ROW_KEY, F.explode_outer(words("text")).alias("word")), model
    )


def assign_topics(tokens: DataFrame, model: TopicModel) -> DataFrame:
    """Return the likeliest ``topic`` and its probability (``confidence``) per text, keyed by all columns but ``word``."""
    by_text = skew_aware_join(tokens, model.log_shares(), "word", "left").groupBy(
        *tokens.drop("word").columns
    )
    confidence = F.array_max("chances")
    topic = (F.array_position("chances", confidence) - 1).cast("int")
    return (
        by_text.agg(_topic_probabilities(model))
        .withColumns({"topic": topic, "confidence": confidence})
        .drop("chances")
    )


def _topic_probabilities(model: TopicModel) -> Column:
    """Sum a text's word log probabilities per topic and apply softmax to get its topic probabilities."""
    scores = "array(" + ", ".join(f"sum(`{topic}`)" for topic in model.topics) + ")"
    likelihoods = f"transform(array({scores}), scores -> transform(scores, score -> exp(score - array_max(scores))))"
    total = "aggregate(values, 0D, (sum, value) -> sum + value)"
    return F.expr(
        f"transform({likelihoods}, values -> transform(values, value -> value / {total}))[0] AS chances"
    )


def _merge_similar_topics(model: TopicModel) -> TopicModel:
    """Merge correlated topics by summing their word counts, starting with the most similar pair."""
    while len(model.topics) > 1:
        similarity = np.triu(_topic_correlations(model), k=1)
        if similarity.max() < _MERGE_CORRELATION_THRESHOLD:
            break
        pair = [
            int(topic)
            for topic in np.unravel_index(similarity.argmax(), similarity.shape)
        ]
        counts = [
            *(
                _word_count_in_topic(topic)
                for topic in model.topics
                if topic not in pair
            ),
            sum(map(_word_count_in_topic, pair)),
        ]
        model = TopicModel(
            model.table.withColumn("counts", F.array(*counts)), len(counts)
        )
    return model


def _topic_correlations(model: TopicModel) -> np.ndarray:
    """Return the upper-triangular cosine similarity matrix of the topics' residuals from expected word counts."""
    corpus_prob = sum(map(_word_count_in_topic, model.topics)) / sum(model.totals)
    residuals = F.array(
        *(
            F.sqrt(_word_count_in_topic(topic))
            - F.sqrt(corpus_prob * model.totals[topic])
            for topic in model.topics
        )
    )
    pairs = list(combinations_with_replacement(model.topics, 2))
    products = F.expr(
        "array(" + ", ".join(f"excess[{a}] * excess[{b}]" for a, b in pairs) + ")"
    )
    dot_products = (
        model.table.select(residuals.alias("excess"))
        .select(F.posexplode(products))
        .groupBy("pos")
        .sum("col")
    )
    matrix = np.zeros((len(model.topics),) * 2)
    for position, value in dot_products.collect():
        matrix[pairs[position]] = value
    norms = np.maximum(np.sqrt(matrix.diagonal()), 1e-9)
    return matrix / np.outer(norms, norms)


def _word_count_in_topic(topic: int) -> Column:
    return F.col("counts")[topic]
