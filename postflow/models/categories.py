"""Suggest a category for every handle from the words in its posts, using naive Bayes.

Training and scoring are joins and aggregations over (handle, word) pairs, and the model is a table, so
neither the vocabulary nor a high-volume handle has to fit in memory on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import words
from postflow.metrics import log_metrics
from postflow.operators.joins import skew_aware_join
from postflow.operators.lineage import materialize, materialize_with_metrics
from postflow.reports.content import get_latest_handle_meta
from postflow.schemas import DOUBLE, LONG, STRING, columns

HOLDOUT_MODULUS = 5
WEIGHTS_SCHEMA = columns(word=LONG, category=STRING, weight=DOUBLE)

# This sentinel is added to every handle's words, so its weight encodes the category prior, and a handle whose
# words are all out of vocabulary still gets a suggestion.
_PRIOR_WORD = ""


def extract_handle_words(wide_rows: DataFrame) -> DataFrame:
    """Return distinct ``handle_key`` and hashed ``word`` pairs, so each word counts once per handle."""
    word = F.explode(F.array_append(words("text"), _PRIOR_WORD))
    posts = wide_rows.where(F.isnotnull("tweet_handle"))
    handle_words = posts.select(
        F.lower("tweet_handle").alias("handle_key"), word.alias("word")
    )
    return handle_words.withColumn("word", F.xxhash64("word")).distinct()


def fit_weights(handle_words: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a weight per word and category from labels with ``handle_key`` and ``category`` columns.

    Counts are normalized to the same total per category before add-one smoothing. A word that never
    occurs in a category therefore has weight 0 and needs no row.
    """
    counts = materialize(
        skew_aware_join(handle_words, labels, "handle_key")
        .groupBy("word", "category")
        .count()
    )
    totals = counts.groupBy("category").agg(F.sum("count").alias("total"))
    mean_total = totals.agg(F.avg("total")).first()[0] or 0.0
    is_prior = F.col("word") == F.xxhash64(F.lit(_PRIOR_WORD))
    weight = F.when(is_prior, F.log("count")).otherwise(
        F.log1p(F.col("count") * mean_total / F.col("total"))
    )
    return skew_aware_join(counts, totals, "category").select(
        "word", "category", weight.alias("weight")
    )


def predict_categories(handle_words: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict the ``suggested`` category per handle from ``extract_handle_words`` output and model weights."""
    # Decimal sums are order-independent, so near-ties resolve deterministically.
    score = F.sum(F.col("weight").cast("decimal(8, 5)"))
    scores = (
        skew_aware_join(handle_words, weights, "word")
        .groupBy("handle_key", "category")
        .agg(score.alias("score"))
    )
    return scores.groupBy("handle_key").agg(
        F.max(F.struct("score", "category"))["category"].alias("suggested")
    )


def suggest_with_saved_model(wide_rows: DataFrame, model_path: str) -> DataFrame:
    """Predict the ``suggested`` category per ``handle_key``, using a saved model without retraining."""
    return predict_categories(
        extract_handle_words(wide_rows),
        wide_rows.sparkSession.read.schema(WEIGHTS_SCHEMA).parquet(model_path),
    )


def suggest_categories(
    wide_rows: DataFrame, handle_meta: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled handles, save the model, log its accuracy and suggest a category for every handle.

    Handles whose ``meta_id`` is divisible by ``HOLDOUT_MODULUS`` are held out to measure accuracy.
    """
    labelled = get_latest_handle_meta(handle_meta).where(F.isnotnull("category"))
    labels = labelled.select(
        "handle_key",
        "category",
        (F.col("meta_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    handle_words = materialize(extract_handle_words(wide_rows))
    fit_weights(handle_words, labels.where("NOT held_out")).write.parquet(model_path)
    weights = wide_rows.sparkSession.read.schema(WEIGHTS_SCHEMA).parquet(model_path)
    suggestions = (
        predict_categories(handle_words, weights)
        .join(handle_words.select("handle_key").distinct(), "handle_key", "right")
        .join(labels, "handle_key", "left")
        .selectExpr(
            "handle_key",
            "category AS known_category",
            "coalesce(held_out, false) AS held_out",
            "suggested",
        )
    )
    suggestions, metrics = materialize_with_metrics(
        suggestions,
        n_held_out=F.count_if("held_out"),
        accuracy=F.expr(
            "avg(IF(held_out, double(suggested <=> known_category), NULL))"
        ),
    )
    log_metrics("category_model", path=model_path, **metrics)
    return suggestions
