"""Score how likely each author is to be automated, using a model trained on manually labelled accounts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.instants import utc_day, utc_hour
from postflow.metrics import log_metrics
from postflow.operators.lineage import materialize_with_metrics
from postflow.operators.parsing import get_first_deliveries

HOLDOUT_MODULUS = 5
NEUTRAL_SCORE = 0.5

_SOURCE_BUCKETS = 32
_NIGHT_END_HOUR = 7
_POST_FIELDS = (
    *("timestamp_ms", "is_reply", "reposted_id", "urls", "source"),
    *("user_id", "joined_at", "verified", "followers_count", "friends_count"),
)


def build_author_features(records: DataFrame) -> DataFrame:
    """Return ``user_id``, ``n_posts`` and the feature array ``traits``, aggregated over each author's posts."""
    timestamp_ms = F.col("timestamp_ms")
    signup_year = F.regexp_extract("joined_at", r"[0-9]{4}\z", 0).try_cast("int")
    features = [
        F.col("is_reply"),
        F.isnotnull("reposted_id"),
        F.size("urls") > 0,
        utc_hour(timestamp_ms) < _NIGHT_END_HOUR,
        F.col("verified"),
        F.log1p("followers_count"),
        F.log1p("friends_count"),
        F.log1p(F.year(utc_day(timestamp_ms)) - signup_year),
        # Feature hashing avoids maintaining a vocabulary of posting apps, which changes over time.
        *(F.expr(f"source_bucket = {bucket}") for bucket in range(_SOURCE_BUCKETS)),
    ]
    feature_means = [
        F.zeroifnull(F.avg(feature.cast("double"))) for feature in features
    ]
    return (
        get_first_deliveries(records, *_POST_FIELDS)
        .where(F.isnotnull("user_id"))
        .withColumn(
            "source_bucket", F.pmod(F.xxhash64("source"), F.lit(_SOURCE_BUCKETS))
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.array(*feature_means, F.log(F.count("*"))).alias("traits"),
        )
    )


def get_unanimous_labels(account_labels: DataFrame) -> DataFrame:
    """Return each account's ``label``, which is null if its annotations are missing or disagree."""
    unanimous_label = F.when(
        F.min("automated") == F.max("automated"), F.max("automated")
    )
    return account_labels.groupBy("user_id").agg(unanimous_label.alias("label"))


def score_authors(authors: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 to the output of ``build_author_features``, using a fitted or loaded model."""
    terms = F.zip_with(
        "traits",
        F.lit(model.coefficients.toArray()),
        lambda feature, weight: feature * weight,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    # Round for reproducibility: the last digits depend on task completion order.
    return authors.withColumn("score", F.round(1 / (1 + F.exp(-log_odds)), 6))


def score_with_saved_model(records: DataFrame, model_path: str) -> DataFrame:
    """Return ``n_posts`` and ``score`` for each author in a log, using a saved model without retraining."""
    return score_authors(
        build_author_features(records), LogisticRegressionModel.load(model_path)
    ).drop("traits")


def flag_automated(
    records: DataFrame, account_labels: DataFrame, model_path: str
) -> DataFrame:
    """Fit and save a logistic regression, log its evaluation metrics and score every author in the log.

    Labelled user ids divisible by ``HOLDOUT_MODULUS`` are held out to measure the area under the ROC curve.
    If the training set lacks either class, no model is fitted and all authors get ``NEUTRAL_SCORE``.
    """
    label = F.col("label")
    held_out = F.col("held_out")
    labelled = build_author_features(records).join(
        get_unanimous_labels(account_labels), "user_id", "left"
    )
    authors, metrics = materialize_with_metrics(
        labelled.withColumn(
            "held_out", F.isnotnull(label) & (F.col("user_id") % HOLDOUT_MODULUS == 0)
        ),
        to_learn=F.least(F.count_if(~held_out & label), F.count_if(~held_out & ~label)),
        to_test=F.least(F.count_if(held_out & label), F.count_if(held_out & ~label)),
        n_held_out=F.count_if(held_out),
    )
    if not metrics["to_learn"]:
        return authors.drop("traits").withColumn("score", F.lit(NEUTRAL_SCORE))

    target = label.cast("double").alias("label")
    training_set = authors.where(F.isnotnull(label) & ~held_out)
    model = LogisticRegression(regParam=0.05, tol=1e-4).fit(
        training_set.select(array_to_vector(F.col("traits")).alias("features"), target)
    )
    model.save(model_path)
    scored = score_authors(authors, model).drop("traits")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(scored.where(held_out).select("score", target))
        if metrics["to_test"]
        else None
    )
    log_metrics(
        "automation_model",
        path=model_path,
        n_held_out=metrics["n_held_out"],
        area_under_roc=auc,
    )
    return scored
