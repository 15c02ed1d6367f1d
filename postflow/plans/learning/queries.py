"""Fit models and apply them to the dataset. Saved models go to ``model_path``, which defaults to the sandbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postflow.models.automation import flag_automated
from postflow.models.categories import suggest_categories
from postflow.models.topics import DEFAULT_MAX_TOPICS, discover_topics
from postflow.models.volume import forecast_volume, compute_hourly_volume
from postflow.plans.defaults import FORECAST_FROM, FORECAST_UNTIL, LOG_START
from postflow.plans.sandbox import Sandbox
from postflow.sources.dataset import Dataset


def forecast_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    learn_from: datetime = LOG_START,
    forecast_from: datetime = FORECAST_FROM,
    forecast_until: datetime = FORECAST_UNTIL,
) -> DataFrame:
    """Forecast hourly post volume from the preceding days and flag hours with unexpectedly low volume."""
    volume = compute_hourly_volume(
        Dataset(spark, data_dir).read("topic_log"), learn_from, forecast_until
    )
    return forecast_volume(volume, forecast_from)


def flag_automated_accounts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score how likely each author in the log is to be a bot."""
    sandbox = Sandbox(spark, data_dir)
    return flag_automated(
        sandbox.data.read("topic_log"),
        sandbox.data.read("account_labels"),
        model_path or sandbox.path("model"),
    )


def suggest_handle_category(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Suggest a category for every handle in the wide table."""
    sandbox = Sandbox(spark, data_dir)
    posts = sandbox.data.read("stored_posts")
    handle_meta = sandbox.data.read("handle_meta")
    return suggest_categories(posts, handle_meta, model_path or sandbox.path("model"))


def discover_post_topics(
    spark: SparkSession,
    data_dir: str,
    max_topics: int = DEFAULT_MAX_TOPICS,
    model_path: str | None = None,
) -> DataFrame:
    """Cluster the stored posts into topics, each with its top terms and a filter rule built from them."""
    sandbox = Sandbox(spark, data_dir)
    return discover_topics(
        sandbox.data.read("stored_posts"),
        model_path or sandbox.path("model"),
        max_topics,
    )
