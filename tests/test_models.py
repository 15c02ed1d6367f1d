"""Tests for model quality on held-out data and for data leakage into training."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from postflow.models import automation, categories, topics, volume
from postflow.plans.defaults import FORECAST_FROM, FORECAST_UNTIL, LOG_START
from postflow.plans.learning import queries as learning
from postflow.sources.dataset import Dataset
from tests.brute_force import HOUR_MS, group_by_key, instant, lower, strings
from tests.compare import assert_rows, collect_rows


def test_forecast_beats_median_baseline(spark, large_dir, large):
    counts = Counter(
        instant(post.ms // HOUR_MS * HOUR_MS) for post in large.first.values()
    )
    hours = [LOG_START + timedelta(hours=n) for n in range(264 + 72)]
    baseline = median(counts[hour] for hour in hours[:264])
    rows = sorted(collect_rows(learning.forecast_hourly_volume(spark, large_dir)))
    assert [row[:2] for row in rows] == [(hour, counts[hour]) for hour in hours[264:]]
    assert all(
        is_low == (n_posts < expected / 2) for _, n_posts, expected, is_low in rows
    )
    assert mean(abs(row[1] - row[2]) for row in rows) <= 0.75 * mean(
        abs(row[1] - baseline) for row in rows
    )


def test_forecast_ignores_actuals_in_forecast_window(spark, odd_dir):
    hourly_df = volume.compute_hourly_volume(
        Dataset(spark, odd_dir).read("topic_log"), LOG_START, FORECAST_UNTIL
    )
    in_forecast_window = F.timestamp_millis("hour_ms") >= F.lit(FORECAST_FROM)
    forecasts = [
        volume.forecast_volume(
            hourly_df.withColumn("n_posts", F.when(in_forecast_window, n).otherwise(9)),
            FORECAST_FROM,
        )
        for n in (0, 1000)
    ]
    assert_rows(forecasts[0].select("expected", "low"), [(9.0, True)] * 72)
    assert_rows(forecasts[1].select("expected", "low"), [(9.0, False)] * 72)


def test_automated_accounts_rank_above_human_accounts(
    spark, tmp_path, large_dir, reported
):
    rows = learning.flag_automated_accounts(
        spark, large_dir, str(tmp_path / "model")
    ).collect()
    automated_scores, human_scores = (
        [row.score for row in rows if row.held_out and row.label is label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in automated_scores
        for neg in human_scores
    )
    assert auc >= 0.75
    assert reported("automation_model")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    rescored_df = automation.score_with_saved_model(
        Dataset(spark, large_dir).read("topic_log"), str(tmp_path / "model")
    )
    assert dict(rescored_df.select("user_id", "score").collect()) == pytest.approx(
        {row.user_id: row.score for row in rows}
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, sample_dirs):
    dataset = Dataset(spark, str(sample_dirs / "sf0.01"))
    labels_df = dataset.read("account_labels")
    flipped_df = labels_df.withColumn(
        "automated", F.col("automated") != (F.col("user_id") % 5 == 0)
    )
    scored_dfs = [
        automation.flag_automated(
            dataset.read("topic_log"), variant_df, str(tmp_path / name)
        )
        for name, variant_df in {"true": labels_df, "flipped": flipped_df}.items()
    ]
    original_scores, flipped_scores = (
        dict(df.select("user_id", "score").collect()) for df in scored_dfs
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-9)


def test_every_author_is_scored_and_conflicting_labels_are_null(spark, odd_dir, odd):
    expected = []
    for author, posts in group_by_key(odd.authored, lambda post: post.author).items():
        distinct_labels = {
            label.automated for label in odd.labels if label.user_id == author
        } - {None}
        label = distinct_labels.pop() if len(distinct_labels) == 1 else None
        expected.append(
            (author, len(posts), label, label is not None and author % 5 == 0)
        )
    scored_df = learning.flag_automated_accounts(spark, odd_dir)
    assert_rows(scored_df.where("score BETWEEN 0 AND 1").drop("score"), expected)


def test_single_class_training_data_gives_constant_scores(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    labels_df = dataset.read("account_labels").withColumn("automated", F.lit(True))
    scored_df = automation.flag_automated(
        dataset.read("topic_log"), labels_df, str(tmp_path / "model")
    )
    assert scored_df.select("score").distinct().count() == 1


def test_suggested_categories_beat_majority_class_baseline(
    spark, tmp_path, large_dir, reported
):
    rows = learning.suggest_handle_category(
        spark, large_dir, str(tmp_path / "model")
    ).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = mean(row.suggested == row.known_category for row in held_out)
    assert (
        accuracy
        >= max(Counter(row.known_category for row in held_out).values()) / len(held_out)
        + 0.1
    )
    assert reported("category_model")[0]["accuracy"] == pytest.approx(accuracy)

    rescored_df = categories.suggest_with_saved_model(
        Dataset(spark, large_dir).read("stored_posts"), str(tmp_path / "model")
    )
    assert_rows(rescored_df, [(row.handle_key, row.suggested) for row in rows])


def test_held_out_categories_do_not_affect_suggestions(spark, tmp_path, sample_dirs):
    dataset = Dataset(spark, str(sample_dirs / "sf0.01"))
    meta_df = dataset.read("handle_meta")
    altered_df = meta_df.withColumn(
        "category", F.expr("IF(meta_id % 5 = 0, upper(category), category)")
    )
    original_result_df, altered_result_df = (
        categories.suggest_categories(
            dataset.read("stored_posts"), variant_df, str(tmp_path / name)
        ).drop("known_category")
        for name, variant_df in {"true": meta_df, "hidden": altered_df}.items()
    )
    assert_rows(original_result_df, altered_result_df.collect())


def test_every_handle_gets_category_from_training_set(spark, odd_dir, odd):
    expected = []
    for handle in {lower(post.tweet_handle) for post in odd.posts} - {None}:
        entry = odd.entries.get(handle)
        category = entry and entry.category
        expected.append(
            (handle, category, category is not None and entry.meta_id % 5 == 0)
        )
    training_categories = [
        category for _, category, held_out in expected if category and not held_out
    ]
    suggestions_df = learning.suggest_handle_category(spark, odd_dir)
    assert_rows(
        suggestions_df.where(F.col("suggested").isin(training_categories)).drop(
            "suggested"
        ),
        expected,
    )


def test_topics_align_with_unseen_rule_tags(spark, tmp_path, large_dir, large):
    summary = learning.discover_post_topics(
        spark, large_dir, model_path=str(tmp_path / "model")
    ).collect()
    assert sum(row.n_posts for row in summary) == len(large.posts)
    assert all(
        len(row.top_words.split()) == topics.WORDS_PER_TOPIC
        for row in summary
        if row.topic is not None
    )

    predictions_df = topics.predict_post_topics(
        Dataset(spark, large_dir).read("stored_posts"), str(tmp_path / "model")
    )
    topic_by_post_id = dict(predictions_df.select("id", "topic").collect())
    post_tags = [
        (post.id, strings(post.json, "matching_rules", "tag")) for post in large.posts
    ]
    topic_tag_pairs = [
        (topic_by_post_id[post_id], min(tags))
        for post_id, tags in post_tags
        if len(tags) == 1
    ]

    def count_most_common_tag(pairs):
        return max(Counter(tag for _, tag in pairs).values())

    pairs_by_topic = group_by_key(topic_tag_pairs, lambda pair: pair[0])
    assert sum(
        map(count_most_common_tag, pairs_by_topic.values())
    ) >= 2 * count_most_common_tag(topic_tag_pairs)


def test_topic_counts_include_posts_without_words(spark, odd_dir, odd):
    assert sum(
        row.n_posts for row in learning.discover_post_topics(spark, odd_dir).collect()
    ) == len(odd.posts)


def test_every_post_gets_topic_with_large_vocabulary(spark, tmp_path):
    posts_df = spark.range(90_000).selectExpr(
        "concat('word', id DIV 3, ' once', id) AS text"
    )
    summary = topics.discover_topics(
        posts_df, str(tmp_path / "model"), max_topics=3
    ).collect()
    assert spark.read.parquet(str(tmp_path / "model")).count() == 30_000
    assert sum(row.n_posts for row in summary if row.topic is not None) == 90_000
