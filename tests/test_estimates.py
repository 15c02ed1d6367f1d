"""Tests that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from postflow.jobs.sketches import update_author_sketches
from postflow.plans.health.queries import approx_delivery_lag
from postflow.plans.insights.queries import approx_distinct_authors
from postflow.reports.authors import AUTHOR_SKETCHES_LAYOUT, estimate_distinct_authors
from postflow.sources.dataset import Dataset
from tests.brute_force import EPOCH, MILLISECOND, group_by_key, instant
from tests.compare import assert_rows


@pytest.fixture(params=["odd", "large"])
def dataset(request):
    """Return a dataset's directory and its reference rows."""
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        request.param
    )


def test_lag_percentiles_are_within_rank_error_bound(spark, dataset):
    data_dir, reference = dataset
    posts_by_day = group_by_key(
        reference.deliveries, lambda post: post.logged_at.date()
    )
    result = approx_delivery_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (day, percentile) for day in sorted(posts_by_day) for percentile in (50, 90, 99)
    ]
    for day, percentile, n_lags, lag_ms in result:
        lags = sorted(
            (post.logged_at - EPOCH) // MILLISECOND - post.ms
            for post in posts_by_day[day]
        )
        ranks = range(bisect_left(lags, lag_ms) + 1, bisect_right(lags, lag_ms) + 1)
        assert n_lags == len(lags)
        assert (
            min(abs(rank - percentile / 100 * n_lags) for rank in ranks)
            <= 0.002 * n_lags + 1
        )


def test_distinct_author_estimates_are_within_five_percent(spark, dataset):
    data_dir, reference = dataset
    posts_by_day = group_by_key(
        (post for post in reference.deliveries if post.author is not None),
        lambda post: instant(post.ms).date(),
    )
    result = approx_distinct_authors(spark, data_dir).collect()
    assert sorted(row.day for row in result) == sorted(posts_by_day)
    for day, n_records, *estimates in result:
        exact_counts = [
            len(
                {
                    post.author
                    for days_ago in range(window_days)
                    for post in posts_by_day[day - timedelta(days_ago)]
                }
            )
            for window_days in (1, 7)
        ]
        assert n_records == len(posts_by_day[day])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketch_estimates_are_unchanged_after_log_truncation(spark, odd_dir, new_table):
    records_df = Dataset(spark, odd_dir).read("topic_log")
    sketches = new_table(AUTHOR_SKETCHES_LAYOUT)
    update_author_sketches(records_df, sketches)
    full_log_estimates = estimate_distinct_authors(sketches.read()).collect()
    update_author_sketches(records_df.where("log_offset > 240"), sketches)
    assert_rows(estimate_distinct_authors(sketches.read()), full_log_estimates)
