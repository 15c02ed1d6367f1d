"""Tests that streaming views give the same result regardless of batch boundaries, ordering or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest

from postflow.sources.log import FileLog
from postflow.streaming import aggregates, views
from postflow.streaming.deliveries import maintain_view
from tests.brute_force import HI, LO, instant
from tests.compare import assert_rows
from tests.odd_data import make_post_json, write_table
from tests.staging import (
    SINGLE_FILE_BATCH_BYTES,
    FaultInjector,
    ChunkedFileSource,
    await_injected_failure,
)

VIEWS = {
    "stream_hourly_counts": lambda docs: views.HourlyCounts(),
    "stream_trending_hashtags": lambda docs: views.TrendingHashtags(),
    "stream_author_sessions": lambda docs: views.AuthorSessions(),
    "stream_first_hour_reposts": lambda docs: views.EarlyReposts(),
    "stream_replies_to_stored": lambda docs: views.StoredPostReplies(docs.read()),
}
AGGREGATES = {
    "count_batch_stages": (
        lambda log_df: aggregates.compute_stage_counts(log_df, LO, HI),
        aggregates.STAGE_COUNTS_LAYOUT,
    ),
    "upsert_authors": (aggregates.author_profiles, aggregates.AUTHORS_LAYOUT),
}
HALF_HOUR_MS = 1_800_000


@pytest.mark.parametrize("name", VIEWS)
def test_view_is_correct_with_out_of_order_batches(
    spark, tmp_path, odd_dir, odd, odd_docs, new_table, settings, name
):
    source = ChunkedFileSource(odd_dir, "topic_log", tmp_path / "log", 5).land()
    stream_df = FileLog(
        spark, source.path, batch_bytes=SINGLE_FILE_BATCH_BYTES
    ).stream()
    view = VIEWS[name](odd_docs)
    target = new_table(view.layout)
    await_injected_failure(
        maintain_view(
            stream_df, view, FaultInjector(target, "upsert", call=3), settings
        )
    )
    target.compact()
    maintain_view(stream_df, view, target, settings).awaitTermination()
    assert_rows(target.read(), getattr(odd, name)())


@pytest.mark.parametrize("name", AGGREGATES)
def test_aggregate_counts_retried_batch_exactly_once(
    odd, odd_log, new_table, settings, name
):
    aggregate, layout = AGGREGATES[name]
    target = new_table(layout)
    stream_df = aggregate(odd_log.stream())
    await_injected_failure(
        aggregates.maintain_aggregate(
            stream_df, FaultInjector(target, "upsert", call=2, after=True), settings
        )
    )
    aggregates.maintain_aggregate(stream_df, target, settings).awaitTermination()
    assert_rows(target.read(), getattr(odd, name)())


@pytest.fixture
def deliver(spark, tmp_path, settings):
    """Return a function that appends posts with a given log time, refreshes a view and returns its rows."""

    def append_and_refresh(view, target, logged_ms, *posts):
        records = [
            (0, logged_ms + n, instant(logged_ms), "posts", None, post)
            for n, post in enumerate(posts)
        ]
        write_table(tmp_path / "log" / f"{logged_ms}.parquet", "topic_log", records)
        query = maintain_view(
            FileLog(spark, str(tmp_path / "log")).stream(), view, target, settings
        )
        query.awaitTermination()
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
        return target.read().collect()

    return append_and_refresh


def test_late_post_merges_sessions_and_retraction_splits_them(new_table, deliver):
    view = views.AuthorSessions()
    target = new_table(view.layout)

    def deliver_and_get_sessions(logged_ms, *posts):
        return sorted(
            (row.start_ms // HALF_HOUR_MS, row.n_posts)
            for row in deliver(view, target, logged_ms, *posts)
        )

    assert deliver_and_get_sessions(
        100, make_post_json(1, 0), make_post_json(2, 2 * HALF_HOUR_MS)
    ) == [(0, 1), (2, 1)]
    assert deliver_and_get_sessions(300, make_post_json(3, HALF_HOUR_MS)) == [(0, 3)]
    assert deliver_and_get_sessions(400, "no post at all") == [(0, 3)]
    assert deliver_and_get_sessions(250, make_post_json(3, HALF_HOUR_MS)) == [(0, 3)]
    assert deliver_and_get_sessions(200, make_post_json(3, 9 * HALF_HOUR_MS)) == [
        (0, 1),
        (2, 1),
        (9, 1),
    ]


@pytest.mark.parametrize(
    ("name", "count"), list(zip(VIEWS, ["n_posts"] * 3 + ["n_reposts", "n_replies"]))
)
def test_small_batch_does_not_rescan_earlier_posts(
    odd, odd_docs, new_table, deliver, settings, name, count
):
    view = VIEWS[name](odd_docs)
    extra_fields = {"entities": {"hashtags": [{"text": "rain"}]}}
    target = new_table(view.layout)
    if count == "n_replies":
        extra_fields["in_reply_to_status_id"] = max(odd.store)
    posts = [
        make_post_json(
            n, n, retweeted_status={"id": 1} if n > 1 else None, **extra_fields
        )
        for n in range(1, 6)
    ]
    initial_count = max(row[count] for row in deliver(view, target, 100, *posts[:4]))
    for file in Path(settings.checkpoint, "posts").rglob("*.parquet"):
        file.write_text(
            "damage that is made up for the test, so that reading the file fails"
        )
    assert (
        max(row[count] for row in deliver(view, target, 200, posts[1], posts[4]))
        == initial_count + 1
    )


def test_populated_view_rejects_new_checkpoint(odd_log, odd_wide, settings):
    odd_wide.delete(odd_wide.read().limit(1))
    with pytest.raises(ValueError, match="another checkpoint"):
        maintain_view(odd_log.stream(), views.HourlyCounts(), odd_wide, settings)
