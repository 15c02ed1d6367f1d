"""Incrementally maintained views over each post's first delivery, exact regardless of late or duplicate arrivals.

Each batch applies deltas to stored counts, so its cost scales with the batch size. A retraction can't be subtracted
from a minimum or a session, so only that case makes a view reread earlier posts, and only for the affected key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS, bucket_start
from postflow.operators.changes import mark_deleted_unless
from postflow.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    fetch_rows_by_keys,
)
from postflow.operators.keyed import semi_join, anti_join
from postflow.operators.lineage import materialize
from postflow.operators.spans import (
    any_of,
    compute_covering_ranges,
    in_ranges,
    merge_spans,
)
from postflow.schemas import (
    ID_BLOCK_SIZE,
    LONG,
    STRING,
    TIMESTAMP,
    TableLayout,
    partition_by_epoch_day,
    partition_by_id_block,
    columns,
)
from postflow.sources.tables import ParquetTable
from postflow.streaming.deliveries import PostChanges

_HOUR_AUTHOR_LAYOUT = TableLayout(
    columns(ms=LONG, user_id=LONG, n=LONG),
    ("ms", "user_id"),
    partition_by_epoch_day("ms"),
)
_STEP_TAG_LAYOUT = TableLayout(
    columns(ms=LONG, tag=STRING, n=LONG), ("ms", "tag"), partition_by_epoch_day("ms")
)
_PARENT_AUTHOR_LAYOUT = TableLayout(
    columns(_id=LONG, user_id=LONG, n=LONG),
    ("_id", "user_id"),
    partition_by_id_block("_id"),
)


@dataclass(frozen=True)
class HourlyCounts:
    """Counts of posts, replies, reposts, distinct authors and late arrivals per UTC hour of event time."""

    late_after_ms: int = 10 * MINUTE_MS

    layout = TableLayout(
        columns(
            hour_start=TIMESTAMP,
            n_posts=LONG,
            n_replies=LONG,
            n_reposts=LONG,
            n_authors=LONG,
            n_late=LONG,
        ),
        ("hour_start",),
    )
    fields = ("reposted_id", "user_id")

    def facts(self) -> Sequence[Column | str]:
        hour_ms = bucket_start(F.col("timestamp_ms"), HOUR_MS)
        is_repost = F.isnotnull("reposted_id") & ~F.col("is_reply")
        is_late = F.col("logged_at") > F.timestamp_millis(
            hour_ms + HOUR_MS + self.late_after_ms
        )
        return (
            hour_ms.alias("ms"),
            "user_id",
            "is_reply",
            is_repost.alias("is_repost"),
            is_late.alias("is_late"),
        )

    def update(self, changes: PostChanges, target: ParquetTable) -> None:
        post_deltas = changes.rows.selectExpr(
            "ms",
            "sign AS n_posts",
            "sign * int(is_reply) AS n_replies",
            "sign * int(is_repost) AS n_reposts",
            "sign * int(is_late) AS n_late",
        )
        author_deltas = _apply_count_deltas(
            changes, _HOUR_AUTHOR_LAYOUT, changes.rows, DAY_MS
        ).selectExpr("ms", "born AS n_authors")
        deltas = _union_all(post_deltas, author_deltas).withColumn(
            "hour_start", F.timestamp_millis("ms")
        )
        affected_hours = changes.rows.select(
            F.timestamp_millis("ms").alias("hour_start")
        ).distinct()
        stored = semi_join(target.read(), affected_hours, self.layout.key)
        totals = (
            _union_all(deltas, stored)
            .groupBy("hour_start")
            .agg(*_sums(*self.layout.names[1:]))
        )
        target.upsert(mark_deleted_unless(totals, F.col("n_posts") > 0), changes.batch)


@dataclass(frozen=True)
class TrendingHashtags:
    """Hashtags in non-replies whose sliding-window count is at least ``min_growth`` times the preceding window's."""

    step_ms: int = 15 * MINUTE_MS
    steps_per_window: int = 4
    min_posts: int = 3
    min_growth: int = 2

    layout = TableLayout(
        columns(window_start=TIMESTAMP, tag=STRING, n_posts=LONG, n_before=LONG),
        ("window_start", "tag"),
        partition_by_epoch_day("unix_millis(window_start)"),
    )
    fields = ("hashtags",)

    def facts(self) -> Sequence[Column | str]:
        tags = F.when(~F.col("is_reply"), F.col("hashtags"))
        return bucket_start(F.col("timestamp_ms"), self.step_ms).alias(
            "ms"
        ), tags.alias("tags")

    def update(self, changes: PostChanges, target: ParquetTable) -> None:
        """Count each step toward the windows that contain it, and toward ``n_before`` of the windows that follow."""
        tag_changes = changes.rows.select("ms", F.explode("tags").alias("tag"), "sign")
        step_deltas = _apply_count_deltas(
            changes, _STEP_TAG_LAYOUT, tag_changes, DAY_MS
        )
        time_filter = in_ranges(
            "ms",
            compute_covering_ranges(step_deltas.select("ms"), DAY_MS),
            2 * self.steps_per_window * self.step_ms,
        )
        affected_tags = broadcast_if_small(step_deltas.select("tag").distinct())
        totals = semi_join(
            changes.counts(_STEP_TAG_LAYOUT).read().where(time_filter),
            affected_tags,
            ["tag"],
        )
        shifts = F.sequence(
            F.lit(1 - self.steps_per_window), F.lit(self.steps_per_window)
        )
        window_start = F.timestamp_millis(
            F.col("ms") + F.col("shift").cast("bigint") * self.step_ms
        )
        windows = (
            _union_all(totals, step_deltas.select("ms", "tag", "change"))
            .withColumn("shift", F.explode(shifts))
            .groupBy(window_start.alias("window_start"), "tag")
            .agg(
                F.expr("zeroifnull(sum(n) FILTER (WHERE shift <= 0)) AS n_posts"),
                F.expr("zeroifnull(sum(n) FILTER (WHERE shift > 0)) AS n_before"),
                F.expr(
                    "zeroifnull(sum(change) FILTER (WHERE shift <= 0)) AS new_posts"
                ),
                F.expr(
                    "zeroifnull(sum(change) FILTER (WHERE shift > 0)) AS new_before"
                ),
            )
            .where("new_posts != 0 OR new_before != 0")
        )
        is_trending = self._trends(F.col("n_posts"), F.col("n_before"))
        was_trending = self._trends(
            F.expr("n_posts - new_posts"), F.expr("n_before - new_before")
        )
        target.upsert(
            mark_deleted_unless(windows.where(is_trending | was_trending), is_trending),
            changes.batch,
        )

    def _trends(self, n_posts: Column, n_before: Column) -> Column:
        return n_posts >= F.greatest(n_before * self.min_growth, F.lit(self.min_posts))


@dataclass(frozen=True)
class AuthorSessions:
    """Per-author sessions of consecutive posts at most ``max_gap_ms`` apart. A late post can merge two sessions."""

    max_gap_ms: int = 30 * MINUTE_MS

    layout = TableLayout(
        columns(user_id=LONG, start_ms=LONG, end_ms=LONG, n_posts=LONG, n_replies=LONG),
        ("user_id", "start_ms"),
        partition_by_epoch_day("start_ms"),
    )
    fields = ("user_id",)

    def facts(self) -> Sequence[Column | str]:
        return "timestamp_ms", "is_reply", "user_id"

    def update(self, changes: PostChanges, target: ParquetTable) -> None:
        """Merge new posts into adjacent stored sessions, without rereading the posts of long-running sessions.

        A retracted post can split a session, so its author's sessions near the batch's time ranges are rebuilt from
        their posts.
        """
        rows = changes.rows.where(F.isnotnull("user_id"))
        gap_ms = self.max_gap_ms
        time_ranges = compute_covering_ranges(rows.select("timestamp_ms"), DAY_MS)
        time_filter = any_of(
            [
                (F.col("end_ms") >= lo - gap_ms) & (F.col("start_ms") <= hi + gap_ms)
                for lo, hi in time_ranges
            ]
        )
        stale = semi_join(
            target.read().where(time_filter),
            broadcast_if_small(rows.select("user_id").distinct()),
            ["user_id"],
        )
        base_sessions = stale = materialize(stale)
        if changes.n_withdrawn:
            authors_to_rebuild = rows.where("sign < 0").select("user_id").distinct()
            posts = self._earlier_posts_in(
                semi_join(stale, authors_to_rebuild, ["user_id"]), changes
            )
            base_sessions = anti_join(stale, authors_to_rebuild, ["user_id"]).union(
                self._as_sessions(posts)
            )
        partial_sessions = base_sessions.union(
            self._as_sessions(rows.where("sign > 0"))
        )
        spans = partial_sessions.withColumnsRenamed({"start_ms": "lo", "end_ms": "hi"})
        merged = merge_spans(spans, ["user_id"], gap_ms, sums=["n_posts", "n_replies"])
        target.upsert(
            merged.withColumnsRenamed({"lo": "start_ms", "hi": "end_ms"}),
            changes.batch,
            deleted=stale,
        )

    @staticmethod
    def _earlier_posts_in(sessions: DataFrame, changes: PostChanges) -> DataFrame:
        first_ms, last_ms = sessions.agg(F.min("start_ms"), F.max("end_ms")).first()
        posts = anti_join(
            changes.posts(F.col("timestamp_ms").between(first_ms, last_ms)),
            changes.rows,
            ["id"],
        )
        return skew_aware_join(posts, sessions, "user_id").where(
            "timestamp_ms BETWEEN start_ms AND end_ms"
        )

    @staticmethod
    def _as_sessions(posts: DataFrame) -> DataFrame:
        single_post_sessions = posts.selectExpr(
            "user_id", "timestamp_ms", "timestamp_ms", "1L", "bigint(is_reply)"
        )
        return single_post_sessions.toDF(*AuthorSessions.layout.names)


@dataclass(frozen=True)
class EarlyReposts:
    """Repost count within ``horizon_ms`` and delay to the first repost, per original post.

    A repost may arrive before its original.
    """

    horizon_ms: int = HOUR_MS

    layout = TableLayout(
        columns(id=LONG, timestamp_ms=LONG, n_reposts=LONG, first_delay_ms=LONG),
        ("id",),
        partition_by_id_block("id"),
    )
    fields = ("reposted_id",)

    def facts(self) -> Sequence[Column | str]:
        return (
            "timestamp_ms",
            "reposted_id",
            F.expr("NOT is_reply AND reposted_id IS NULL").alias("is_original"),
        )

    def update(self, changes: PostChanges, target: ParquetTable) -> None:
        """Add new reposts to their original's row, and match new originals to reposts that arrived earlier.

        The lookup filters ``reposted_id`` on the original's id. That id is newer than nearly all stored values, so
        the scan skips most of the stored data.
        """
        rows = changes.rows
        recompute_ids = (
            rows.where("is_original OR sign < 0")
            .select(F.coalesce("reposted_id", "id").alias("id"))
            .distinct()
        )
        candidate_posts = changes.posts(
            in_ranges(
                "reposted_id", compute_covering_ranges(recompute_ids, ID_BLOCK_SIZE)
            )
        )
        recompute_ids = broadcast_if_small(recompute_ids)
        new_reposts = self._reposts(rows.where("sign > 0"))
        reposts = semi_join(
            self._reposts(candidate_posts), recompute_ids, ["id"]
        ).union(anti_join(new_reposts, recompute_ids, ["id"]))
        stored = fetch_rows_by_keys(
            target.read(),
            self._reposts(rows).select("id").distinct(),
            ["id"],
            "id",
            ID_BLOCK_SIZE,
        )
        stored = materialize(anti_join(stored, rows.where("is_original"), ["id"]))
        originals = _union_all(stored, rows.where("is_original AND sign > 0")).select(
            "id", "timestamp_ms"
        )
        matches = skew_aware_join(reposts, originals, "id").selectExpr(
            "id",
            "timestamp_ms",
            "1L AS n_reposts",
            "repost_ms - timestamp_ms AS first_delay_ms",
        )
        early_reposts = matches.where(
            F.col("first_delay_ms").between(0, self.horizon_ms)
        )
        by_original = _union_all(
            originals, anti_join(stored, recompute_ids, ["id"]), early_reposts
        ).groupBy("id", "timestamp_ms")
        totals = by_original.agg(
            *_sums("n_reposts"), F.min("first_delay_ms").alias("first_delay_ms")
        )
        target.upsert(
            totals, changes.batch, deleted=rows.where("is_original AND sign < 0")
        )

    @staticmethod
    def _reposts(posts: DataFrame) -> DataFrame:
        return posts.where("reposted_id IS NOT NULL").selectExpr(
            "reposted_id AS id", "timestamp_ms AS repost_ms"
        )


@dataclass(frozen=True)
class StoredPostReplies:
    """Direct reply count, distinct replier count, and first and last reply time per post in ``documents``."""

    documents: DataFrame

    layout = TableLayout(
        columns(
            _id=LONG,
            tweet_handle=STRING,
            n_replies=LONG,
            n_repliers=LONG,
            first_reply_ms=LONG,
            last_reply_ms=LONG,
        ),
        ("_id",),
        partition_by_id_block("_id"),
    )
    fields = ("parent_id", "user_id")

    def facts(self) -> Sequence[Column | str]:
        return "timestamp_ms", F.col("parent_id").alias("_id"), "user_id"

    def update(self, changes: PostChanges, target: ParquetTable) -> None:
        """Upsert reply stats, pre-aggregating to one row per parent so hot keys don't skew the ``documents`` join."""
        replies = changes.rows.where(F.isnotnull("_id"))
        reply_deltas = materialize(
            replies.groupBy("_id").agg(F.sum("sign").alias("n_replies"))
        )
        by_author = _apply_count_deltas(
            changes, _PARENT_AUTHOR_LAYOUT, replies, ID_BLOCK_SIZE
        )
        replier_deltas = by_author.selectExpr("_id", "born AS n_repliers")
        stored = fetch_rows_by_keys(
            target.read(), reply_deltas, ["_id"], "_id", ID_BLOCK_SIZE
        )
        reply_times = stored.select("_id", "first_reply_ms", "last_reply_ms").union(
            self._times(replies)
        )
        if changes.n_withdrawn:
            recompute_ids = replies.where("sign < 0").select("_id").distinct()
            current_replies = changes.posts(
                in_ranges("_id", compute_covering_ranges(recompute_ids, ID_BLOCK_SIZE))
            )
            reply_times = anti_join(reply_times, recompute_ids, ["_id"]).union(
                semi_join(self._times(current_replies), recompute_ids, ["_id"])
            )
        partial_aggs = _union_all(
            reply_deltas,
            replier_deltas,
            stored.select("_id", "n_replies", "n_repliers"),
            reply_times,
        )
        totals = partial_aggs.groupBy("_id").agg(
            *_sums("n_replies", "n_repliers"),
            F.min("first_reply_ms").alias("first_reply_ms"),
            F.max("last_reply_ms").alias("last_reply_ms"),
        )
        parent_docs = fetch_rows_by_keys(
            self.documents.select("_id", "tweet_handle"),
            reply_deltas,
            ["_id"],
            "_id",
            ID_BLOCK_SIZE,
        )
        target.upsert(
            mark_deleted_unless(
                totals.join(parent_docs, "_id"), F.col("n_replies") > 0
            ),
            changes.batch,
        )

    @staticmethod
    def _times(replies: DataFrame) -> DataFrame:
        return replies.groupBy("_id").agg(
            F.min("timestamp_ms").alias("first"), F.max("timestamp_ms").alias("last")
        )


def _apply_count_deltas(
    changes: PostChanges, layout: TableLayout, signed_rows: DataFrame, block_size: int
) -> DataFrame:
    """Apply signed rows to the view's partial counts, looking up the first key column in blocks of ``block_size``.

    Returns each changed key with its ``change``, and ``born``: 1 if its count rose from zero, -1 if it fell to zero.
    """
    table = changes.counts(layout)
    key_cols = list(layout.key)
    deltas = (
        signed_rows.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.sum("sign").alias("change"))
        .where("change != 0")
    )
    stored = (
        fetch_rows_by_keys(table.read(), deltas, key_cols, key_cols[0], block_size)
        if table.is_written()
        else table.read()
    )
    total = F.zeroifnull("n") + (
        F.lit(0) if table.holds(changes.batch) else F.col("change")
    )
    counts = materialize(deltas.join(stored, key_cols, "left").withColumn("n", total))
    table.upsert(counts, changes.batch)
    return counts.withColumn("born", F.expr("bigint(n > 0) - bigint(n - change > 0)"))


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _sums(*names: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in names]
