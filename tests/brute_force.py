"""Row-by-row reference implementations of the plans in plain Python, sharing no code with the library."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import groupby, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
HOUR_MS = 3_600_000
LO, HI = 1478716200000, 1479282255000
INVALID_JSON = object()


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def get_typed_field(value, path, expected_type=object):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else None


def get_int_field(value, path, limit=2**63):
    field = get_typed_field(value, path)
    if isinstance(field, str) and re.fullmatch("[0-9]+", field):
        field = int(field)
    return field if type(field) is int and 0 <= field < limit else None


def strings(value, path, name):
    return {
        text
        for element in get_typed_field(value, path, list) or []
        if (text := get_typed_field(element, name, str))
    }


def lower(text):
    return text and text.lower()


def instant(ms):
    return EPOCH + ms * MILLISECOND


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def first_by_key(items, key):
    return {
        group_key: group[0] for group_key, group in group_by_key(items, key).items()
    }


def last_by_key(items, key):
    return {key(item): item for item in items}


class ParsedLine(SimpleNamespace):
    """A table row together with the fields parsed from its JSON payload."""

    def __init__(self, body, **row):
        super().__init__(row=tuple(row.values()), body=body, **row)
        self.json = payload = load(body)
        self.is_object = isinstance(payload, dict)
        self.is_reply = get_typed_field(payload, "in_reply_to_status_id") is not None
        self.post_id = get_int_field(payload, "id")
        self.ms = get_int_field(payload, "timestamp_ms", 10**14)
        self.author = get_int_field(payload, "user.id")
        self.handle = get_typed_field(payload, "user.screen_name", str)
        self.parent = get_int_field(payload, "in_reply_to_status_id")
        self.reposted = get_int_field(payload, "retweeted_status.id")
        required_values = {
            "null_value": body,
            "not_object": self.is_object or None,
            "bad_id": self.post_id,
            "bad_user": get_typed_field(payload, "user", dict),
            "bad_handle": self.handle,
            "bad_time": self.ms,
            "bad_created_at": get_typed_field(payload, "created_at", str),
            "bad_text": get_typed_field(payload, "text", str),
        }
        self.defect = next(
            (reason for reason, value in required_values.items() if value is None), None
        )
        self.is_post = self.defect is None
        self.is_document = (
            self.post_id is not None and required_values["bad_user"] is not None
        )
        self.in_range = (
            self.ms is not None and "timestamp_ms" in body and LO < self.ms < HI
        )
        self.document = (
            self.post_id,
            self.handle,
            get_typed_field(payload, "retweeted", bool),
            body,
        )
        if self.is_post:
            self.key = (*instant(self.ms).timetuple()[:4], self.post_id)
            nested_fields = [
                None if payload.get(name) is None else json.dumps(payload[name])
                for name in ("entities", "user")
            ]
            scalar_fields = (
                str(self.post_id),
                payload["created_at"],
                self.handle,
                payload["text"],
            )
            self.wide = (*self.key, *scalar_fields, 0, 0, *nested_fields, body)


def decompress_body(body):
    try:
        return gzip.decompress(body) if body else None
    except (OSError, EOFError, zlib.error):
        return None


def read_gzip_lines(body):
    lines = re.split(
        "\r\n|\n|\r", (decompress_body(body) or b"").decode(errors="replace")
    )
    return lines if lines[-1] else lines[:-1]


def first_documents(lines):
    return first_by_key(
        [line for line in lines if line.is_document and not line.is_reply],
        lambda line: line.post_id,
    )


def last_posts(lines):
    return last_by_key(
        [line for line in lines if line.is_post and not line.is_reply],
        lambda line: line.key,
    )


class ExpectedResults:
    """Expected output for plans with exact results: one method per plan, returning rows as tuples."""

    def __init__(self, data_dir):
        def read_table(name):
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        def read_parsed_lines(name, json_col, *order_cols):
            return [
                ParsedLine(row[json_col], **row)
                for row in sorted(
                    read_table(name), key=lambda row: [row[col] for col in order_cols]
                )
            ]

        self.feed = read_parsed_lines("feed_lines", "line", "received_at", "line_id")
        self.log = read_parsed_lines(
            "topic_log", "msg_value", "logged_at", "log_partition", "log_offset"
        )
        self.posts = read_parsed_lines(
            "stored_posts", "raw_tweet", "year", "month", "date", "hour", "id"
        )
        self.docs = read_parsed_lines("stored_docs", "doc", "_id")
        self.files, self.runs, self.meta, self.labels, self.archive, self.changes = (
            [SimpleNamespace(**row) for row in read_table(name)]
            for name in (
                "replay_files",
                "job_runs",
                "handle_meta",
                "account_labels",
                "archive_files",
                "wide_changes",
            )
        )
        self.wide = {post.row[:5]: post.row for post in self.posts}
        self.store = {doc.row[0]: doc.row for doc in self.docs}
        self.deliveries = [record for record in self.log if record.is_post]
        self.first = first_by_key(self.deliveries, lambda record: record.post_id)
        self.authored = [
            post for post in self.first.values() if post.author is not None
        ]
        self.timed = [
            post for post in self.posts if post.ms is not None and not post.is_reply
        ]
        self.stop = max(
            (
                run.stopped_at
                for run in self.runs
                if run.job == "persist" and run.stopped_at
            ),
            default=None,
        )

    @cached_property
    def modes(self):
        runs = [run for run in self.runs if run.job == "ingest"]
        return {
            run.run_id: "replay" if lower(run.stream_type) == "replay" else "live"
            for run in runs
        }

    @cached_property
    def entries(self):
        min_timestamp = datetime.min.replace(tzinfo=UTC)
        sorted_entries = sorted(
            self.meta,
            key=lambda entry: (entry.updated_at or min_timestamp, entry.meta_id),
        )
        return {
            entry.tweet_handle.lower(): entry
            for entry in sorted_entries
            if entry.tweet_handle is not None
        }

    def replayed(self, run_id):
        return [
            line
            for file in self.files
            if file.run_id == run_id
            for line in read_gzip_lines(file.body)
            if line
        ]

    # Ingestion.

    def ingest_live_feed(self):
        return [("posts", None, line.body) for line in self.feed if line.body]

    def ingest_replay_feed(self):
        return [
            ("posts", None, line)
            for file in self.files
            for line in read_gzip_lines(file.body)
            if line
        ]

    def ingest_by_mode(self):
        for run_id, mode in self.modes.items():
            live_lines = [
                line.body for line in self.feed if line.body and line.run_id == run_id
            ]
            lines = live_lines if mode == "live" else self.replayed(run_id)
            yield run_id, mode, len(lines), sum(len(line.encode()) for line in lines)

    def stream_drop_backfill_repeats(self):
        last_seen = {}
        for line in self.feed:
            if line.is_post:
                if line.post_id not in last_seen or line.received_at - last_seen[
                    line.post_id
                ] > timedelta(seconds=300):
                    yield line.line_id, line.post_id, line.body
                last_seen[line.post_id] = line.received_at
            elif line.body:
                yield line.line_id, None, line.body

    def select_replay_period(self):
        def parse_minute(text):
            match = re.fullmatch("([0-9]{4})" + "([0-9]{2})" * 4, text or "")
            try:
                return match and datetime(*map(int, match.groups()), tzinfo=UTC)
            except ValueError:
                return None

        for run in self.runs:
            start, end = parse_minute(run.from_date), parse_minute(run.to_date)
            if self.modes.get(run.run_id) == "replay" and start and end:
                posts = [
                    line
                    for line in map(ParsedLine, self.replayed(run.run_id))
                    if line.is_post
                ]
                delivery_counts = Counter(
                    (post.post_id, post.ms)
                    for post in posts
                    if start <= instant(post.ms) < end
                )
                yield from ((run.run_id, *key, n) for key, n in delivery_counts.items())

    def fill_log_from_replay(self):
        files = sorted(self.files, key=lambda file: (file.fetched_at, file.file_id))
        lines = [
            ParsedLine(line, file_id=file.file_id)
            for file in files
            for line in read_gzip_lines(file.body)
        ]
        posts = first_by_key(
            [line for line in lines if line.is_post], lambda line: line.post_id
        )
        return [
            (key, post.file_id, post.body)
            for key, post in posts.items()
            if key not in self.first
        ]

    # Consumers.

    def persist_documents(self):
        return (
            {key: line.document for key, line in first_documents(self.log).items()}
            | self.store
        ).values()

    def persist_wide_rows(self):
        return (
            self.wide | {key: line.wide for key, line in last_posts(self.log).items()}
        ).values()

    def persist_both_stores(self):
        yield from (
            ("docs", row[0], 0, 0, 0, 0, row[1], row[3])
            for row in self.persist_documents()
        )
        yield from (
            ("wide", row[4], *row[:4], row[7], row[13])
            for row in self.persist_wide_rows()
        )

    def persist_resume_after_stop(self):
        backlog = [
            line
            for line in self.log
            if not self.stop or line.logged_at >= self.stop - timedelta(seconds=10)
        ]
        for key, line in first_documents(backlog).items():
            outcome = (
                ("kept", self.store[key][3])
                if key in self.store
                else ("inserted", line.body)
            )
            yield "docs", key, 0, 0, 0, 0, *outcome
        for key, line in last_posts(backlog).items():
            yield "wide", key[4], *key[:4], (
                "replaced" if key in self.wide else "inserted"
            ), line.body

    def persist_from_log_end(self):
        files = sorted(self.files, key=lambda file: (file.fetched_at, file.file_id))
        lines = [
            ParsedLine(line) for file in files for line in read_gzip_lines(file.body)
        ]
        docs = {
            key: line.document for key, line in first_documents(lines).items()
        } | self.store
        wide = self.wide | {key: line.wide for key, line in last_posts(lines).items()}
        yield from (
            ("docs", row[0], 0, 0, 0, 0, row[1], row[3]) for row in docs.values()
        )
        yield from (
            ("wide", row[4], *row[:4], row[7], row[13]) for row in wide.values()
        )

    def persist_nested_documents(self):
        for line in first_documents(self.log).values():
            fields = line.json | dict(
                zip(("_id", "tweet_handle", "retweet"), line.document)
            )
            yield *line.document[:3], line.author, get_typed_field(
                line.json, "text", str
            ), len(fields), json.dumps(fields)

    def feed_to_stores(self):
        rows_by_id = group_by_key(
            sorted(last_posts(self.feed).items()), lambda item: item[0][4]
        )
        for key, line in first_documents(self.feed).items():
            yield key, line.body, len(rows_by_id[key]), (
                rows_by_id[key][-1][1].body if rows_by_id[key] else None
            )

    def tail_log_from_start(self):
        for records in group_by_key(
            self.log, lambda record: record.log_partition
        ).values():
            start_offset = min(
                (
                    record.log_offset
                    for record in records
                    if record.logged_at >= instant(HI)
                ),
                default=2**63,
            )
            yield from (
                (*record.row[:2], *record.row[4:])
                for record in records
                if record.log_offset >= start_offset
            )

    def split_replies(self):
        for line in self.log:
            route = "reply" if line.is_reply else "kept" if line.is_object else "broken"
            yield *line.row[:2], route, line.body, line.parent

    def filter_log_by_time(self):
        return [
            (*line.row[:2], line.ms, line.body) for line in self.log if line.in_range
        ]

    def flatten_posts(self):
        return [
            (*line.row[:2], *line.wide) for line in self.deliveries if not line.is_reply
        ]

    def quarantine_records(self):
        for line in self.log:
            for store, is_valid in (("docs", line.is_document), ("wide", line.is_post)):
                if not is_valid and not line.is_reply:
                    yield *line.row[:2], store, line.defect, line.body

    # Maintenance.

    def recover_time_range(self):
        return [
            line.wide
            for line in last_posts(
                [line for line in self.log if line.in_range]
            ).values()
        ]

    def recover_into_store(self):
        return (
            self.wide | {row[:5]: row for row in self.recover_time_range()}
        ).values()

    def recover_downtime(self):
        def is_job_running(timestamp):
            runs = [run for run in self.runs if run.job == "persist" and run.started_at]
            return any(
                run.started_at <= timestamp
                and (not run.stopped_at or timestamp < run.stopped_at)
                for run in runs
            )

        missed = last_posts(
            [line for line in self.log if not is_job_running(line.logged_at)]
        )
        return [
            (*key, line.handle, line.body, line.logged_at)
            for key, line in missed.items()
            if key not in self.wide
        ]

    def recover_lossy_hours(self):
        deleted_ids = {
            get_int_field(line.json, "delete.status.id") for line in self.log
        }
        expected = [
            line
            for line in last_posts(self.log).values()
            if line.post_id not in deleted_ids
        ]
        missing = [line for line in expected if line.key not in self.wide]
        n_expected, n_missing = (
            Counter(line.key[:4] for line in lines) for lines in (expected, missing)
        )
        to_backfill = [
            line
            for line in missing
            if n_missing[line.key[:4]] * 10 > n_expected[line.key[:4]]
        ]
        return [(*line.key, line.handle, line.body) for line in to_backfill]

    def rebuild_documents(self):
        return [
            line.document
            for key, line in first_documents(self.posts).items()
            if key not in self.store
        ]

    def rebuild_wide_rows(self):
        return [
            line.wide
            for key, line in last_posts(self.docs[::-1]).items()
            if key not in self.wide
        ]

    def migrate_rekey(self):
        deduplicated = last_by_key(
            self.timed, lambda post: (*post.row[:3], post.ms, post.id)
        )
        return [
            (*key, *post.row[5:9], 0, 0, *post.row[11:])
            for key, post in deduplicated.items()
        ]

    def migrate_by_handle(self):
        deduplicated = last_by_key(
            self.timed, lambda post: (lower(post.tweet_handle), post.ms, post.id)
        )
        return [
            (*key, *post.row[5:9], 0, 0, *post.row[11:])
            for key, post in deduplicated.items()
            if key[0] is not None
        ]

    def migrate_with_catch_up(self):
        table = {row[:5]: (row[7], row[13], "table") for row in self.migrate_rekey()}
        for line in self.deliveries:
            if not line.is_reply and line.logged_at >= datetime(
                2016, 11, 19, 12, tzinfo=UTC
            ):
                table[*line.key[:3], line.ms, line.post_id] = (
                    line.handle,
                    line.body,
                    "log",
                )
        return [key + values for key, values in table.items()]

    def repair_stored_rows(self):
        non_replies = [post for post in self.posts if not post.is_reply]
        table = {post.row[:5]: post.row for post in non_replies if not post.is_post}
        for post in sorted(
            (post for post in non_replies if post.is_post),
            key=lambda post: post.key == post.row[:5],
        ):
            table[post.key] = (*post.wide[:9], *post.row[9:11], *post.wide[11:])
        return table.values()

    def refresh_engagement_counts(self):
        reposts = group_by_key(self.log, lambda line: line.reposted)
        for post in self.posts:
            counts = []
            for stored, name in zip(
                post.row[9:11], ("favorite_count", "retweet_count"), strict=True
            ):
                observed_counts = [
                    get_int_field(line.json, f"retweeted_status.{name}")
                    for line in reposts[post.id]
                ]
                counts.append(
                    max(
                        (
                            min(n, 32767)
                            for n in [stored, *observed_counts]
                            if n is not None
                        ),
                        default=None,
                    )
                )
            yield *post.row[:5], *counts

    def apply_delete_notices(self):
        deleted_ids = {
            get_int_field(line.json, "delete.status.id") for line in self.log
        }
        yield from (
            ("docs", row[0], 0, 0, 0, 0, row[1])
            for row in self.store.values()
            if row[0] not in deleted_ids
        )
        yield from (
            ("wide", row[4], *row[:4], row[7])
            for row in self.wide.values()
            if row[4] not in deleted_ids
        )

    def archive_stored_days(self):
        return [row for row in self.wide.values() if row[:3] < (2016, 11, 7)]

    def restore_archived_days(self):
        def null_if_invalid(value, bits):
            is_valid = (
                type(value) is int and -(2**bits) <= value < 2**bits
                if bits
                else isinstance(value, str)
            )
            return value if is_valid else None

        int_bits = dict.fromkeys(
            ("year", "month", "date", "hour", "favourite_count", "retweet_count"), 15
        ) | {"id": 63}
        columns = "year month date hour id id_str created_at tweet_handle text favourite_count retweet_count".split()
        columns += ["entities", "user", "raw_tweet"]
        restored = {}
        for file in sorted(
            self.archive, key=lambda file: (file.archived_at, file.file_id)
        ):
            day = file.year, file.month, file.date
            for record in map(load, read_gzip_lines(file.body)):
                row = tuple(
                    null_if_invalid(get_typed_field(record, name), int_bits.get(name))
                    for name in columns
                )
                if None not in row[:5] and (2016, 9, 30) <= row[:3] == day <= (
                    2016,
                    10,
                    24,
                ):
                    restored[row[:5]] = row
        return (restored | self.wide).values()

    def compact_wide_table(self):
        sorted_changes = sorted(
            self.changes, key=lambda change: (change.changed_at, change.change_id)
        )
        rows = [
            (tuple(vars(change).values())[4:], change.deleted)
            for change in sorted_changes
        ]
        return filter(
            None,
            (
                self.wide | {row[:5]: None if deleted else row for row, deleted in rows}
            ).values(),
        )

    def report_tracked_handles(self):
        follower_counts = defaultdict(list)
        reposters = defaultdict(list)
        mentioners = defaultdict(list)
        for post in sorted(
            (doc for doc in self.docs if doc.is_post), key=lambda doc: doc.ms
        ):
            author = post.handle.lower()
            day = instant(post.ms).date()
            follower_counts[author, day].append(
                get_int_field(post.json, "user.followers_count")
            )
            engagements, users = (
                mentioners,
                get_typed_field(post.json, "entities.user_mentions", list) or [],
            )
            if post.reposted is not None:
                engagements, users = reposters, [
                    get_typed_field(post.json, "retweeted_status.user")
                ]
            for handle in {
                lower(get_typed_field(user, "screen_name", str)) for user in users
            } - {author, None}:
                engagements[handle, day].append(author)
        tracked_handles = {lower(entry.tweet_handle) for entry in self.meta}
        last_followers = {}
        for key in sorted(
            key
            for key in {*follower_counts, *reposters, *mentioners}
            if key[0] in tracked_handles
        ):
            followers = next(
                (n for n in follower_counts[key][::-1] if n is not None), None
            )
            delta = None
            if followers is not None:
                delta, last_followers[key[0]] = (
                    followers - last_followers[key[0]]
                    if key[0] in last_followers
                    else None
                ), followers
            engaged_authors = {*reposters[key], *mentioners[key]}
            yield *key, len(follower_counts[key]), len(reposters[key]), len(
                mentioners[key]
            ), len(engaged_authors), followers, delta

    def export_documents(self):
        for doc in self.docs:
            if doc.is_object:
                extra_fields = {
                    "_id": doc.row[0],
                    "tweet_handle": doc.tweet_handle,
                    "retweet": doc.retweet,
                }
                yield (json.dumps(doc.json | extra_fields),)

    def compact_log(self):
        first_offsets, last_offsets = (
            {line.row[:2] for line in deduplicate(self.log).values()}
            for deduplicate in (first_documents, last_posts)
        )
        flagged = [
            (
                *line.row[:3],
                line.body,
                line.row[:2] in first_offsets,
                line.row[:2] in last_offsets,
            )
            for line in self.log
        ]
        return [row for row in flagged if any(row[4:])]

    # Health checks.

    def check_replay_files(self):
        for file in self.files:
            content, lines = decompress_body(file.body), read_gzip_lines(file.body)
            timestamps = [line.ms for line in map(ParsedLine, lines) if line.is_post]
            if content is None:
                yield file.file_id, False, *[None] * 6
            else:
                time_range = min(timestamps, default=None), max(
                    timestamps, default=None
                )
                yield file.file_id, True, len(content), len(lines), lines.count(
                    ""
                ), len(timestamps), *time_range

    def find_unsent_lines(self):
        log_counts = Counter(line.body for line in self.log)
        for text, lines in group_by_key(self.feed, lambda line: line.body).items():
            if text and len(lines) > log_counts[text]:
                yield text, len(lines), log_counts[text], lines[0].received_at

    def find_feed_silences(self):
        for start, end in pairwise(line.received_at for line in self.feed):
            if end - start > timedelta(seconds=300):
                rounded_up = end + timedelta(
                    minutes=1 if end.second or end.microsecond else 0
                )
                yield start, end, f"{start:%Y%m%d%H%M}", f"{rounded_up:%Y%m%d%H%M}"

    def summarize_connections(self):
        for connection_id, lines in group_by_key(
            self.feed, lambda line: line.connection_id
        ).items():
            sorted_lines = sorted(lines, key=lambda line: line.line_id)
            errors = [
                text
                for line in sorted_lines
                if (text := get_typed_field(line.json, "error.message", str))
                is not None
            ]
            yield (
                *(
                    connection_id,
                    lines[0].received_at,
                    lines[-1].received_at,
                    len(lines),
                ),
                sum(not line.body for line in lines),
                sum(bool(line.body) and not line.is_object for line in lines),
                sum(line.is_post for line in lines),
                sum(
                    get_int_field(line.json, "delete.status.id") is not None
                    for line in lines
                ),
                max(get_int_field(line.json, "limit.track") or 0 for line in lines),
                sum(
                    get_typed_field(line.json, "warn.message", str) is not None
                    for line in lines
                ),
                errors[-1] if errors else None,
            )

    def report_redeliveries(self):
        for key, lines in group_by_key(
            self.deliveries, lambda line: line.post_id
        ).items():
            if len(lines) > 1:
                distinct_counts = [
                    len({getattr(line, name) for line in lines})
                    for name in ("body", "log_partition", "key")
                ]
                yield key, len(lines), *distinct_counts, lines[0].logged_at, lines[
                    -1
                ].logged_at, lines[0].body != lines[-1].body

    def check_log_partitions(self):
        for partition, lines in group_by_key(
            self.log, lambda line: line.log_partition
        ).items():
            offsets = sorted(line.log_offset for line in lines)
            gap_sizes = [
                after - before - 1
                for before, after in pairwise(offsets)
                if after - before > 1
            ]
            backlog = [
                line.log_offset
                for line in lines
                if not self.stop or line.logged_at >= self.stop
            ]
            partition_stats = (
                offsets[0],
                offsets[-1],
                len(offsets),
                len(gap_sizes),
                sum(gap_sizes),
                lines[0].logged_at,
            )
            yield partition, *partition_stats, len(backlog), min(backlog, default=None)

    def census_json_paths(self):
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }

        def walk(path, value):
            yield path, type_names.get(type(value), "number")
            for name, child in value.items() if isinstance(value, dict) else []:
                yield from walk(f"{path}.{name}", child)
            for child in value if isinstance(value, list) else []:
                yield from walk(f"{path}[]", child)

        timestamps_by_path = defaultdict(list)
        for line in self.log:
            for typed_path in (
                {
                    typed_path
                    for field in line.json.items()
                    for typed_path in walk(*field)
                }
                if line.is_object
                else []
            ):
                timestamps_by_path[typed_path].append(line.logged_at)
        return [
            (*typed_path, len(timestamps), timestamps[0], timestamps[-1])
            for typed_path, timestamps in timestamps_by_path.items()
        ]

    def find_new_documents(self):
        documents = [
            line for line in self.log if line.is_document and not line.is_reply
        ]
        groups = group_by_key(documents, lambda line: line.post_id)
        return [
            (key, len(lines), *lines[0].row[:3])
            for key, lines in groups.items()
            if key not in self.store
        ]

    def count_missing_by_hour(self):
        for hour, lines in group_by_key(
            last_posts(self.log).values(), lambda line: line.key[:4]
        ).items():
            body_matches = [
                self.wide[line.key][13] == line.body
                for line in lines
                if line.key in self.wide
            ]
            yield *hour, len(lines), len(lines) - len(body_matches), body_matches.count(
                False
            ), body_matches.count(True)

    def plan_recovery_spans(self):
        spans = []
        for *hour, n_logged, n_missing, _, _ in sorted(self.count_missing_by_hour()):
            start = (datetime(*hour, tzinfo=UTC) - EPOCH) // MILLISECOND
            if n_missing * 10 > n_logged:
                is_contiguous = spans and spans[-1][1] == start
                lo, _, n_hours, total_logged, total_missing = (
                    spans.pop() if is_contiguous else (start - 1, 0, 0, 0, 0)
                )
                spans.append(
                    (
                        lo,
                        start + HOUR_MS,
                        n_hours + 1,
                        total_logged + n_logged,
                        total_missing + n_missing,
                    )
                )
        return spans

    def reconcile_stores(self):
        rows_by_id = group_by_key(self.posts, lambda post: post.id)
        for key in set(rows_by_id) | set(self.store):
            if key not in self.store:
                yield key, "wide_only", len(rows_by_id[key])
            elif all(post.body != self.store[key][3] for post in rows_by_id[key]):
                yield key, "differs" if rows_by_id[key] else "docs_only", len(
                    rows_by_id[key]
                )

    def audit_stored_rows(self):
        id_counts = Counter(post.id for post in self.posts)
        for post in self.posts:
            violations = {
                "repeated_id": id_counts[post.id] > 1,
                "reply": post.is_reply,
                "bad_raw": not post.is_post,
            }
            if post.is_post:
                violations["key"] = post.key != post.row[:5]
                for index, name in enumerate(
                    ("id_str", "created_at", "tweet_handle", "text"), 5
                ):
                    violations[name] = post.row[index] != post.wide[index]
                for index, name in enumerate(("entities", "user"), 11):
                    stored = post.row[index]
                    expected = post.wide[index]
                    violations[name] = (
                        stored != expected
                        if None in (stored, expected)
                        else load(stored) != load(expected)
                    )
            yield from (
                (*post.row[:5], name)
                for name, is_violated in violations.items()
                if is_violated
            )

    def check_migration_counts(self):
        for day, posts in group_by_key(self.posts, lambda post: post.row[:3]).items():
            non_replies = [post for post in posts if not post.is_reply]
            timestamped = [post for post in non_replies if post.ms is not None]
            written = last_by_key(timestamped, lambda post: (post.ms, post.id)).values()
            dropped_counts = (
                len(posts) - len(non_replies),
                len(non_replies) - len(timestamped),
                len(timestamped) - len(written),
            )
            yield *day, len(posts), *dropped_counts, len(written), sum(
                any(post.row[9:11]) for post in written
            )

    def profile_stored_hours(self):
        for hour, posts in group_by_key(self.posts, lambda post: post.row[:4]).items():
            sizes = [len((post.body or "").encode()) for post in posts]
            handle_counts = Counter(
                post.tweet_handle.lower()
                for post in posts
                if post.tweet_handle is not None
            )
            most_common = min(
                handle_counts.items(),
                key=lambda item: (-item[1], item[0]),
                default=(None, 0),
            )
            yield *hour, len(posts), sum(sizes), max(sizes), len(
                handle_counts
            ), *most_common

    def approx_hot_keys(self):
        counts = Counter()
        for post in self.posts:
            tags = {
                ("hashtag", tag.lower())
                for tag in strings(load(post.entities), "hashtags", "text")
            }
            reposted_id = None if post.reposted is None else str(post.reposted)
            counts.update(
                [
                    ("handle", lower(post.tweet_handle)),
                    ("reposted_id", reposted_id),
                    *tags,
                ]
            )
        return [
            (*key, n)
            for key, n in counts.items()
            if key[1] is not None and n * 100 >= len(self.posts)
        ]

    # Analytics.

    def scan_stored_span(self):
        for post in self.posts:
            in_partition_range = (2016, 10, 31, 20) <= post.row[:4] <= (2016, 11, 2, 12)
            if in_partition_range and 1477945800000 < (post.ms or 0) < 1478088900000:
                yield *post.row[:5], post.ms, post.tweet_handle, post.text

    def latest_posts_by_handle(self):
        for handle, posts in group_by_key(
            self.timed, lambda post: lower(post.tweet_handle)
        ).items():
            deduplicated = last_by_key(
                sorted(posts, key=lambda post: post.ms), lambda post: post.id
            ).values()
            latest_posts = (
                sorted(deduplicated, key=lambda post: (-post.ms, -post.id))[:20]
                if handle is not None
                else []
            )
            yield from (
                (handle, rank, post.id, post.ms, post.text)
                for rank, post in enumerate(latest_posts, 1)
            )

    def top_hashtags_daily(self):
        for day, posts in group_by_key(self.posts, lambda post: post.row[:3]).items():
            ids_by_tag, handles_by_tag = defaultdict(set), defaultdict(set)
            for post in posts:
                for tag in strings(load(post.entities), "hashtags", "text"):
                    ids_by_tag[tag.lower()].add(post.id)
                    handles_by_tag[tag.lower()].add(lower(post.tweet_handle))
            for rank, tag in enumerate(
                sorted(ids_by_tag, key=lambda tag: (-len(ids_by_tag[tag]), tag))[:10], 1
            ):
                yield *day, rank, tag, len(ids_by_tag[tag]), len(
                    handles_by_tag[tag] - {None}
                )

    def count_rule_matches(self):
        matches = defaultdict(list)
        for post in self.first.values():
            tags = strings(post.json, "matching_rules", "tag") or {""}
            for tag in tags:
                matches[instant(post.ms).date(), tag].append(
                    (1, post.is_reply, len(tags) == 1)
                )
        return [
            (*key, *map(sum, zip(*flags, strict=True)))
            for key, flags in matches.items()
        ]

    def index_entities(self):
        index = set()
        for post in self.posts:
            entities = load(post.entities)
            index |= {
                ("hashtag", term.lower(), post.id)
                for term in strings(entities, "hashtags", "text")
            }
            index |= {
                ("mention", term.lower(), post.id)
                for term in strings(entities, "user_mentions", "screen_name")
            }
            index |= {
                ("url", term, post.id)
                for term in strings(entities, "urls", "expanded_url")
            }
        return index

    def enrich_with_handle_meta(self):
        for doc in self.docs:
            entry = self.entries.get(lower(doc.tweet_handle))
            yield *doc.row[:2], *(
                (entry.meta_id, entry.category, entry.region) if entry else [None] * 3
            )

    def track_handle_changes(self):
        for author, posts in group_by_key(
            self.authored, lambda post: post.author
        ).items():
            sorted_posts = sorted(posts, key=lambda post: (post.ms, post.post_id))
            runs = [
                list(run) for _, run in groupby(sorted_posts, lambda post: post.handle)
            ]
            for version, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
                yield author, version, run[0].handle, run[0].ms, next_run and next_run[
                    0
                ].ms, len(run)

    def resolve_reply_threads(self):
        for reply in (post for post in self.first.values() if post.is_reply):
            visited, current_id = set(), reply.post_id
            while (
                current_id in self.first
                and self.first[current_id].parent is not None
                and current_id not in visited
            ):
                visited.add(current_id)
                current_id = self.first[current_id].parent
            status = (
                "rooted"
                if current_id in self.first and not self.first[current_id].is_reply
                else "orphan"
            )
            yield reply.post_id, *(
                ("cycle", None, None)
                if current_id in visited
                else (status, current_id, len(visited))
            )

    def group_mutual_mentions(self):
        mentions = {
            (post.author, get_int_field(mention, "id"))
            for post in self.authored
            for mention in get_typed_field(post.json, "entities.user_mentions", list)
            or []
            if post.reposted is None
        }
        components = {}
        for source, target in mentions:
            if (
                source != target
                and (target, source) in mentions
                and target not in components.get(source, ())
            ):
                merged = components.get(source, {source}) | components.get(
                    target, {target}
                )
                components |= dict.fromkeys(merged, merged)
        return [
            (author, min(component), len(component))
            for author, component in components.items()
        ]

    # Streaming views.

    def count_batch_stages(self):
        for bucket, lines in group_by_key(
            self.log, lambda line: (line.logged_at - EPOCH) // timedelta(seconds=10)
        ).items():
            n_non_replies = sum(line.is_object and not line.is_reply for line in lines)
            yield instant(bucket * 10_000), len(lines), sum(
                line.in_range for line in lines
            ), n_non_replies

    def upsert_authors(self):
        sorted_posts = sorted(self.deliveries, key=lambda post: post.ms)
        for author, posts in group_by_key(
            sorted_posts, lambda post: post.author
        ).items():
            if author is not None:
                profile = get_typed_field(
                    posts[-1].json, "user.location", str
                ), get_int_field(posts[-1].json, "user.followers_count")
                yield author, posts[-1].handle, *profile, posts[0].ms, posts[-1].ms

    def stream_hourly_counts(self):
        for start, posts in group_by_key(
            self.first.values(), lambda post: instant(post.ms // HOUR_MS * HOUR_MS)
        ).items():
            n_reposts = sum(
                post.reposted is not None and not post.is_reply for post in posts
            )
            n_late = sum(
                post.logged_at > start + timedelta(minutes=70) for post in posts
            )
            authors = {post.author for post in posts} - {None}
            yield start, len(posts), sum(
                post.is_reply for post in posts
            ), n_reposts, len(authors), n_late

    def stream_trending_hashtags(self):
        counts = Counter(
            (post.ms // 900_000 - step_offset, tag)
            for post in self.first.values()
            for tag in {
                tag.lower() for tag in strings(post.json, "entities.hashtags", "text")
            }
            for step_offset in range(4)
            if not post.is_reply
        )
        rows = [
            (instant(start * 900_000), tag, n, counts[start - 4, tag])
            for (start, tag), n in counts.items()
        ]
        return [row for row in rows if row[2] >= max(3, 2 * row[3])]

    def stream_author_sessions(self):
        for author, posts in group_by_key(
            sorted(self.authored, key=lambda post: post.ms), lambda post: post.author
        ).items():
            boundaries = [
                index
                for index in range(1, len(posts))
                if posts[index].ms - posts[index - 1].ms > HOUR_MS // 2
            ]
            for session in (
                posts[start:end]
                for start, end in pairwise([0, *boundaries, len(posts)])
            ):
                yield author, session[0].ms, session[-1].ms, len(session), sum(
                    post.is_reply for post in session
                )

    def stream_first_hour_reposts(self):
        reposts = group_by_key(self.first.values(), lambda post: post.reposted)
        for post in (post for post in reposts[None] if not post.is_reply):
            delays = [
                repost.ms - post.ms
                for repost in reposts[post.post_id]
                if 0 <= repost.ms - post.ms <= HOUR_MS
            ]
            yield post.post_id, post.ms, len(delays), min(delays, default=None)

    def stream_replies_to_stored(self):
        for parent_id, posts in group_by_key(
            self.first.values(), lambda post: post.parent
        ).items():
            if parent_id in self.store:
                timestamps = [post.ms for post in posts]
                authors = {post.author for post in posts} - {None}
                yield parent_id, self.store[parent_id][1], len(posts), len(
                    authors
                ), min(timestamps), max(timestamps)


def compute_exact_page_rank(weights):
    """Compute PageRank scores from a ``{(source, target): weight}`` mapping by solving the linear system."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    matrix = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        matrix[node_index[target], node_index[source]] = weight
    matrix[:, matrix.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
            strict=True,
        )
    )
