"""Generate a small dataset of edge cases. All posts and data corruption are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from postflow.schemas import WIDE_LAYOUT
from postflow.sources.dataset import TABLE_SCHEMAS
from tests.brute_force import HI, HOUR_MS, LO, ParsedLine, instant

FIRST_ID = 798_000_000_000_000_000
MISSING = object()

# Time boundaries used by the plans, plus an epoch-seconds value that falls in 1970 when read as milliseconds.
ANCHORS_MS = [
    LO,
    LO,
    LO,
    HI,
    HI,
    1477945800000,
    1478088900000,
    1478476800000,
    1479556800000,
    1478716200,
]
STEPS_MS = [
    -HOUR_MS,
    -1,
    0,
    0,
    1,
    300_000,
    300_001,
    HOUR_MS // 2,
    HOUR_MS // 2 + 1,
    HOUR_MS,
    HOUR_MS + 1,
    2 * HOUR_MS,
]
HANDLES = ["Ann", "ann", "ANN ", "bob", "", "İris", "ΟΔΟΣ", "\uffee", "😀"]
TAGS = ["Rain", "rain", "SUN", "ΟΔΟΣ", "\uffee", "😀", "", None, 7, *"abcdefgh"]
INVALID_INTEGERS = ["", " 5", "5\n", "+5", "\u0665", -5, 5.0, 1e3, 2**63, 10**14]
INVALID_VALUES = [MISSING, None, *INVALID_INTEGERS, True, False, 0, [], {"x": 1}]
MALFORMED_LINES = [
    *(
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        "{}",
        " { } ",
        "{,}",
        "<html>busy</html>",
        "é",
        "}",
    ),
    *(
        "{'id':1}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":1,}',
        '{"id":1,"user":{"a":tru,"b":1}}',
        '{"a":"\t"}',
    ),
    '{"limit":{"track":3,"timestamp_ms":"1478716200005"}}',
    *(
        '{"limit":{"track":"41"}}',
        '{"warn":{"message":""}}',
        '{"error":{"message":"bye"}}',
        '{"error":{"message":7}}',
    ),
    *(
        '{"_id":1,"retweet":"own","id":9,"user":{}}',
        '{\r\n"id":10,\n"user":{"_id":2}}\n',
        '{"\\u005fid":3}',
    ),
    '{"info":"timestamp_ms and \\"in_reply_to_status_id\\":5 are only mentioned"}',
    '{"":{"":[[1,"2",{"a.b":null}],[],{}],"ID":-1.5e-3},"k\\"9\\\\":"v\\":","true":false}',
    '{"id":"007","user":{"n":1,"n":1},"user":{"n":1,"n":1}}',
    '{"id":8,"user":"{\\"screen_name\\":\\"quoted\\"}","created_at":"","text":"","timestamp_ms":1478716200009}',
]


def make_post_json(post_id, ms, author=1, handle="ann", **members):
    """Serialize a post as a JSON line, omitting fields set to ``MISSING``."""
    user = {"id": author, "screen_name": handle}
    post = {
        "id": post_id,
        "created_at": "then",
        "timestamp_ms": str(ms),
        "text": "hello",
        "user": user,
    } | members
    return json.dumps(
        {name: value for name, value in post.items() if value is not MISSING}
    )


def write_table(path, table_name, rows):
    """Write tuples to a Parquet file using the named table's schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_dataset(output_dir, **tables):
    """Write a dataset directory, creating empty tables for any that are not provided."""
    for name in TABLE_SCHEMAS:
        write_table(f"{output_dir}/{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


class EdgeCaseRowGenerator:
    """Generate rows from small value pools to force duplicate keys, timestamp ties and exact boundary values."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.lines = [self.line() for _ in range(450)] + MALFORMED_LINES

    def sometimes(self, probability):
        return self.random.random() < probability

    def post_id(self):
        return self.pick([int, int, str])(
            FIRST_ID + self.pick([0, *[self.random.randrange(200)] * 5])
        )

    def ms(self):
        return self.pick(ANCHORS_MS) + self.pick(STEPS_MS)

    def moment(self):
        return instant(self.ms()) + timedelta(
            microseconds=self.pick([0, 0, 0, 1, -1, -10_000_000, 600_000_000])
        )

    def some(self, factory):
        return [
            self.pick([factory()] * 8 + [None, "x"])
            for _ in range(self.random.randrange(4))
        ]

    def line(self):
        pick, with_probability = self.pick, self.sometimes
        if with_probability(0.04):
            delete_event = json.dumps({"delete": {"status": {"id": self.post_id()}}})
            return pick([delete_event, delete_event.replace("delete", "d\\u0065lete")])
        author_id = pick([1, self.random.randrange(14)])
        user = {
            "id": author_id,
            "screen_name": pick(HANDLES),
            "location": pick(["Oslo", None, 3]),
        }
        entities = {
            "hashtags": self.some(lambda: {"text": pick([pick(TAGS), "rain"])}),
            "urls": self.some(
                lambda: {
                    "expanded_url": pick(
                        ["https://a.example/X", "https://a.example/x", ""]
                    )
                }
            ),
            "user_mentions": self.some(
                lambda: {"id": self.random.randrange(14), "screen_name": pick(HANDLES)}
            ),
        }
        post = {
            "id": self.post_id(),
            "created_at": pick(["Wed Nov 09 18:30:00 +0000 2016", ""]),
            "timestamp_ms": pick([str, int])(self.ms()),
            "text": pick(
                [
                    "",
                    "plain words",
                    'line\nbreak "quoted" \\ \u2028\x85 😀',
                    "long " * pick([2, 7000]),
                ]
            ),
            "retweeted": pick([True, False, "true"]),
            "user": user | {"followers_count": pick([0, 9, "12", -1])},
            "entities": entities,
            "matching_rules": self.some(lambda: {"tag": pick(TAGS[:9])}),
            "in_reply_to_status_id": self.post_id() if with_probability(0.3) else None,
        }
        counts = {
            name: pick([0, 3, "9", 40_000, None, -2])
            for name in ("favorite_count", "retweet_count")
        }
        original = {
            "id": self.post_id(),
            "in_reply_to_status_id": 5,
            "user": {"id": self.random.randrange(16)},
        }
        original["user"]["screen_name"] = HANDLES[original["user"]["id"] % len(HANDLES)]
        original |= counts
        if with_probability(0.3):
            post["retweeted_status"] = original
        if with_probability(0.35):
            target = pick([post, post, post, post["user"], entities, original])
            name = pick(list(target))
            invalid_value = pick(INVALID_VALUES)
            target[name] = invalid_value
            if invalid_value is MISSING:
                del target[name]
        shuffled = dict(self.random.sample(list(post.items()), len(post)))
        text = json.dumps(
            shuffled,
            ensure_ascii=with_probability(0.5),
            separators=pick([(",", ":"), (" , ", " : ")]),
        )
        with_escaped_key = text.replace("timestamp_ms", "timestamp\\u005fms")
        variants = [
            f" {text}\t ",
            text[:-1],
            f"{text}x",
            text + text,
            f"{text}}}",
            f"[{text}]",
            f"\ufeff{text}",
        ]
        return pick([*variants, with_escaped_key]) if with_probability(0.12) else text

    def topic_log(self):
        positions = self.random.sample(list(product(range(3), range(-5, 260))), 700)
        lines = self.lines + self.random.choices(
            self.lines, k=len(positions) - len(self.lines)
        )
        rows = [
            (*position, self.moment(), "posts", None, line)
            for position, line in zip(positions, lines, strict=True)
        ]
        return [*rows, (9, 2**40, instant(LO), "other", "key", self.lines[0])]

    def feed_lines(self):
        texts = [
            *self.lines,
            *MALFORMED_LINES,
            *MALFORMED_LINES,
            *[""] * 40,
            *(self.line() for _ in range(20)),
        ]
        return [
            (n, self.pick([1, 2, 3, 99, None]), n % 3, self.moment(), self.pick(texts))
            for n in range(400)
        ]

    def replay_files(self):
        def make_payload():
            lines = [
                self.pick([self.line(), self.line().replace("7980", "7990"), "", " "])
                for _ in range(15)
            ]
            text = "".join(
                line + self.pick(["\n", "\r\n", "\r"]) for line in lines
            ) + self.pick(["", self.line()])
            return text.encode().replace(b"plain", b"pl\xffa\xe2\x82in")

        compressed = gzip.compress(make_payload())
        payload = make_payload()
        corrupt_files = [
            None,
            b"",
            b"not gzip",
            compressed[:-3],
            compressed[:-8] + bytes(8),
            compressed + b"junk",
            compressed + compressed[:20],
        ]
        valid_files = [
            gzip.compress(b""),
            gzip.compress(b"\n"),
            compressed,
            compressed,
            gzip.compress(b"a\r") + gzip.compress(b"\nb"),
        ]
        valid_files += [gzip.compress(payload[:99]) + gzip.compress(payload[99:])]
        valid_files += [gzip.compress(make_payload()) for _ in range(20)]
        run_ids = [1, 3, 3, 4, 5, 6, None]
        return [
            (n, self.pick(run_ids), self.moment(), data)
            for n, data in enumerate(corrupt_files + valid_files)
        ]

    def stored_posts(self):
        rows = {}
        for line in map(ParsedLine, self.random.choices(self.lines, k=450)):
            fallback_row = (
                2016,
                11,
                self.pick([1, 9]),
                18,
                int(self.post_id()),
                *[None] * 8,
                line.body,
            )
            row = list(line.wide if line.is_post else fallback_row)
            row[9:11] = self.pick([0, 0, 5, -4, None]), self.pick([0, 0, 32767, None])
            if self.sometimes(0.25):
                row[self.pick([2, 3, 3, 3, 4])] += self.pick([-1, 1, 5])
            if self.sometimes(0.25):
                index = self.pick([5, 6, 7, 8, 11, 12])
                row[index] = self.pick(
                    [
                        None,
                        "",
                        "null",
                        f"{row[index]} ",
                        f"{row[index]}]",
                        f"{row[index]}".upper(),
                    ]
                )
            rows[tuple(row[:5])] = tuple(row)
        return list(rows.values())

    def stored_docs(self):
        rows = {}
        texts = [*self.random.choices(self.lines, k=120), *MALFORMED_LINES]
        for line in (ParsedLine(text) for text in texts if text is not None):
            key = (
                line.post_id
                if line.is_document and self.sometimes(0.8)
                else int(self.post_id())
            )
            rows[key] = (
                key,
                self.pick([line.handle, line.handle, None]),
                None,
                line.body,
            )
        return list(rows.values())

    def job_runs(self):
        period = ("201611091830", "201611091930")
        settings = [("live", *period), (None, None, None), ("RePlay", *period)]
        settings += [
            ("replay", "197001010000", "201611160745"),
            ("replay", period[0], "201611310000"),
        ]
        settings += [("replay ", *period), ("replay", "201611091860", " ")]
        runs = [("ingest", *setting, None, None) for setting in settings] + [
            ("Ingest", "replay", *period, None, None)
        ]
        uptime_intervals = [
            (LO - HOUR_MS, LO),
            (LO - 1, LO + 1),
            (LO + HOUR_MS, LO + HOUR_MS),
            (HI + HOUR_MS, HI),
            (HI + 2 * HOUR_MS, None),
        ]
        runs += [
            ("persist", None, None, None, instant(start), stop and instant(stop))
            for start, stop in uptime_intervals
        ]
        runs += [("persist", None, None, None, None, instant(LO + 2 * HOUR_MS))]
        return [(n, *run) for n, run in enumerate(runs, 1)]

    def handle_meta(self):
        timestamps = [None, instant(LO), instant(HI)]
        categories = ["news", "sport", None]
        handles = [*HANDLES[:7], None]
        return [
            (
                n,
                self.pick(handles),
                self.pick(categories),
                f"r{n}",
                self.pick(timestamps),
            )
            for n in range(25)
        ]

    def account_labels(self):
        return [
            (self.random.randrange(16), self.pick([True, False, None]))
            for _ in range(20)
        ]

    def archive_files(self):
        def make_archive_line(day):
            row = dict(
                zip(
                    WIDE_LAYOUT.names,
                    (
                        *day,
                        self.pick([0, 23]),
                        self.random.randrange(6),
                        *self.pick(non_key_values),
                    ),
                )
            )
            if self.sometimes(0.4):
                row[self.pick(WIDE_LAYOUT.names)] = self.pick(
                    [*INVALID_VALUES[1:], "7", 40_000, -(2**63)]
                )
            text = json.dumps(row | {"other": [1]}, ensure_ascii=self.sometimes(0.5))
            return self.pick([text] * 9 + [text[:-1], f"[{text}]", ""])

        non_key_values = [row[5:] for row in self.stored_posts()]
        days = [
            (2016, 9, 29),
            (2016, 9, 30),
            (2016, 10, 24),
            (2016, 10, 25),
            (1970, 10, 1),
        ] * 4
        texts = [
            "\n".join(
                make_archive_line(self.pick([day] * 30 + days)) for _ in range(20)
            )
            for day in days
        ]
        payloads = [gzip.compress(text.encode()) for text in texts]
        payloads[1:3] = None, payloads[2][:-5]
        return [
            (n, *day, instant(self.pick([LO, HI])), payload)
            for n, (day, payload) in enumerate(zip(days, payloads))
        ]

    def wide_changes(self):
        rows = self.stored_posts()
        changes = [
            (self.pick(rows[:40])[:5], self.pick(rows)[5:], self.random.randint(1, 4))
            for _ in range(120)
        ]
        return [
            (
                n,
                batch,
                instant(self.pick([LO, LO + 1, HI])),
                self.sometimes(0.3),
                *key,
                *values,
            )
            for n, (key, values, batch) in enumerate(changes)
        ]


def write_edge_case_dataset(output_dir, seed=1):
    generator = EdgeCaseRowGenerator(seed)
    return write_dataset(
        output_dir, **{name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )
