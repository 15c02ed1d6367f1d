"""Field definitions and classification rules for feed records.

``operators.parsing.parse_activity`` adds an ``activity`` struct column with the fields a job requests.
The column is null unless the line is exactly one JSON object. The expressions here read that column.

* A **post** has integer ``id`` and ``timestamp_ms`` fields and string ``created_at``, ``text`` and
  ``user.screen_name`` fields. Only posts are written to the wide table.
* A **document** requires only an integer ``id`` and a ``user`` object.
* A **reply** has any non-null ``in_reply_to_status_id``. Replies are excluded from all stores.
* A **repost** has an integer ``retweeted_status.id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.json_values import (
    Boolean,
    Handles,
    Integer,
    Integers,
    IsObject,
    IsPresent,
    LowerCaseStrings,
    String,
    Strings,
)

ACTIVITY = "activity"


class EpochMilliseconds(Integer):
    """An integer below 10^14, so that the derived year fits in the wide table's key."""

    max_digits = 14


FIELDS = {
    "id": Integer("id"),
    "timestamp_ms": EpochMilliseconds("timestamp_ms"),
    "created_at": String("created_at"),
    "text": String("text"),
    "source": String("source"),
    "retweeted": Boolean("retweeted"),
    "is_reply": IsPresent("in_reply_to_status_id"),
    "parent_id": Integer("in_reply_to_status_id"),
    "has_user": IsObject("user"),
    "user_id": Integer("user.id"),
    "screen_name": String("user.screen_name"),
    "location": String("user.location"),
    "joined_at": String("user.created_at"),
    "verified": Boolean("user.verified"),
    "followers_count": Integer("user.followers_count"),
    "friends_count": Integer("user.friends_count"),
    "reposted_id": Integer("retweeted_status.id"),
    "reposted_user_id": Integer("retweeted_status.user.id"),
    "reposted_screen_name": String("retweeted_status.user.screen_name"),
    "reposted_favourite_count": Integer("retweeted_status.favorite_count"),
    "reposted_retweet_count": Integer("retweeted_status.retweet_count"),
    "has_entities": IsObject("entities"),
    "hashtags": LowerCaseStrings("entities.hashtags", "text"),
    "urls": Strings("entities.urls", "expanded_url"),
    "mentioned_ids": Integers("entities.user_mentions", "id"),
    "mentioned_handles": Handles("entities.user_mentions", "screen_name"),
    "rule_tags": Strings("matching_rules", "tag"),
    "deleted_id": Integer("delete.status.id"),
    "withheld": Integer("limit.track"),
    "warning": String("warn.message"),
    "error": String("error.message"),
}

# Field definitions for the JSON in the wide table's ``entities`` column.
ENTITY_FIELDS = {
    "hashtags": LowerCaseStrings("hashtags", "text"),
    "urls": Strings("urls", "expanded_url"),
    "mentions": LowerCaseStrings("user_mentions", "screen_name"),
}

TIME_FIELDS = ("timestamp_ms", "is_reply")
DOCUMENT_FIELDS = ("id", "has_user", "screen_name", "retweeted", "is_reply")
POST_FIELDS = (
    "id",
    "has_user",
    "screen_name",
    "timestamp_ms",
    "created_at",
    "text",
    "is_reply",
)
WIDE_FIELDS = (*POST_FIELDS, "has_entities")


def field(name: str) -> Column:
    """Return a field of the parsed ``activity`` struct."""
    return F.col(f"{ACTIVITY}.{name}")


def is_reply() -> Column:
    """Return true for replies and false for everything else, including malformed lines."""
    return F.coalesce(field("is_reply"), F.lit(False))


def is_non_reply() -> Column:
    """Return true for JSON objects that aren't replies, including notices."""
    return F.equal_null(field("is_reply"), F.lit(False))


def is_post() -> Column:
    """Check whether the record is a post. Requires ``POST_FIELDS``."""
    required_fields = ("id", "timestamp_ms", "created_at", "text", "screen_name")
    return F.expr(
        " AND ".join(f"{ACTIVITY}.{name} IS NOT NULL" for name in required_fields)
    )


def is_document() -> Column:
    """Check whether the record can be stored as a document. Requires ``DOCUMENT_FIELDS``."""
    return F.isnotnull(field("id")) & field("has_user")


def may_have_timestamp(text: str) -> Column:
    """Build a prefilter to skip parsing lines without ``timestamp_ms``, which can't match any time range."""
    return F.contains(text, F.lit("timestamp_ms"))


def may_be_in_range(text: str, start_ms: int, end_ms: int) -> Column:
    """Build a substring prefilter on the raw line with no false negatives for the time range.

    Every timestamp in the range starts with one of two prefixes, unless its digits are Unicode-escaped.
    A narrower range gives longer prefixes, so fewer lines need to be parsed.
    """
    start_prefix = max(start_ms, 0)
    end_prefix = max(end_ms, 0)
    while end_prefix - start_prefix > 1:
        start_prefix = start_prefix // 10
        end_prefix = end_prefix // 10
    if start_prefix == 0:
        return may_have_timestamp(text)
    line = F.col(text)
    has_escaped_digit = line.contains("\\u003") & line.rlike(r"\\u003[0-9]")
    return (
        line.contains(str(start_prefix))
        | line.contains(str(end_prefix))
        | has_escaped_digit
    ) & may_have_timestamp(text)


def in_range(start_ms: int, end_ms: int) -> Column:
    """Check whether the record's timestamp is between the bounds, both exclusive."""
    timestamp_ms = field("timestamp_ms")
    return (timestamp_ms > start_ms) & (timestamp_ms < end_ms)


def syntax_error_reason(text: str) -> Column:
    """Return the reason the column named by ``text`` isn't a JSON object, or null if it is one."""
    return F.coalesce(
        F.when(F.isnull(text), "null_value"), F.when(F.isnull(ACTIVITY), "not_object")
    )


def timestamp_error_reason(text: str) -> Column:
    """Return the reason the record has no valid timestamp, or null if it has one. Requires ``TIME_FIELDS``."""
    return F.coalesce(
        syntax_error_reason(text), _reason_if_missing("timestamp_ms", "bad_time")
    )


def document_defect(text: str) -> Column:
    """Return the first document validation error, or null if valid. Requires ``DOCUMENT_FIELDS``."""
    return F.coalesce(
        syntax_error_reason(text),
        _reason_if_missing("id", "bad_id"),
        F.when(~field("has_user"), "bad_user"),
    )


def post_defect(text: str) -> Column:
    """Return the first post validation error, or null if valid. Requires ``POST_FIELDS``."""
    return F.coalesce(
        document_defect(text),
        _reason_if_missing("screen_name", "bad_handle"),
        _reason_if_missing("timestamp_ms", "bad_time"),
        _reason_if_missing("created_at", "bad_created_at"),
        _reason_if_missing("text", "bad_text"),
    )


def _reason_if_missing(field_name: str, reason: str) -> Column:
    return F.when(F.isnull(f"{ACTIVITY}.{field_name}"), reason)
