"""Column expressions for plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINKS_AND_MENTIONS = r"https?://\S+|@\w+"
_WORD = r"#?[\p{L}\p{M}\p{N}_]{2,}"


def is_not_keepalive(line: Column | str) -> Column:
    """Build a filter that excludes the feed's keep-alives (null or empty lines). Whitespace counts as payload."""
    return F.octet_length(line) > 0


def sha256_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, so that texts can be matched without shuffling their full content."""
    return F.unhex(F.sha2(text, 256))


def words(text: Column | str) -> Column:
    """Tokenize a post into distinct lowercase words and hashtags, excluding links and mentions. Never returns null."""
    cleaned_text = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _LINKS_AND_MENTIONS, " "
    )
    return F.array_distinct(F.regexp_extract_all(cleaned_text, F.lit(_WORD), 0))
