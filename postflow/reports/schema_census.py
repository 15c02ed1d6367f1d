"""Profile the feed's observed schema: each JSON path and type, its frequency, and when it was first and last seen."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import ACTIVITY
from postflow.functions.json_values import mask_literals
from postflow.operators.parsing import parse_activity

# Matches one token of valid JSON, including the colon after a key. A value's first character determines its type.
_TOKEN_PATTERN = re.compile(r'("(?:[^"\\]++|\\.)*+")(\s*:)?|[\[\]{}]|[^\s,\[\]{}]+')
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Pickle this module by value so that executors need only PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def profile_json_paths(records: DataFrame) -> DataFrame:
    """Return one row per path and JSON type in the logged objects, with its record count.

    Paths join keys with ``.`` and use ``[]`` for array elements, as in ``entities.hashtags[].text``.
    Arbitrary-depth traversal needs a Python UDF, so records are first grouped by skeleton (the JSON with its
    literals masked). A feed has few distinct skeletons, and each is validated and traversed only once.
    """
    skeleton_stats = records.groupBy(
        mask_literals(F.col("msg_value")).alias("skeleton")
    ).agg(
        F.count("*").alias("n"),
        F.min("logged_at").alias("first"),
        F.max("logged_at").alias("last"),
    )
    valid_skeletons = parse_activity(skeleton_stats, "skeleton", ["is_reply"]).where(
        F.isnotnull(ACTIVITY)
    )
    extract_paths_udf = F.pandas_udf(
        _extract_paths_batch, "array<struct<path: string, json_type: string>>"
    )
    return (
        valid_skeletons.select(
            F.inline(extract_paths_udf("skeleton")), "n", "first", "last"
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("n_records"),
            F.min("first").alias("first_logged_at"),
            F.max("last").alias("last_logged_at"),
        )
    )


def _extract_paths_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_extract_paths)


def _extract_paths(text: str) -> list[tuple[str, str]]:
    """Return distinct (path, JSON type) pairs, scanning tokens iteratively to avoid the recursion limit."""
    typed_paths, parent_stack, path = set(), [], None
    for match in _TOKEN_PATTERN.finditer(text):
        if match[2]:
            key = json.loads(match[1])
            path = key if parent_stack[-1] is None else f"{parent_stack[-1]}.{key}"
        elif match[0] in ("]", "}"):
            path = parent_stack.pop()
        else:
            typed_paths.add((path, _JSON_TYPES.get(match[0][0], "number")))
            if match[0] in ("[", "{"):
                parent_stack.append(path)
                path = f"{path}[]"
    # An unpaired surrogate is valid in a JSON key but not in UTF-8.
    return list(
        {
            (path.encode(errors="replace").decode(), json_type)
            for path, json_type in typed_paths
            if path is not None
        }
    )
