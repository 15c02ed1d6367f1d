"""Export the document store as JSON Lines for import into a document database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import ACTIVITY, syntax_error_reason
from postflow.functions.json_values import may_have_field
from postflow.jobs.validate import handle_rejects
from postflow.operators.parsing import parse_activity
from postflow.sources import files
from postflow.sources.interfaces import Store

_ADDED_FIELDS = ("_id", "tweet_handle", "retweet")


def export_documents(
    documents: DataFrame, output_path: str, quarantine: Store | None
) -> None:
    """Write documents to a new directory as gzipped JSON Lines, adding ``_id``, ``tweet_handle`` and ``retweet``.

    Documents that aren't JSON objects are rejected. The directory is written atomically, so an interrupted
    export is safe to rerun.
    """
    if files.exists(documents.sparkSession, output_path):
        raise FileExistsError(output_path)
    parsed = parse_activity(documents, "doc", ["id"])
    handle_rejects(
        parsed.where(F.isnull(ACTIVITY)).withColumn(
            "reason", syntax_error_reason("doc")
        ),
        quarantine,
    )
    writer = (
        parsed.where(F.isnotnull(ACTIVITY))
        .select(_to_json_line(F.col("doc")))
        .write.option("compression", "gzip")
    )
    files.write_atomically(documents.sparkSession, writer, output_path, "text")


def _to_json_line(doc: Column) -> Column:
    """Prepend the added fields to the JSON text. Only documents that may already contain them are reserialized."""
    original_fields = F.map_filter(
        F.from_json(doc, "map<string, variant>"),
        lambda name, _: ~name.isin(*_ADDED_FIELDS),
    )
    base_json = F.when(
        may_have_field(doc, *_ADDED_FIELDS), F.to_json(original_fields)
    ).otherwise(doc)
    after_brace = F.ltrim(
        F.substr(base_json, F.instr(base_json, "{") + 1), F.lit(" \t\r\n")
    )
    # Valid JSON has line breaks only between tokens, so they are safe to remove.
    body = F.replace(F.replace(after_brace, F.lit("\r")), F.lit("\n"))
    added_json = F.to_json(F.struct(*_ADDED_FIELDS), {"ignoreNullFields": "false"})
    return F.concat(
        F.rtrim(added_json, F.lit("}")),
        F.when(body.startswith("}"), "").otherwise(","),
        body,
    )
