"""Repair stored wide rows in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import POST_FIELDS, field, post_defect
from postflow.functions.json_values import may_have_field
from postflow.jobs.validate import handle_rejects
from postflow.metrics import log_metrics
from postflow.operators.audit import audit_rows, has_non_compact_json
from postflow.operators.joins import broadcast_if_small
from postflow.operators.keyed import last_per_key, semi_join, anti_join
from postflow.operators.lineage import materialize_with_metrics
from postflow.operators.parsing import parse_activity
from postflow.operators.rows import to_rejects
from postflow.schemas import COUNT_COLUMNS, ROW_KEY
from postflow.sources.interfaces import Store, Table

MAX_COUNT = 32767


def repair_rows(table: Table, quarantine: Store | None) -> None:
    """Recompute keys and columns from the raw text and delete stored replies, in one commit.

    Stored counts are preserved. Rows whose text isn't a valid post are left unchanged and recorded in ``quarantine``.
    On a key collision, the row that already had the key is kept, otherwise the one with the largest old key.
    The table is audited in one pass, and only invalid rows are shuffled or written.
    """
    stored_rows = table.read()
    is_stored_reply = F.array_contains("defects", "reply")
    needs_repair = (F.size("defects") > 0) | has_non_compact_json()
    invalid_rows, metrics = materialize_with_metrics(
        audit_rows(stored_rows)
        .where(needs_repair)
        .select(*ROW_KEY, "raw_tweet", "rebuilt", "defects"),
        n_damaged=F.count("*"),
        n_replies=F.count_if(is_stored_reply),
        n_beyond_repair=F.count_if(F.isnull("rebuilt") & ~is_stored_reply),
    )
    log_metrics("repair", **metrics)
    if metrics["n_beyond_repair"]:
        unrepairable_rows = parse_activity(
            invalid_rows.where(F.isnull("rebuilt")), "raw_tweet", POST_FIELDS
        )
        handle_rejects(
            to_rejects(unrepairable_rows, post_defect("raw_tweet")), quarantine
        )
    if metrics["n_damaged"] == metrics["n_beyond_repair"]:
        return

    key_changed = F.array_contains("defects", "key")
    rebuilt_rows = invalid_rows.where(F.isnotnull("rebuilt") & ~is_stored_reply).select(
        "rebuilt.*", (~key_changed).alias("stays"), F.struct(*ROW_KEY).alias("old_key")
    )
    target_keys = broadcast_if_small(
        rebuilt_rows.select(*ROW_KEY).distinct(), metrics["n_damaged"]
    )
    conflicting_valid_keys = anti_join(
        semi_join(stored_rows.select(*ROW_KEY), target_keys, ROW_KEY),
        invalid_rows,
        ROW_KEY,
    )
    rows_to_upsert = anti_join(
        last_per_key(rebuilt_rows, ROW_KEY, ["stays", "old_key"]),
        conflicting_valid_keys,
        ROW_KEY,
    )
    table.upsert(
        rows_to_upsert, deleted=invalid_rows.where(key_changed | is_stored_reply)
    )


def refresh_engagement(records: DataFrame, table: Store) -> None:
    """Update the engagement counts of stored posts to the maximum reported by their reposts in the log.

    Counts never decrease and are capped at the column type's maximum. Only changed rows are written.
    """
    source_fields = {name: f"reposted_{name}" for name in COUNT_COLUMNS}
    candidates = records.where(may_have_field(F.col("msg_value"), "retweeted_status"))
    parsed = parse_activity(
        candidates, "msg_value", ["reposted_id", *source_fields.values()]
    )
    reposts = parsed.where(F.isnotnull(field("reposted_id")))
    max_counts = reposts.groupBy(field("reposted_id").alias("id")).agg(
        *(F.max(field(source)).alias(source) for source in source_fields.values())
    )
    max_counts, metrics = materialize_with_metrics(max_counts, n=F.count("*"))
    updated_counts = {
        name: F.greatest(
            name,
            F.when(F.col(source) > MAX_COUNT, MAX_COUNT)
            .otherwise(F.col(source))
            .cast("smallint"),
        )
        for name, source in source_fields.items()
    }
    matched = table.read().join(broadcast_if_small(max_counts, metrics["n"]), "id")
    table.upsert(
        matched.where(
            F.array(*updated_counts.values()) != F.array(*COUNT_COLUMNS)
        ).withColumns(updated_counts)
    )
