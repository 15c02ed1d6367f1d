"""Graph reports on reply threads, reposts and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.activity import field
from postflow.functions.json_values import may_have_field
from postflow.operators.graph import connected_components, resolve_roots, page_rank
from postflow.operators.joins import skew_aware_join
from postflow.operators.lineage import materialize_with_metrics
from postflow.operators.parsing import get_first_deliveries, parse_activity


def build_reply_threads(records: DataFrame) -> DataFrame:
    """Resolve each reply to the root of its thread, at any depth.

    ``status`` is ``rooted`` if the parent chain ends at a non-reply post, ``orphan`` if it ends at an id
    missing from the log or at a reply without a valid parent, and ``cycle`` if it never terminates.
    """
    posts = get_first_deliveries(records, "is_reply", "parent_id").select(
        "id", "is_reply", "parent_id"
    )
    posts, metrics = materialize_with_metrics(
        posts, n_ends=F.count_if(F.isnull("parent_id"))
    )
    resolved = resolve_roots(
        posts.where(F.isnotnull("parent_id")).selectExpr(
            "id AS node", "parent_id AS target"
        )
    )
    roots = posts.where(F.isnull("parent_id")).select(
        F.col("id").alias("end"), "is_reply"
    )
    status = (
        F.when(F.isnull("end"), "cycle")
        .when(~F.col("is_reply"), "rooted")
        .otherwise("orphan")
    )
    classified = skew_aware_join(
        resolved, roots, "end", "left", metrics["n_ends"]
    ).select(
        F.col("node").alias("id"),
        status.alias("status"),
        F.col("end").alias("root_id"),
        F.col("depth").cast("int"),
    )
    return classified.union(
        roots.where("is_reply").select("end", F.lit("orphan"), "end", F.lit(0))
    )


def compute_author_influence(documents: DataFrame) -> DataFrame:
    """Rank authors by PageRank on the repost graph, so reposts by influential authors carry more weight."""
    candidates = documents.where(may_have_field(F.col("doc"), "retweeted_status"))
    reposter = field("user_id")
    author = field("reposted_user_id")
    edges = (
        parse_activity(
            candidates, "doc", ["reposted_id", "user_id", "reposted_user_id"]
        )
        .where(F.isnotnull(field("reposted_id")) & (reposter != author))
        .groupBy(reposter.alias("source"), author.alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": "user_id", "in_weight": "n_reposted"}
    )


def find_mutual_mention_groups(records: DataFrame) -> DataFrame:
    """Find the connected components of authors linked by mutual mentions.

    Reposts are excluded because their mentions belong to the original author.
    """
    posts = get_first_deliveries(
        records, "user_id", "reposted_id", "mentioned_ids"
    ).where(F.isnull("reposted_id"))
    mentions = posts.select("user_id", F.explode("mentioned_ids").alias("other")).where(
        "user_id != other"
    )
    edges = (
        mentions.groupBy(
            F.greatest("user_id", "other").alias("high"),
            F.least("user_id", "other").alias("low"),
        )
        .agg((F.min("user_id") != F.max("user_id")).alias("mutual"))
        .where("mutual")
        .drop("mutual")
    )
    return connected_components(edges).toDF("user_id", "group_id", "group_size")
