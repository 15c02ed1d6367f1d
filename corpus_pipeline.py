"""Build training sequences from raw documents: filter toxic content, deduplicate, decontaminate, then pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER TARGET_FOLDER

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last is a
filter that returns the retained rows unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from postflow.llm.decontamination import drop_contaminated
from postflow.llm.exact_dedup import drop_exact_duplicates
from postflow.llm.queries import (
    build_packing_manifest,
    read_table,
    train_toxicity_model,
)
from postflow.llm.simhash import drop_near_duplicates
from postflow.llm.toxicity import drop_toxic
from postflow.session import build_session, new_work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop documents scoring 0.7 or higher. Without labels, keep all rows.

    Null or empty text scores the same as any text with no terms. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. Null is treated as empty text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, linked by SimHash Hamming distance <= 4.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences. Null or empty text yields only the end-of-document token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each to shared storage so executor loss won't rerun earlier stages."""
    work_dir = new_work_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write the manifest of the packed sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the manifest")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
