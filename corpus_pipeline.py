"""Prepares a document table for language-model training.

Documents pass quality rules, lose recurring template lines, are reduced to
one of each group of near-duplicates, are dropped when they hold benchmark
passages, and end as token ids.  Every stage takes (spark, docs, folder of
the tables) and returns a DataFrame; ``run`` writes each stage's result to
the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.llm import byte_bpe, decontamination, line_templates, near_dedup, quality_rules
from taxaflow.session import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the rules or come from a failing host."""
    return quality_rules.keep_good(docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that recur across documents; every document stays."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_dedup.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document that is left; the ids are
    decoded again, and fail the run unless they give the text back."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(), check=True).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_template_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
