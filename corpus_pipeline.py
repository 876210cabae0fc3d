"""Turns raw documents into shuffled training shards, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.decontaminate import remove_leaks
from snaplake.llm.quality_rules import filter_by_rules
from snaplake.llm.sharding import shard
from snaplake.llm.simhash import keep_one_of_each
from snaplake.llm.source_mix import mix
from snaplake.runtime import run_folder
from snaplake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return filter_by_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents until each source has its share of words."""
    taken = mix(docs).where("copies > 0")
    return taken.select("record", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("record.*")


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the documents into random order over eight shards.

    A column of the documents that is itself named shard or slot becomes document_shard or document_slot.
    """
    own = [F.col(f"record.`{c}`").alias(f"document_{c}" if c.lower() in ("shard", "slot") else c) for c in docs.columns]
    return shard(docs).select(*own, "shard", "slot")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_weights", source_weights),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each writes its result, from which the next one starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
