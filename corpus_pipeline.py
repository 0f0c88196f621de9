"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is stored and
read again before the next stage. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.decontamination import find_leaks
from auditlake.llm.mixing import mixed_documents
from auditlake.llm.near_duplicates import near_duplicates
from auditlake.llm.quality_rules import (
    apply_rules, labelled_documents, rules_from_labels, toxic_words_from_labels, with_statistics,
)
from auditlake.llm.sharding import shard_documents
from auditlake.session import new_work_path
from auditlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the base tests or a rule learned from the labelled ones."""
    labels = read_table(spark, source_dir, "labels")
    known = labelled_documents(docs, labels)
    toxic_words = toxic_words_from_labels(known, labels)
    rules = rules_from_labels(known, labels, toxic_words)
    # Statistics must not overwrite the corpus's own columns.
    own = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    judged = apply_rules(with_statistics(docs.withColumnsRenamed(own), toxic_words=toxic_words), rules)
    return judged.where("kept").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the least doc_id.

    Documents without a doc_id are known by their text and come after all others. A document
    that was delivered twice stays once.
    """
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    first = near_duplicates(keyed, key="_key").where("component_id = _key").select("_key").distinct()
    repeated = keyed.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1").select("_key")
    once = keyed.join(repeated, "_key", "left_anti")
    again = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key", "text"])
    return once.unionByName(again).join(first, "_key", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, reworded or not."""
    leaks = find_leaks(docs, read_table(spark, source_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin documents so that each source has its share of the words."""
    return mixed_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every document a shard; all shards hold about equally many bytes."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored below spark.checkpoint.dir."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
