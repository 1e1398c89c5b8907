"""From raw documents to tokens: a training corpus in five stages.

Quality rules reject junk, boilerplate lines go, one document of each group of
near-copies stays, documents with benchmark items go, and the rest is tokenised.
``run`` applies the stages to the table ``documents`` of a folder; each stage's
result is written before the next one reads it, so a lost executor costs no more
than its own tasks. Rows without a doc_id pass through the near-copy stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.llm import benchmark_leaks, boilerplate, bpe, near_copies, quality
from kipimo.llm.queries import rank_file
from kipimo.llm.storage import stored, table

BROADCAST_IDS = 500_000


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).where("kept").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source."""
    cleaned = boilerplate.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies; rows repeated with one id count as copies."""
    groups = stored(near_copies.near_copy_groups(docs).select("doc_id", "component_id"), "near-copy-groups")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count()
    kept = docs.join(F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies, "doc_id", "left_anti").select(docs.columns)
    if repeated:
        kept = kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
    return kept


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return benchmark_leaks.find_leaks(docs, table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    given = docs.select("doc_id", "lang", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("given"))
    return bpe.encode_and_decode(given, rank_file()).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.sha2("decoded", 256) == F.col("given")).alias("exact"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-copies", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
