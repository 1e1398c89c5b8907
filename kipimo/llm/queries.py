"""One job for each corpus operator, with production parameters.

Each takes the session and the folder of the input tables and returns one row
for each input row, with digests or counts in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.llm import (benchmark_leaks, boilerplate, bpe, classes, kernel_quality, language, near_copies, personal_data,
                        quality, toxicity, warc)
from kipimo.llm.storage import remainder, table


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded bytes, for each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, rank_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the quality verdict of each document."""
    return quality.judge(table(spark, tables_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that are common on its source."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_boilerplate(docs).select("doc_id", "source", "dropped_lines", "text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload size, digest and record type of each page, from the index of its archives."""
    return warc.round_trip(table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    counts = language.train(docs, ~held_out)
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), counts).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, tables_dir, "labels"), remainder(F.col("l_id"), 5) != 0)
    return toxicity.score(docs.withColumn("held_out", remainder(F.col("doc_id"), 5) == 0), model).drop("text")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 1
    return classes.score(docs.withColumn("held_out", held_out), classes.train(docs.where(~held_out)))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copies.near_copy_groups(table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items: one row for each document and item."""
    found = benchmark_leaks.find_leaks(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the rule-based spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base_spans", "added_spans"))).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 4) == 2
    described = kernel_quality.describe(docs.withColumn("held_out", held_out))
    model = kernel_quality.train(described.where(~F.col("held_out")), table(spark, tables_dir, "labels"))
    return kernel_quality.score(described, model)
