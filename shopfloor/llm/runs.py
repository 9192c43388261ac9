"""Ready-to-run corpus reports: ``fn(spark, folder)`` over the whole ``<folder>/documents.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import (
    compression,
    credentials,
    exact,
    interactions,
    language,
    mixing,
    packing,
    personal,
    sharding,
    simhash,
    tokens,
)

TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The model file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the compression bands keep it."""
    judged = compression.judge_quality(_documents(spark, folder))
    return judged.select("row.doc_id", *(f"metrics.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept",
        "metrics.ratio", "metrics.n_chunks", "metrics.n_odd_chunks")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id in its group of near copies."""
    groups = simhash.near_copy_groups(_documents(spark, folder))
    return groups.select(F.col("key.id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"), F.col("component").alias("component_id"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; shards hold equally many, and equal texts lie together."""
    placed = sharding.shard_documents(_documents(spark, folder))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text, and how many there are."""
    return exact.exact_copies(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places of all findings."""
    found = personal.find_personal_data(_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), *(_count("base", kind) for kind in personal.KINDS[:4]),
                        F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, the places of all, and of those that look live."""
    found = credentials.scan_secrets(_documents(spark, folder))
    found = found.withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(credentials.BASE)))
    return found.select(F.col("id").alias("doc_id"), *(_count("base", kind) for kind in credentials.BASE),
                        F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("secrets").alias("spans"),
                        _span_list(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens.

    The model file lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    return tokens.token_lengths(_documents(spark, folder), tokenizer_path(tokenizer_dir)).withColumnRenamed("id", "doc_id")


def packed_batches(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of text in padded batches of at most 65,536 tokens; the model as in `token_counts`."""
    placed = packing.pack(_documents(spark, folder), model_path=tokenizer_path(tokenizer_dir), with_text=False)
    return placed.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, and the target of its source."""
    drawn = mixing.sample_copies(_documents(spark, folder))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, for the documents of every language.

    Also reads ``<folder>/labels.parquet``, to count the good and toxic documents lost.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return interactions.audit_filters(_documents(spark, folder), labels)
