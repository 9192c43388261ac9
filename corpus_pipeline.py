"""From raw documents to packed training batches, in five stages.

Each stage takes what the stage before it kept, whatever columns come with it. Null texts count as empty, no text is too
long, and an empty table stays empty. ``run`` writes every result as Parquet to the folder that the
cluster shares and reads it again, so a failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import compression, exact, mixing, packing, simhash
from shopfloor.llm.runs import tokenizer_path
from shopfloor.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short or repetitive or compress unlike prose. Null and empty texts go too.

    Text in scripts without spaces is long enough by its characters.
    """
    return compression.keep_good_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts: the one with the smallest id."""
    return exact.drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents of every source towards its target; a document can come twice."""
    return mixing.mix_sources(docs)


def packing_plan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into padded batches by their tokens; each piece keeps the language and source of its text."""
    packed = packing.pack(docs, model_path=tokenizer_path(), carry=["lang", "source"])
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", quality_rules), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("source mix", source_mix), ("packing", packing_plan)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed batches of ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
