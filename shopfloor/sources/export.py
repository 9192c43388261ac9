"""Fact exports: Parquet (authoritative), CSV (for people and spreadsheets), partitioned Parquet.

Writes go through Spark's file committer in overwrite mode: a rerun replaces whatever an interrupted
run left behind, so no manual cleanup is needed and no partial or duplicate files survive.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.time import utc_date
from shopfloor.schemas import FACT_DDL

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

PARQUET_FOLDER = "fact_table_parquet"
CSV_FOLDER = "fact_table_csv"


def output_root(out: str) -> str:
    """The output folder with trailing slashes and backslashes removed."""
    return out.rstrip("/\\")


def write_fact_parquet(fact: DataFrame, out: str) -> str:
    """Overwrite ``<out>/fact_table_parquet`` with the fact table; returns the folder."""
    path = os.path.join(output_root(out), PARQUET_FOLDER)
    fact.write.mode("overwrite").parquet(path)
    return path


def write_fact_csv(fact: DataFrame, out: str, max_files: int | None = 1) -> str:
    """Overwrite ``<out>/fact_table_csv`` with a header line, in at most ``max_files`` files
    (0, negative or None: no limit). Only this export is narrowed; timestamps keep microseconds and
    text keeps its white space and quotes."""
    path = os.path.join(output_root(out), CSV_FOLDER)
    df = fact.coalesce(max_files) if max_files is not None and max_files > 0 else fact
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def by_partition(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
    """``rows`` brought together by their storage partition, so that each gets few files instead of one from every task.
    Spark splits large partitions over several tasks and lets one task write many small ones."""
    return rows.hint("rebalance", *map(F.col, partition))


def with_fact_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("fact_date", utc_date(F.col("timestamp")))


def by_day(fact: DataFrame) -> DataFrame:
    """The fact with ``fact_date``, brought together by plant and day."""
    return by_partition(with_fact_date(fact), ["factory_id", "fact_date"])


def write_fact_partitioned(fact: DataFrame, path: str) -> str:
    """Write the fact as Parquet partitioned by plant and UTC reading date. Only the partitions present
    in ``fact`` are replaced; other partitions in ``path`` stay. Every task writes a file for each partition of its rows,
    so bring a large ``fact`` together first, with :func:`by_day`.

    A folder name cannot hold an empty text, so the folders are named by ``plant``, which puts a mark before the id.
    """
    placed = with_fact_date(fact).withColumn("plant", F.concat(F.lit("id-"), "factory_id"))
    (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("plant", "fact_date").parquet(path))
    return path


def read_fact_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The fact written by :func:`write_fact_partitioned`, with ``fact_date``. Filter by ``fact_date``, or by ``plant``
    before this selection, to read only those folders."""
    stored = spark.read.schema(f"{FACT_DDL}, plant STRING, fact_date DATE").parquet(path)
    return stored.drop("plant")
