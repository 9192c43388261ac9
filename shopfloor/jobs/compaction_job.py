"""Merge the small files that repeated appends leave in a partitioned catalog table.

    spark-submit --py-files shopfloor.zip shopfloor/jobs/compaction_job.py --table analytics.fact --merged FOLDER \\
        [--target-mb 128]

A partition is merged if two or more of its files are smaller than half the target. Its rows are written to a new folder
below ``--merged`` in files near the target size. Only when these are complete does the catalog point the partition to
them, in one step. So readers find every row once, whenever the job stops, and the next run goes on with the partitions that
are left. Other partitions keep their files.

The old files stay for readers who are still using them; let the storage expire them once no partition points there.
Do not append to the table while the job runs.
"""

from __future__ import annotations

import argparse
import os
import sys
import uuid
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schemas import FACT_DDL
from shopfloor.sources.staging import staged

TARGET_BYTES = 128 * 1024 * 1024
#: Partitions merged by one write. Their names and sizes are all that the driver holds.
BATCH = 500


def register_partitioned_fact(spark: SparkSession, table: str, path: str) -> None:
    """Make the folder of :func:`shopfloor.sources.export.write_fact_partitioned` a table of the catalog."""
    spark.sql(f"CREATE TABLE {table} ({FACT_DDL}, plant STRING, fact_date DATE) USING parquet "
              "PARTITIONED BY (plant, fact_date) LOCATION :path", {"path": path})
    spark.sql(f"MSCK REPAIR TABLE {table}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [column.name for column in spark.catalog.listColumns(table) if column.isPartition]


def stored_files(spark: SparkSession, table: str) -> DataFrame:
    """Size of every file in use, with its partition. Only file footers are read."""
    return spark.table(table).groupBy(*partition_columns(spark, table), F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))


def partitions_to_merge(files: DataFrame, partition: Sequence[str], target_bytes: int) -> DataFrame:
    """Partitions with at least two small files, and in how many files their rows fit."""
    small = F.count_if(F.col("bytes") < target_bytes / 2)
    return files.groupBy(*partition).agg(small.alias("small"), F.greatest(
        F.lit(1), F.round(F.sum("bytes") / target_bytes)).cast("int").alias("files")).where("small > 1").drop("small")


def _name(partition: Sequence[str]) -> Column:
    """One text per partition. It depends on partition columns only, so Spark opens no other partition."""
    return F.to_json(F.struct(*(F.col(c).cast("string") for c in partition)))


def _merge(spark: SparkSession, table: str, partition: list[str], chosen: list, folder: str) -> None:
    """Write each of the ``chosen`` partitions to ``<folder>/part=<number>`` and point the catalog there."""
    first, plan = 0, []
    for part, row in enumerate(chosen):
        plan.append((row["name"], part, first, row["files"]))
        first += row["files"]
    plan_rows = F.broadcast(spark.createDataFrame(plan, "name STRING, part INT, first INT, files INT"))  # at most BATCH
    rows = spark.table(table)
    data = [c for c in rows.columns if c not in partition]
    placed = rows.where(_name(partition).isin([row["name"] for row in chosen])).withColumn(
        "__name", _name(partition)).join(plan_rows, F.col("__name") == F.col("name")).withColumn(
        "__file", (F.col("first") + F.pmod(F.xxhash64(*data), F.col("files"))).cast("int"))
    # One task for each file, so that no two files of a partition become one.
    placed.repartitionById(first, "__file").select(*data, "part").write.partitionBy("part").parquet(folder)
    spec = ", ".join(f"{c} = :p{i}" for i, c in enumerate(partition))
    for part, row in enumerate(chosen):
        values = {f"p{i}": None if row[c] is None else str(row[c]) for i, c in enumerate(partition)}
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION :at", {
            **values, "at": os.path.join(folder, f"part={part}")})
    spark.catalog.refreshTable(table)


def compact(spark: SparkSession, table: str, merged: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files until no partition has two of them. Returns how many partitions were written.

    Merged files can come out smaller than the sum of their parts, so a partition may take more than one turn.
    """
    partition = partition_columns(spark, table)
    count = 0
    while True:
        # The files of the whole table are listed once a turn, not once for each write.
        todo = staged(partitions_to_merge(stored_files(spark, table), partition, target_bytes).withColumn(
            "name", _name(partition))).toLocalIterator()
        before = count
        while chosen := list(islice(todo, BATCH)):
            _merge(spark, table, partition, chosen, os.path.join(merged.rstrip("/"), uuid.uuid4().hex))
            count += len(chosen)
        if count == before:
            return count


def main(argv: list[str] | None = None) -> int:
    from shopfloor.jobs.session import build_session

    p = argparse.ArgumentParser(description="Merge the small files of a partitioned catalog table.")
    p.add_argument("--table", required=True, help="the table, with its schema")
    p.add_argument("--merged", required=True, help="folder for the merged files")
    p.add_argument("--target-mb", type=float, default=TARGET_BYTES / 2**20, help="size of a merged file")
    args = p.parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("shopfloor-compaction-job")
    print(f"{compact(spark, args.table, args.merged, int(args.target_mb * 2**20))} partitions merged")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
