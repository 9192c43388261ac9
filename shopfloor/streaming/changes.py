"""Keyed tables that a stream updates: each micro-batch writes only the rows of the keys that it changed.

    <output>/changes/v-<batch id>   changed rows of one micro-batch
    <output>/tables/v-<batch id>    from time to time, all rows up to that micro-batch

A reader takes the newest table and the changes after it, and keeps the newest row of each key. A replayed micro-batch
writes its own folder again, so nothing is lost or doubled. See :mod:`shopfloor.streaming.versions` for how a folder
becomes visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.streaming.versions import complete_versions, write_version

#: Micro-batches between two whole tables.
WHOLE_EVERY = 100
_BATCH = "__batch"


def read_changed_table(spark: SparkSession, output: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The table as of now, or before a micro-batch; None if nothing was written yet."""
    tables = complete_versions(spark, f"{output}/tables", before)
    whole = max(tables, default=-1)
    changes = complete_versions(spark, f"{output}/changes", before)
    paths = [tables[whole]] if tables else []
    paths += [path for number, path in changes.items() if number > whole]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    columns = [name for name in rows.columns if name != _BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), _BATCH).alias("row"))
    return newest.select("row.*")


def write_changes(spark: SparkSession, changed: DataFrame, output: str, keys: Sequence[str], batch_id: int) -> None:
    """Write the new rows of the keys that a micro-batch changed, one row each."""
    rows = changed.withColumn(_BATCH, F.lit(batch_id))
    rows.write.mode("overwrite").parquet(f"{output}/changes/v-{batch_id:012d}")
    if (batch_id + 1) % WHOLE_EVERY == 0:
        whole = read_changed_table(spark, output, keys, before=batch_id + 1)
        write_version(spark, whole.withColumn(_BATCH, F.lit(batch_id)), f"{output}/tables", batch_id)
