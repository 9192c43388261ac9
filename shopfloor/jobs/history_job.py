"""A history of the operator roster, so that each reading gets its operator as of that time.

The roster arrives as dated exports, each complete. The history has one row per operator and period of validity: from
``valid_from`` (null: always) until just before ``valid_to`` (null: still valid). An entry that does not change keeps one
row, however many exports repeat it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.cleaning import clean_operator_roster
from shopfloor.plans.fact import OPERATOR_ATTRIBUTES, operator_dimension
from shopfloor.streaming.versions import next_version, read_latest, write_version


def read_history(spark: SparkSession, store: str) -> DataFrame | None:
    return read_latest(spark, store)


def valid_at(history: DataFrame, at: datetime.datetime) -> DataFrame:
    """The entries that hold at one moment."""
    since = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(at))
    return history.where(since & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))


def with_export(history: DataFrame | None, roster: DataFrame, taken: datetime.datetime) -> DataFrame | None:
    """The history after an export of the raw roster ``taken`` at that time, or None if nothing changes.

    An operator that is missing in the export is no longer valid. Exports have to come in the order of their times; one
    that was taken in already may come again.
    """
    entries = operator_dimension(clean_operator_roster(roster))
    if history is None:
        return entries.withColumns({"valid_from": F.lit(None).cast("timestamp"), "valid_to": F.lit(None).cast("timestamp")})
    entry = ["operator_id", *OPERATOR_ATTRIBUTES]
    # Rows are compared as structs, in which nulls are equal.
    now = valid_at(history, taken).select(F.struct(*entry).alias("entry"))
    new = entries.select(F.struct(*entry).alias("entry"))
    gone, come = now.exceptAll(new).checkpoint(), new.exceptAll(now).checkpoint()
    if gone.isEmpty() and come.isEmpty():
        return None
    if not history.where((F.col("valid_from") > F.lit(taken)) | (F.col("valid_to") > F.lit(taken))).isEmpty():
        raise ValueError(f"The history already goes on after {taken}: exports have to come in order.")
    ended = F.struct(*entry).alias("entry")
    rows = history.select("*", ended).join(gone.withColumn("ends", F.lit(taken)), "entry", "left")
    closed = rows.withColumn("valid_to", F.coalesce("valid_to", "ends")).select(*history.columns)
    opened = come.select("entry.*", F.lit(taken).cast("timestamp").alias("valid_from"),
                         F.lit(None).cast("timestamp").alias("valid_to"))
    return closed.unionByName(opened)


def load_export(spark: SparkSession, store: str, roster: DataFrame, taken: datetime.datetime) -> bool:
    """Take a roster export into the stored history. Returns whether anything changed."""
    changed = with_export(read_history(spark, store), roster, taken)
    if changed is not None:
        write_version(spark, changed, store, next_version(spark, store))
    return changed is not None
