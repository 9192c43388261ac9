"""Helpers for whole rows: identity, numbering inside hot groups, and dropping rows by decision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import staged

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts at the same six characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts that a group is cut into: so many in all, or in each band. Three billion rows make parts of about 50,000.
CHUNKS, BAND_CHUNKS = 65536, 1024


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identity of a document row: its id and text. Rows that share both are repeats of one another.

    Nulls inside a struct compare as equal, so the key joins and groups rows with a null id or text too.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], band: Column | None = None,
             name: str = "position") -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps, however large a group is.

    A group is cut into chunks by ``band`` (ascending) and a hash of ``order``; the few chunk sizes give each
    chunk its first number, and only a chunk is ever sorted in one task. ``order`` must identify a row, or tie
    only rows that are interchangeable. Columns whose names start with ``__`` are reserved. ``df`` is shuffled, so it
    should hold no texts.
    """
    keyed = df.withColumn("__chunk", F.struct(
        F.struct(*by).alias("by"), (F.lit(0) if band is None else band).alias("band"),
        F.pmod(F.xxhash64(*order), F.lit(CHUNKS if band is None else BAND_CHUNKS)).alias("part")))
    earlier = Window.partitionBy("__chunk.by").orderBy("__chunk.band", "__chunk.part").rowsBetween(
        Window.unboundedPreceding, -1)
    first = keyed.groupBy("__chunk").agg(F.count(F.lit(1)).alias("__rows")).select(
        "__chunk", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__first"))
    within = F.row_number().over(Window.partitionBy("__chunk").orderBy(*order))
    return keyed.join(first, "__chunk").withColumn(name, F.col("__first") + within - 1).drop("__chunk", "__first")


def repeated(df: DataFrame, times: str, step: int = 1000) -> DataFrame:
    """Every row as often as its column ``times`` says, with its number from 0 as ``copy``.

    In two steps, so that no row ever holds an array of all its copies.
    """
    first = df.where(F.col(times) > 0).withColumn("__from", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col(times) - 1, F.lit(step).cast("long"))))
    last = F.least(F.col("__from") + step, F.col(times)) - 1
    return first.withColumn("copy", F.explode(F.sequence("__from", last))).drop("__from")


def without(docs: DataFrame, drops: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``drops`` names.

    ``drops`` has one row per key: ``key`` (see :func:`row_key`) and ``keep_one``, true where the row that
    stays shares its key with rows that go. Only the dropped keys are joined; where they are few, Spark sends
    them to every task and the documents stay in place.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))
    others = rows.join(drops, "key", "left_anti").select("row.*")
    repeats = rows.join(drops.where("keep_one").select("key"), "key").dropDuplicates(["key"]).select("row.*")
    return others.unionByName(repeats)


def all_but_first(rows: DataFrame) -> DataFrame:
    """What :func:`without` needs to keep one row of each group: the one with the smallest id, null ids last.

    ``rows`` has one row per ``group`` and ``key``, and ``n``, the number of rows behind it.
    """
    # Staged, so that Spark may split a large group over several tasks of the join.
    first = staged(rows.groupBy("group").agg(F.min(F.struct(F.col("key.id").isNull(), "key")).alias("first")))
    keyed = rows.join(first, "group").withColumn("keep_one", F.col("key") == F.col("first.key"))
    return keyed.where("not keep_one or n > 1").select("key", "keep_one")
