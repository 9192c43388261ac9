"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's target over its size. The expected
copies are added up along the source, a fixed offset is added, and a document is emitted once for each integer
that the running sum crosses in it. So a source meets its target almost exactly, and documents of every length
are taken in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.rows import WORD, numbered, repeated
from shopfloor.llm.staging import staged

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to the table of sources (``source``, ``source_size``), one row each.

    Sources in the order of their code points, null last, weigh ``weights``, repeating, and share ``share`` of
    all sizes. No target exceeds ``most_copies`` times its source; what is cut off is shared again by weight.
    So a source gets its weight times one common level, or its limit. The level is the highest one found when
    the sources are capped one after the other, those that reach their limit first going first.
    """
    everywhere = Window.partitionBy()
    order = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, map(float, weights)))[F.pmod(order, F.lit(len(weights))).cast("int")]
    rated = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(most_copies)) * F.col("source_size"))
    by_limit = everywhere.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everywhere)
    leveled = rated.withColumn("level", (F.lit(share) * total - capped) / open_weight)
    return leveled.select("source", "source_size", F.least(
        "cap", F.max("level").over(everywhere) * F.col("weight")).alias("target"))


def _row_key(docs: DataFrame, id_col: str) -> Column:
    """Identity of a row: rows that share it are equal in every column."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(*(F.col(f"`{name}`") for name in docs.columns)).alias("row_hash"))


def sample_copies(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                  weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES,
                  seed: int = 42, key: Column | None = None) -> DataFrame:
    """Every row's ``id`` and ``source`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Size is the number of words; null and empty texts have none, and their copies add nothing. Documents are
    taken in the order of their size (in bands) and a hash, so every length is sampled evenly; rows that repeat
    each other count one by one. The offset depends on the seed and source alone: reruns agree. ``key``, if given,
    is an expression over ``docs`` that comes back as a column of that name.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(text_col).alias("size"), *([] if key is None else [key.alias("key")])))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_copies)
    band = F.floor(F.log2(F.col("size") + 1) * 4)
    placed = numbered(rows, ["source"], ["size", "id"], band).withColumn("source", F.struct("source"))
    rated = placed.join(targets.withColumn("source", F.struct("source")), "source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor((F.col("position") + 1) * rate + offset) - F.floor(F.col("position") * rate + offset)
    return rated.withColumn("copies", F.least(crossed, F.ceil(rate))).select(
        *(name for name in rows.columns if name not in ("source", "size")), "source.source", "size", "source_size",
        "target", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns unchanged, each as often as it was drawn."""
    key = _row_key(docs, id_col)
    drawn = staged(sample_copies(docs, id_col=id_col, key=key, **options).groupBy("key").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n")).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    mix = rows.join(drawn.where("n = 1"), "key")
    if not drawn.where("n > 1").isEmpty():  # rows that repeat each other are drawn together; one stands for all
        mix = mix.unionByName(rows.join(drawn.where("n > 1"), "key").dropDuplicates(["key"]))
    return repeated(mix, "copies").select("row.*")
