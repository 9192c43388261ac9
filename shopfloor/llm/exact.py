"""Exact copies by naming blocks: equal texts, and only those, get the same integer name.

A text is cut into fixed-size blocks. All blocks are sorted, and each distinct one gets an integer. Then adjacent
names are paired and the pairs are sorted and named in turn, which halves the length of every text's list of
names until one is left. Names stand for contents, not for hashes of them, so different texts never collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.rows import all_but_first, repeated, row_key, without
from shopfloor.llm.staging import staged

BLOCK_CHARS = 4096
#: A name is the number of its sorted partition, shifted by this, plus the rank of the content in it.
RANK_BITS = 40


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct contents of one partition sorted by ``hash`` and ``content``.

    Contents with the partition's first or last hash may go on in a neighbouring partition; ``edge`` repeats
    them. Those of the last hash are known at the end only and follow as rows that hold nothing else.
    """
    base = TaskContext.get().partitionId() << RANK_BITS
    rank, last, first_hash, last_hash, held, schema = -1, None, None, None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        content, hashes = batch.column("content"), batch.column("hash")
        new = pa.concat_arrays([pa.array([content[0].as_py() != last]),
                                pc.not_equal(content.slice(1), content.slice(0, len(content) - 1))])
        names = pc.add(pc.cumulative_sum(pc.cast(new, pa.int64())), base + rank)
        rank, last = names[-1].as_py() - base, content[-1].as_py()
        if first_hash is None:
            first_hash = hashes[0]
        if hashes[-1] != last_hash:
            last_hash, held = hashes[-1], []
        ending = pc.and_(new, pc.equal(hashes, last_hash))
        held += zip(names.filter(ending).to_pylist(), content.filter(ending).to_pylist(), strict=True)
        edge = pc.if_else(pc.and_(new, pc.equal(hashes, first_hash)), content, pa.scalar(None, content.type))
        out = batch.drop_columns(["content", "hash"]).append_column("name", names).append_column("edge", edge)
        schema = out.schema
        yield out
    if held and last_hash != first_hash:
        names, contents = zip(*held, strict=True)
        filled = {"name": pa.array(names, pa.int64()), "edge": pa.array(contents, schema.field("edge").type)}
        yield pa.RecordBatch.from_arrays(
            [filled[f.name] if f.name in filled else pa.nulls(len(held), f.type) for f in schema], schema=schema)


def name_contents(rows: DataFrame) -> DataFrame:
    """``rows`` with the integer ``name`` of each ``content`` in its place; equal contents share a name.

    ``rows`` also has ``key`` and ``pos``, never null. The partitions are cut by the contents' hash and then by
    ``key``, so a content that fills a third of all rows spreads over many tasks; the few contents at the edges
    of partitions are then matched by the content itself.
    """
    hashed = rows.withColumn("hash", F.xxhash64("content")).repartitionByRange("hash", "key", "pos")
    schema = rows.drop("content").withColumns({"name": F.lit(0).cast("long"), "edge": F.lit("")}).schema
    for field in schema:
        field.nullable = True
    ranked = staged(hashed.sortWithinPartitions("hash", "content").mapInArrow(_rank, schema))
    edges = ranked.where("edge is not null").select("edge", "name").distinct()
    same = edges.join(edges.groupBy("edge").agg(F.min("name").alias("same")), "edge").select("name", "same")
    return ranked.where("key is not null").join(same, "name", "left").withColumn(
        "name", F.coalesce("same", "name")).drop("same", "edge")


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per ``key``: ``text_sha256``, ``identity`` (equal texts share it) and ``n``, the rows behind it.

    Texts are equal when they are the same after each run of ASCII white space is replaced by one space; null
    counts as empty. An identity is the text's number of blocks and the one name that its blocks lead to.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    blocks = F.when(F.length("plain") <= block_chars, F.array("plain")).otherwise(
        F.regexp_extract_all("plain", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    cut = docs.select(row_key(id_col, text_col).alias("key"), plain.alias("plain")).select(
        "key", F.sha2("plain", 256).alias("sha"), blocks.alias("blocks"))
    cut = cut.select("key", "sha", F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("pos", "content"))
    named = staged(name_contents(cut.withColumn("sha", F.when(F.col("pos") == 0, F.col("sha")))))
    texts = named.where("pos = 0").groupBy("key", "n_blocks").agg(
        F.first("sha").alias("text_sha256"), F.count(F.lit(1)).alias("n"), F.first("name").alias("name"))
    width = named.agg(F.max("n_blocks")).first()[0] or 0
    longer, done = named.where("n_blocks > 1").withColumn("left", F.col("n_blocks")), None
    while width > 1:
        # Rows that repeat a key bring the same names again, which the maximum ignores.
        pairs = longer.groupBy("key", "n_blocks", "left", F.expr("pos div 2").cast("int").alias("pos2")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
            F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("b"))
        pairs = pairs.select("key", "n_blocks", F.ceil(F.col("left") / 2).cast("int").alias("left"),
                             F.col("pos2").alias("pos"), F.concat_ws(",", "a", "b").alias("content"))
        named = staged(name_contents(pairs))
        ended = named.where("left = 1").select("key", "n_blocks", F.col("name").alias("last"))
        done = ended if done is None else done.union(ended)
        longer, width = named.where("left > 1"), (width + 1) // 2
    if done is not None:
        texts = texts.join(done, ["key", "n_blocks"], "left").withColumn("name", F.coalesce("last", "name"))
    return texts.select("key", "text_sha256", F.struct("n_blocks", "name").alias("identity"), "n")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays (a null id only where there is no other); of rows that
    repeat its id and text, one.
    """
    texts = staged(name_texts(docs, id_col, text_col))
    groups = staged(texts.groupBy("identity").agg(
        F.sum("n").alias("group_size"), F.min(F.struct(F.col("key.id").isNull(), "key")).alias("first")))
    rows = repeated(texts.join(groups, "identity"), "n")
    return rows.select(F.col("key.id").alias("id"), F.col("first.key.id").alias("keep_id"), "group_size",
                       ((F.col("key") == F.col("first.key")) & (F.col("copy") == 0)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each set of equal texts: the one with the smallest id; columns unchanged."""
    texts = staged(name_texts(docs, id_col, text_col).withColumnRenamed("identity", "group"))
    return without(docs, staged(all_but_first(texts)), id_col, text_col)
