"""Near-duplicate documents by SimHash fingerprints.

Texts that share most of their word shingles get 64-bit fingerprints a few bits apart. A fingerprint is cut into
blocks: when at most ``bits`` bits differ, at least ``blocks - bits`` blocks are untouched. So close pairs meet in
a join on some choice of that many blocks, and a count of the differing bits settles each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.components import connected_components
from shopfloor.llm.rows import all_but_first, row_key, without
from shopfloor.llm.staging import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 4
SEED = 42
#: Fingerprints with the same blocks are compared pair by pair up to this many; beyond it by shared neighbours.
CROWD = 64
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: a bit is set if over half of the shingles' hashes set it. No words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False) if n > 1 else iter([words[:]])
    ones, left = np.zeros(64, np.int64), n
    while left:
        size = min(left, SLICE)
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in islice(shingles, size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        left -= size
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint``."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(F.col(text_col)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(bits: int, blocks: int) -> list[int]:
    """A mask for every choice of the blocks that a close pair leaves untouched."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(choice) for choice in combinations(parts, blocks - bits)]


def close_links(prints: DataFrame, bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fingerprint`` values at most ``bits`` bits apart.

    Blocks shared by up to ``CROWD`` fingerprints are joined and every pair is verified. Thousands of edits of one
    page share more: those fingerprints list every value within ``bits // 2`` bits (and, for odd ``bits``, one
    bit more on one side), and two of them are close exactly if their lists meet. That costs a fixed number of
    rows each instead of all pairs, and it links the same groups.
    """
    codes = prints.select("fingerprint").distinct()
    masks = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(_signed(mask)).alias("mask"))
                      for i, mask in enumerate(_block_masks(bits, blocks))))
    blocked = codes.select("fingerprint", F.explode(masks).alias("m")).select(
        "fingerprint", F.struct("m.i", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("bits")).alias("block"))
    shared = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(blocked.join(shared, "block"))
    few = shared.where(F.col("n") <= CROWD).select("block", "fingerprint")
    pairs = few.select("block", F.col("fingerprint").alias("src")).join(
        few.select("block", F.col("fingerprint").alias("dst")), "block").where(
        (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= bits))
    crowd = shared.where(F.col("n") > CROWD).select("fingerprint").distinct()
    return pairs.select("src", "dst").union(_neighbour_links(crowd, bits)).distinct()


def _flips(reach: int):
    return F.array(*(F.lit(_signed(sum(1 << i for i in choice)))
                     for n in range(reach + 1) for choice in combinations(range(64), n)))


def _neighbour_links(codes: DataFrame, bits: int) -> DataFrame:
    """Links between fingerprints whose neighbourhoods meet: a point halfway lies within reach of both."""
    near, far = bits // 2, bits - bits // 2
    around = codes.select("fingerprint", F.explode(_flips(far)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"),
        (F.bit_count("flip") <= near).alias("near"))
    first = around.where("near").groupBy("point").agg(F.min("fingerprint").alias("src"))
    return around.join(first, "point").where("fingerprint <> src").select("src", F.col("fingerprint").alias("dst"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint``, ``group`` and ``component`` (the group's smallest id, nulls aside) of every row.

    Rows are in one group if a chain of fingerprints, each at most ``bits`` bits from the next, leads from one to
    the other. Texts without words have fingerprint 0 and link like any other; null counts as empty.
    """
    prints = staged(with_fingerprints(
        docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")), "text",
        shingle_words).drop("text"))
    joined = connected_components(close_links(prints, bits)).withColumnRenamed("node", "fingerprint")
    codes = staged(prints.groupBy("fingerprint").agg(F.min("key.id").alias("id")).join(
        joined, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint")))
    named = codes.groupBy("group").agg(F.min("id").alias("component"))
    codes = staged(codes.select("fingerprint", "group").join(named, "group"))
    return prints.join(codes, "fingerprint").select("key", "fingerprint", "group", "component")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-copy group: the one with the smallest id; columns unchanged."""
    rows = staged(near_copy_groups(docs, id_col, text_col, shingle_words, bits).groupBy("group", "key").agg(
        F.count(F.lit(1)).alias("n")))
    return without(docs, staged(all_but_first(rows)), id_col, text_col)
