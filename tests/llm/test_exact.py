import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import exact
from tests.llm.corpus import documents, odd_documents


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_plain_comparison(spark, monkeypatch):
    pick = random.Random(4)
    texts = ["".join(pick.choices("ab ", k=pick.randrange(14))) for _ in range(400)] + [None, "a\n b", "a b", "é" * 40]
    monkeypatch.setattr(exact.name_texts, "__defaults__", ("doc_id", "text", 3))  # many blocks, several levels
    rows = {r.id: r for r in exact.exact_copies(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    first, size = {}, {}
    for i, text in enumerate(texts):
        first.setdefault(plain(text), i)
        size[plain(text)] = size.get(plain(text), 0) + 1
    for i, text in enumerate(texts):
        own = plain(text)
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (first[own], size[own], first[own] == i)
        assert rows[i].text_sha256 == hashlib.sha256(own.encode()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 7])
def test_names_agree_across_partitions(spark, partitions):
    """One content fills most rows, so it lies in several sorted partitions."""
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(3000).select(
            F.col("id").alias("key"), F.lit(0).alias("pos"),
            F.when(F.col("id") % 3 > 0, "common").otherwise(F.concat(F.lit("c"), F.col("id") % 50)).alias("content"))
        named = exact.name_contents(rows).join(rows, "key")
        pairs = named.select("name", "content").distinct()
        assert named.count() == 3000
        assert pairs.count() == rows.select("content").distinct().count() == pairs.select("name").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = exact.exact_copies(docs).collect()
    assert len(rows) == docs.count()
    assert sum(r.kept for r in rows if r.id == 7) == 1
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    # 1, 2 and the row without id or text are empty; 3 is one space; 5 and 6 differ in white space only.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "7", "8", "9", "None"]
    assert exact.exact_copies(docs.limit(0)).count() == exact.drop_exact_copies(docs.limit(0)).count() == 0
