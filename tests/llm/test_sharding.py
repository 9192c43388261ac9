import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import sharding
from tests.llm.corpus import documents, odd_documents, prose


def test_shards_are_even_and_groups_stay_together(spark):
    texts = [prose(i, 5) for i in range(300)] + [f"copy {i % 20}" for i in range(100)] + ["hot"] * 250
    rows = sharding.shard_documents(documents(spark, texts), shards=8).collect()
    loads, slots, parts = Counter(r.shard for r in rows), defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        parts[texts[r.id]].add(r.shard)
    assert len(rows) == 650 and sorted(loads) == list(range(8)) and max(loads.values()) - min(loads.values()) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sum(len(parts[f"copy {i}"]) - 1 for i in range(20)) <= 3
    assert len(parts["hot"]) <= 5  # 250 rows need at least four shards of 81


def test_pairs_meet_beside_a_group_that_fills_shards(spark):
    texts = ["hot"] * 400 + [f"pair {i % 150}" for i in range(300)] + [prose(i, 5) for i in range(500)]
    parts = defaultdict(set)
    for r in sharding.shard_documents(documents(spark, texts), shards=12).collect():
        parts[texts[r.id]].add(r.shard)
    assert sum(len(parts[f"pair {i}"]) - 1 for i in range(150)) <= 3


def test_full_shards_exchange_documents(spark, monkeypatch):
    """Every document has a partner and no shard has room: documents can only change places."""
    rounds, admitted = [], sharding.admitted
    monkeypatch.setattr(sharding, "admitted", lambda wanted, room: rounds.append(room.sum()) or admitted(wanted, room))
    rows = spark.range(4000).selectExpr("id", "id div 2 as link")
    placed = sharding.propagate(rows).collect()
    parts, loads = defaultdict(set), Counter(r.shard for r in placed)
    for r in placed:
        parts[r.link].add(r.shard)
    assert len(placed) == 4000 and max(loads.values()) - min(loads.values()) <= 1
    assert sum(len(own) > 1 for own in parts.values()) <= 100
    assert len(rounds) <= 20 and set(rounds) == {0}


def test_admitted_moves_fit_and_are_many():
    pick = random.Random(8)
    for _ in range(500):
        n = pick.randrange(1, 7)
        wanted = np.array([[0 if a == b else pick.choice((0, 0, 1, 5, 40)) for b in range(n)] for a in range(n)])
        room = np.array([pick.choice((0, 0, 3)) for _ in range(n)])
        moves = sharding.admitted(wanted, room)
        gain = moves.sum(axis=0) - moves.sum(axis=1)
        assert (0 <= moves).all() and (moves <= wanted).all() and (gain <= room).all()
        for a, b in np.argwhere(moves < wanted):  # no further single move fits
            more = gain.copy()
            more[a], more[b] = more[a] - 1, more[b] + 1
            assert (more > room).any()


def test_columns_and_odd_rows(spark):
    import zlib
    docs = odd_documents(spark)
    want = sorted((str(r.doc_id), len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                  for r in docs.collect())
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert sorted((str(r.id), r["size"], r.text_crc32) for r in rows) == want
    assert max(Counter(r.shard for r in rows).values()) == 4
    assert sharding.shard_documents(docs.limit(0)).count() == 0
    own = sharding.shard_documents(documents(spark, ["a", "b", "c", "d"]), link=F.lit(None).cast("string"), shards=2)
    assert Counter(r.shard for r in own.collect()) == {0: 2, 1: 2}
