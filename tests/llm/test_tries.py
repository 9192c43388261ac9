import hashlib
import random

import numpy as np
import pytest

from shopfloor.llm import tries


def brute(turns, ids=()):
    """Nodes by listing every beginning of every conversation."""
    own = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(rows)] for conv, rows in own.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(other) == len(node) + 1 for other in below),
                    sum(not any(len(o) == len(other) + 1 and o[:-1] == other for o in below) for other in below),
                    sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def conversations(seed, n=120):
    """Made-up chats that share beginnings, some whole, with nulls, equal turn numbers and repeated rows."""
    pick, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(pick.choice((0, 1, 2, 3, 5, 8))):
            row = (conv * 7, turn if pick.random() < 0.95 else None, pick.choice(("user", None)) if turn == 1 else "user",
                   pick.choice(("hi", "hello é\U0001f600", None)) if pick.random() < 0.9 else f"own {conv}")
            rows += [row] * (2 if pick.random() < 0.02 else 1)
    return rows


def same_turn_twice(rows):
    return len({(c, t) for c, t, _, _ in rows}) < len(rows)


@pytest.mark.parametrize("shard_turns", [200_000, 1, 25])
def test_nodes_equal_listing_all_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tries, "ID_BLOCK", 64)
    rows, seen = [], set()
    for row in conversations(shard_turns):  # ties are ordered by hash, so the plain version cannot have them
        if row[:2] not in seen:
            seen.add(row[:2])
            rows.append(row)
    ids = [7 * i for i in range(125)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "no id")], "conv_id long, turn long, role string, text string")
    got = tries.prefix_nodes(df, ids=spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute(rows, ids), key=str)


def test_repeated_rows_and_empty_tables(spark):
    rows = conversations(3)
    assert same_turn_twice(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    root = tries.prefix_nodes(df).where("depth = 0").first()
    assert root.n_convs == len({r[0] for r in rows}) and root.parent_conv_id is None
    assert tries.prefix_nodes(df).agg({"depth": "max"}).first()[0] == max(
        sum(r[0] == c for r in rows) for c in {r[0] for r in rows})
    assert tries.prefix_nodes(df.limit(0)).count() == 0


def test_double_array_holds_every_sequence():
    pick = random.Random(1)
    for alphabet in (2, 50, 5000):
        paths = sorted({tuple(pick.randrange(1, alphabet + 1) for _ in range(pick.randrange(7))) for _ in range(800)})
        lengths = np.array([len(p) for p in paths])
        trie = tries.DoubleArray(np.array([t for p in paths for t in p]), np.append(0, np.cumsum(lengths))[:-1], lengths)
        nodes = {(depth, int(node)) for depth, (_, level, _) in enumerate(trie.walk(), 1) for node in level}
        assert len(nodes) == len({p[:d] for p in paths for d in range(1, len(p) + 1)})
        assert len(trie.check) < 8 * (len(nodes) + alphabet) + 1000
