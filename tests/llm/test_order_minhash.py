import random

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import order_minhash
from shopfloor.llm.order_minhash import signature
from tests.llm.corpus import odd_documents, prose


def alike(a, b):
    return order_minhash.alike(signature(a), signature(b))


def test_likeness_falls_with_the_edit_distance():
    text = prose(1, 600)
    words = text.split()
    shares = []
    for changed in (0, 5, 30, 120, 600):
        pick = random.Random(changed)
        edited = list(words)
        for i in pick.sample(range(600), changed):
            edited[i] = prose(1000 + i, 1)
        shares.append(alike(text, " ".join(edited)))
    assert shares[0] == 1 and shares == sorted(shares, reverse=True) and shares[-1] < 0.05 < 0.5 < shares[1]


def test_order_and_repeats_count():
    parts = [prose(i, 60) for i in range(12)]
    halves = alike(" ".join(parts), " ".join(parts[6:] + parts[:6]))
    assert 0.3 < halves < 0.7  # a pair of k-mers from both halves changes its order
    assert alike(" ".join(parts), " ".join(reversed(parts))) < 0.25
    assert alike(" ".join(parts[:2]), " ".join(parts[:2] * 3)) < 0.8


def kmers(text, k=8):
    """Occurrence-numbered k-mers of a text, in order."""
    seen, out = {}, []
    for i in range(len(text) - k + 1):
        part = text[i:i + k]
        out.append((part, seen.setdefault(part, 0)))
        seen[part] += 1
    return out


def test_parts_agree_where_the_same_kmers_are_chosen_in_order():
    """Texts with equal numbered k-mers in equal order have one signature; a part needs two common k-mers to agree."""
    pick = random.Random(5)
    for _ in range(40):
        a = "".join(pick.choices("ab", k=pick.randrange(8, 60)))
        b = "".join(pick.choices("ab", k=pick.randrange(8, 60)))
        common = set(kmers(a)) & set(kmers(b))
        same = (signature(a) == signature(b)) & (signature(a) > 0)
        assert same.sum() <= len(common)
        assert (signature(a) > 0).sum() <= len(kmers(a))
    assert (signature("") == 0).all() and len(signature("x" * 5)) == order_minhash.PARTS


def test_columns_on_odd_rows(spark):
    rows = odd_documents(spark).select("text", order_minhash.fingerprint(F.col("text")).alias("own")).withColumn(
        "self", order_minhash.likeness(F.col("own"), F.col("own"))).withColumn(
        "none", order_minhash.likeness(F.col("own"), F.lit(None).cast("string"))).collect()
    for r in rows:
        assert r.own == signature(r.text or "").tobytes() and r.self == 1 and r.none is None
    assert len({r.own for r in rows if not r.text}) == 1
    assert np.frombuffer(rows[0].own, ">u2").sum() == 0
