import random
import re

from xxhash import xxh64_intdigest

from shopfloor.llm import simhash
from tests.llm.corpus import documents, odd_documents, prose


def by_definition(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_definition(codes, bits=2):
    """The smallest index that each code reaches, by comparing all pairs."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_match_their_definition():
    for text in (None, "", "One", "One TWO", "one Two three", "É é İ x", prose(1), "a b c a b c a b c", "x\x1fy z w v"):
        assert simhash.fingerprint(text) % 2**64 == by_definition(text)


def test_links_match_all_pairs(spark, monkeypatch):
    pick = random.Random(2)
    codes = []
    for _ in range(12):
        center = pick.getrandbits(64)
        codes += [center] + [center ^ sum(1 << b for b in pick.sample(range(64), pick.choice((1, 2, 3, 4, 5))))
                             for _ in range(12)]
    low = pick.getrandbits(40) << 24  # these share most blocks
    codes = list(dict.fromkeys(codes + [low ^ pick.getrandbits(9) for _ in range(80)] + [0, 1, 2**63, 2**64 - 1]))
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    frame = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    for bits in (1, 2, 3):
        want = groups_by_definition(codes, bits)
        for crowd in (0, 5, 10_000):
            monkeypatch.setattr(simhash, "CROWD", crowd)
            links = simhash.close_links(frame, bits, blocks=bits + 2)
            found = {r.node: r.component for r in simhash.connected_components(links).collect()}
            got = [found.get(c, c) for c in signed]
            assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want)), (bits, crowd)


def test_groups_of_texts(spark):
    text = prose(7, 400)
    texts = [prose(1), text, text.upper(), prose(2), text.replace("\n", " ") + " End", None, "", "  "]
    rows = simhash.near_copy_groups(documents(spark, texts)).collect()
    want = groups_by_definition([by_definition(t) for t in texts])
    assert {r.key.id: r.component for r in rows} == dict(enumerate(want))


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    # Null, empty and blank texts are alike; so are equal texts and the repeated row.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "5", "7", "8", "9", "None"]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0
