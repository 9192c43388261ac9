import random
import re

from shopfloor.llm import credentials
from tests.llm.corpus import documents, odd_documents

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_definition(text):
    found = [(m.start(), 1, m.end(), "assign") for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 2, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 3, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_spans_match_plain_patterns(spark):
    pick = random.Random(6)
    # Made-up fragments; none is a real credential.
    parts = ["token", "API_KEY", "password", " = ", ": ", "=", '"', "abcd1234", "deadbeef" * 4, "AKIA", "ABCDEF123456", " ",
             "é", "\U0001f600", "\n", "secret", "\x01", "\x02", "0f", "x"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(1500)]
    for row in credentials.scan_secrets(documents(spark, texts)).collect():
        got = [(s.start, s.end, s.kind) for s in row.secrets if s.kind in credentials.BASE]
        assert got == by_definition(texts[row.id]), texts[row.id]


def test_owners_tell_examples_from_live_credentials(spark):
    # Made-up credentials: one sample key copied by many, one key that a single owner leaked twice.
    sample, leaked, quoted = "EXAMPLEKEY0123", "q8Zr1LmN4xTw", "Zk3" * 10
    texts = [f"api_key = {sample}"] * 5 + [f"token: {leaked}", f"see token: {leaked} above", f"use '{quoted}' here"]
    docs = documents(spark, texts, source=["a", "b", "c", "d", None, "e", "e", "f"])
    rows = {r.id: r.secrets for r in credentials.scan_secrets(docs).collect()}
    assert [(s.owners, s.live) for i in range(5) for s in rows[i]] == [(5, False)] * 5
    assert [(s.owners, s.live) for i in (5, 6) for s in rows[i]] == [(1, True)] * 2
    assert [(s.kind, texts[7][s.start:s.end]) for s in rows[7]] == [("quoted", quoted)]
    copied = documents(spark, [texts[7]] * 4, source=list("abcd"))
    assert not any(r.secrets for r in credentials.scan_secrets(copied).collect())


def test_an_example_copied_by_one_owner_is_not_live(spark):
    # Made-up credentials: a manual's sample in many texts of one owner, and a leak in many copies of one text.
    quoted, leaked = "Zk3" * 10, "q8Zr1LmN4xTw"
    texts = [f"Page {i}: api_key = EXAMPLEKEY0123, or '{quoted}'" for i in range(11)] + [f"token: {leaked}"] * 11
    rows = credentials.scan_secrets(documents(spark, texts, source=["a"] * 22)).collect()
    found = {(s.kind, s.owners, s.documents, s.live) for r in rows if r.id < 11 for s in r.secrets}
    assert found == {("assign", 1, 11, False)}
    assert {(s.owners, s.documents, s.live) for r in rows if r.id >= 11 for s in r.secrets} == {(1, 1, True)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    docs = docs.unionByName(documents(spark, ["token=abcdefgh99"]).withColumnRenamed("x", "x")).unionByName(
        documents(spark, ["token=abcdefgh99"]))
    rows = credentials.scan_secrets(docs).collect()
    assert len(rows) == docs.count()
    assert [len(r.secrets) for r in rows if r.id == 0] == [1, 1]
    assert credentials.scan_secrets(docs.limit(0)).count() == 0
