import random
import re

from shopfloor.llm import personal
from tests.llm.corpus import documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] if i % 2 else int(d) for i, d in enumerate(digits[::-1]))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_definition(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_formats_match_plain_patterns():
    pick = random.Random(5)
    # Made-up fragments that collide in every way.
    parts = ["a@b.co", "@", ".", "x_", "1.2.3.4", "999.", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (555) 010-",
             "12", " ", "-", "é", "+", "0001.2.3.4.5", "user@host", "%", "\n", "7"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(9)))
        assert personal.known_formats(text) == by_definition(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 100_000, "a-" * 150_000 + "1"):
        personal.mentions(text, personal.known_formats(text))


def test_phrases_lead_to_unseen_identifiers(spark):
    # Made-up people and numbers: the phrase "reach me at" leads to known formats, "order ref" to none.
    texts = [f"You can reach me at user{i}@mail.example.com today." for i in range(12)]
    texts += ["You can reach me at QX-48-1137 today.", "The order ref 2024-5567 is late.",
              "My badge number QX-48-1137 is lost.", "nothing here"]
    rows = {r.id: r for r in personal.find_personal_data(documents(spark, texts)).collect()}
    new = {i: [texts[i][s.start:s.end] for s in r.spans if s.kind == "context"] for i, r in rows.items()}
    assert {i: x for i, x in new.items() if x} == {12: ["QX-48-1137"]}
    assert [s.kind for s in rows[0].spans] == ["email"] and rows[0].spans == rows[0].base


def test_long_chains_of_phrases_are_followed_to_the_end(spark):
    # Made-up identifiers: each phrase leads to five that the phrase before it leads to as well, and to five more.
    edges = [(f"cue {step}", f"id {n}", n < 9) for step in range(8) for n in range(5 * step, 5 * step + 10)]
    found = spark.createDataFrame(edges, "cue string, value string, known boolean")
    cues, known = personal.learn_phrases(found, min_known=5, min_share=0.5)
    assert cues.count() == 8 and known.count() == 45


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = personal.find_personal_data(docs).collect()
    assert len(rows) == docs.count() and not any(r.spans for r in rows)
    assert personal.find_personal_data(docs.limit(0)).count() == 0
