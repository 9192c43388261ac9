import random
import re
import string
from collections import Counter

import pytest

from shopfloor.llm import compression
from tests.llm.corpus import documents, odd_documents, prose


def counts_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    seen, duplicates = set(), 0
    for line in lines:
        if line.strip(" \t\n\r\x0b\x0c"):
            duplicates += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(repeated))


def test_counts_match_their_definition(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(["a", "b", "c", "é#", "x|y", "\n", " ", "\x1f"], k=pick.randrange(60)))
             for _ in range(200)] + [None, "", "a\n\na\n a\na"]
    rows = compression.judge_quality(documents(spark, texts)).select("row.doc_id", "metrics.*").collect()
    for row in rows:
        assert tuple(row)[1:6] == counts_by_definition(texts[row.doc_id]), texts[row.doc_id]


@pytest.mark.parametrize("words", [60, 200, 900, 6000])
def test_prose_is_kept_and_extremes_are_not(words):
    bands, pick = compression.Bands(), random.Random(words)
    good = prose(words, words)
    noise = " ".join("".join(pick.choices(string.ascii_letters + string.digits + "+/", k=60))
                     for _ in range(len(good) // 60 + 4))
    form = "\n".join(f"Name: _____ Date: {i:04} Signature: __________ Page {i} of {words}" for i in range(words // 8 + 9))
    assert bands.judge(good.encode())[-1]
    assert not bands.judge(form.encode())[-1]
    assert not bands.judge(noise.encode())[-1]


@pytest.mark.parametrize("first", ["\u0430", "\u03b1", "\u0627", "\u0915", "\u0e01"])  # Cyrillic, Greek, Arabic, Hindi, Thai
@pytest.mark.parametrize("words", [60, 900, 6000])
def test_limits_do_not_depend_on_the_script(first, words):
    bands = compression.Bands()
    script = {ord(letter): ord(first) + i for i, letter in enumerate(string.ascii_lowercase)}
    form = "\n".join(f"name: _____ date: {i:04} signature: __________ page {i} of {words}" for i in range(words // 8 + 9))
    assert compression.measure(prose(words, words).lower().translate(script), bands)[-1]
    assert not compression.measure(form.translate(script), bands)[-1]


def test_a_bad_part_of_a_long_text_shows_in_its_chunks():
    bands = compression.Bands()
    text = (prose(5, 3000) + "\n" + "-+" * 5000).encode()
    assert bands.judge(text)[2] >= 2 and not bands.judge(text)[3]


def test_chunks_cover_the_text():
    for n in (0, 1, 2047, 4096, 6143, 6144, 6145, 20_000):
        data = bytes(i % 251 for i in range(n))
        parts = compression.chunks(data)
        assert b"".join(parts) == data and all(2048 <= len(p) < 6145 for p in parts[1:])


def test_scripts_without_spaces_are_long_enough_by_their_characters(spark):
    """Invented text: characters as frequent as in real Chinese, in sentences of made-up words."""
    pick = random.Random(2)
    common = [chr(0x4e00 + i) for i in pick.sample(range(6000), 1500)]
    words = ["".join(pick.choices(common, [1 / (i + 4) for i in range(1500)], k=pick.choice((1, 2, 2)))) for _ in range(2000)]
    def text(n):
        return "".join(pick.choice(words) + pick.choice(("", "", "", "", "\uff0c", "\u3002")) for _ in range(n))
    docs = documents(spark, [text(400), text(1500), text(20), "\u4e00\u4e8c" * 900])
    assert {r.doc_id for r in compression.keep_good_quality(docs).collect()} == {0, 1}


def test_filter_keeps_rows_unchanged(spark):
    docs = documents(spark, [prose(1), "too short", None, "la " * 80, prose(2)]).unionByName(odd_documents(spark))
    kept = compression.keep_good_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("doc_id < 5").collect()} == {0, 4}
    assert compression.keep_good_quality(docs.limit(0)).count() == 0
