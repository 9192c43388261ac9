"""Small corpora for the tests. All texts, names, numbers and credentials are made up here."""

import random

DDL = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, key int"


def documents(spark, texts, lang=None, source=None):
    """Documents numbered from 0; ``kept``, ``row`` and ``key`` clash with names that the operators use."""
    return spark.createDataFrame(
        [(i, t, lang, source[i] if source else f"s{i % 3}", None if t is None else len(t), "x", None, 1)
         for i, t in enumerate(texts)], DDL)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, ties, a repeated row and a very long text."""
    word = random.Random(3)
    long_text = " ".join("".join(word.choices("abcdefghij", k=5)) for _ in range(60_000))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (None, "no id", "en", None),
            (None, None, None, None), (5, "same  text", "en", "b"), (6, "same\ntext", "de", "b"),
            (7, "repeated row", "de", "c"), (7, "repeated row", "de", "c"), (8, long_text, "en", "a"),
            (9, "é 漢字 \U0001f600 ﬁ", "fr", "é")]
    return spark.createDataFrame([(a, b, c, d, None, None, None, None) for a, b, c, d in rows], DDL)


def prose(seed, words=120):
    """Invented prose without repetition."""
    pick = random.Random(seed)
    parts = "an be co di el fa go hi in ju ka lo mi no or pe qu ra so te un vi wa xe yo za".split()
    out = ["".join(pick.choices(parts, k=pick.choice((1, 2, 2, 3)))) for _ in range(words)]
    for i in range(0, words, 12):
        out[i] = out[i].capitalize()
    return " ".join(out) + "."
