import random

import numpy as np
import pytest

from shopfloor.llm import language
from tests.llm.corpus import documents, odd_documents

PARTS = {"aa": "lo mi ta ren sol", "bb": "kru vex zog tha nik", "cc": "ée çu ñi öß", "dd": "ang uyi ewo iti oda"}


def sample(lang, seed, words=40):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(PARTS[lang].split(), k=2)) for _ in range(words))


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 20, 60])
def test_codewords_are_far_apart(n):
    code = language.codewords(n)
    assert len(set(map(tuple, code.T))) == code.shape[1] and (abs(code.sum(1)) <= code.shape[1]).all()
    distance = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(distance) >= max(1, code.shape[1] // 4)


def test_held_out_texts_are_recognised(spark):
    langs = sorted(PARTS) * 15
    docs = documents(spark, [sample(lang, i) for i, lang in enumerate(langs)]).drop("lang")
    labelled = docs.join(spark.createDataFrame(list(enumerate(langs)), "doc_id long, lang string"), "doc_id")
    model = language.learn_languages(labelled.unionByName(odd_documents(spark).where("lang is null")))
    assert model.languages == sorted(PARTS)
    new = {lang: [model.predict(sample(lang, seed, 12)) for seed in range(100, 160)] for lang in PARTS}
    assert np.mean([lang == found for lang, rows in new.items() for found, _, _ in rows]) > 0.98
    mixed = model.predict(" ".join(sample("aa", 9).split()[:20] + sample("bb", 9).split()[:20]))
    clear = model.predict(sample("aa", 9))
    assert mixed[1] < clear[1] and not clear[2]


def test_odd_texts(spark):
    docs = odd_documents(spark)
    model = language.learn_languages(docs)
    rows = docs.select("doc_id", "text", language.identify(docs.text, model).alias("f")).collect()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.f.lang == "und") != has_letter and 0 <= row.f.score <= 1
    nothing = language.learn_languages(docs.limit(0))
    assert nothing.predict("words")[0] == "und"
    assert language.LanguageModel(["aa"], np.ones((1, language.FEATURES))).predict("words") == ("aa", 1.0, False)


def test_long_texts_are_read_whole(monkeypatch):
    text = sample("aa", 1, 3000)
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "PIECE", 100)
    assert (language.gram_counts(text) == whole).all()
