import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shopfloor.llm import packing
from tests.llm.corpus import documents, odd_documents, prose


def padded_size(counts, lengths):
    return sum(n * min(x for x in lengths if x >= length) for length, n in enumerate(counts) if n)


def test_buckets_pad_least():
    pick = random.Random(9)
    for _ in range(60):
        counts = np.array([0] + [pick.choice((0, 0, 1, 5, 30)) for _ in range(9)] + [1])
        for buckets in (1, 2, 3, 12):
            got = packing.bucket_lengths(counts, buckets)
            used = np.flatnonzero(counts).tolist()
            best = min(padded_size(counts, c) for k in range(1, buckets + 1)
                       for c in itertools.combinations(used, k) if c[-1] == used[-1])
            assert len(got) <= buckets and padded_size(counts, got) == best
    assert packing.bucket_lengths(np.zeros(5)) == []


def test_pieces_join_to_the_text():
    for text in (None, "", "  \n", " a  b\nc d ", prose(1, 50) + "  ", "x" * 99):
        pieces = packing.cut_text(text, 3)
        assert "".join(p for p, _ in pieces) == (text or "")
        assert all(len(p.split()) == n <= 3 for p, n in pieces)


def test_batches_keep_their_budget_and_every_text(spark):
    docs = documents(spark, [prose(i, 1 + i % 70) for i in range(300)]).unionByName(odd_documents(spark))
    rows = packing.pack(docs, max_length=1000, batch_tokens=2000, buckets=5).collect()
    batches, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length <= r.padded_length
        batches[r.padded_length, r.batch].append(r.slot)
        texts[r.id].append((r.piece, r.text))
    assert len({length for length, _ in batches} - {0}) <= 5
    for (length, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 2000
    want = {r.doc_id: r.text or "" for r in docs.where("doc_id >= 8").collect()}
    assert {i: "".join(t for _, t in sorted(texts[i])) for i in want if i > 9} == {i: t for i, t in want.items() if i > 9}
    assert packing.pack(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_hold_their_number_of_tokens(model_path):
    model, pick = SentencePieceProcessor(model_file=model_path), random.Random(4)
    parts = [" ", " ", "  ", "the", "▁", "\n", "漢字", "é\U0001f600", "unbelievable", "Zk3" * 9, "."]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(2000)] + ["漢字" * 5000, prose(2, 3000)]
    for text, pieces in zip(texts, packing.cut_all(texts, model, 12), strict=True):
        assert "".join(p for p, _ in pieces) == text
        assert all(len(model.encode(p)) == n <= 12 for p, n in pieces), text


def test_places_alone_and_carried_columns(spark, model_path):
    docs = documents(spark, [prose(i, 40 * i) for i in range(30)], lang="en").unionByName(odd_documents(spark))
    whole = packing.pack(docs, max_length=300, batch_tokens=900, model_path=model_path, carry=["lang", "key"])
    places = packing.pack(docs, max_length=300, batch_tokens=900, model_path=model_path, with_text=False)
    assert "text" not in places.columns
    assert sorted(map(str, whole.select(places.columns).collect())) == sorted(map(str, places.collect()))
    langs = {r.doc_id: r.lang for r in docs.where("doc_id > 9").collect()}
    assert {r.id: r.lang for r in whole.where("id > 9").collect()} == langs


def test_text_without_spaces_keeps_the_token_budget(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    docs = documents(spark, ["漢字" * 3000, "Zk3" * 2000, prose(1, 500), None])
    sizes = defaultdict(int)
    for r in packing.pack(docs, max_length=500, batch_tokens=1000, model_path=model_path).collect():
        assert len(model.encode(r.text)) == r.length <= r.padded_length <= 500
        sizes[r.padded_length, r.batch] += r.padded_length
    assert max(sizes.values()) <= 1000
