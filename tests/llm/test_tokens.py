import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from shopfloor.llm import tokens
from tests.llm.corpus import documents, odd_documents, prose


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_encoding_whole_texts(model_path):
    model, pick = SentencePieceProcessor(model_file=model_path), random.Random(8)
    parts = [" ", "  ", "the", "▁", "\n", "\t", "<s>", "</s>", "<unk>", "<0x0A>", "é漢\U0001f600", "ing", ".", "\x00", "\r",
             "un believable", "　", "12", "   ", "{", ")"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(5000)] + [prose(1, 2000)]
    assert tokens.token_counts(texts, model) == [len(ids) for ids in model.encode(texts)]


def test_batches_hold_every_text_in_order():
    texts = ["a" * n for n in (5, 90, 3, 3, 3, 200, 0, 1)]
    batches = list(tokens.batches_by_bytes(texts, 100))
    assert [t for b in batches for t in b] == texts and max(map(len, batches)) == 3
    assert list(tokens.batches_by_bytes([])) == []


def test_odd_rows(spark, model_path):
    docs = odd_documents(spark)
    model = SentencePieceProcessor(model_file=model_path)
    want = sorted((str(r.doc_id), len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    rows = tokens.token_lengths(docs, model_path).collect()
    assert sorted((str(r.id), r.n_bytes, r.n_tokens) for r in rows) == want
    assert [r.over_limit for r in rows if r.id == 8] == [True]
    assert tokens.token_lengths(documents(spark, []), model_path).count() == 0
