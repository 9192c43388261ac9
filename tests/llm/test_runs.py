"""The ready-made corpus reports and the whole pipeline, against plain Python over a small made-up corpus."""

import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from shopfloor.llm import runs
from tests.llm import test_credentials, test_personal, test_simhash
from tests.llm.corpus import documents, odd_documents, prose


def spans(found):
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in found)


@pytest.fixture(scope="module")
def folder(spark):
    pick = random.Random(12)
    # Made-up contacts and credentials.
    parts = ["a.b@mail.example", "10.0.0.7", "4111 1111 1111 1111", "+1 555 010 9999", "token = abcd12345", "deadbeef" * 5,
             "AKIAABCDEFGHIJKL", "é", "\U0001f600", "plain words", "\n"]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(9))) for _ in range(60)] + [None, ""]
    path = tempfile.mkdtemp(prefix="corpus-tables-")
    documents(spark, texts, lang="en").write.parquet(os.path.join(path, "documents.parquet"))
    return path


def test_reports_digest_what_the_definitions_find(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for report, module in ((runs.personal_data, test_personal), (runs.secret_scan, test_credentials)):
        rows = report(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        for r in rows:
            found = module.by_definition(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(spans(found).encode()).hexdigest()
            assert not Counter(spans(found).split(",")) - Counter(r.spans.split(","))
            assert {name: r[name] for name in r.asDict() if name.startswith("n_")} == {
                f"n_{kind}": sum(k == kind for _, _, k in found) for kind in (
                    name[2:] for name in r.asDict() if name.startswith("n_"))}


def test_reports_name_groups_and_held_out_rows(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    codes = [test_simhash.by_definition(texts[i]) for i in sorted(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in runs.near_copies(spark, folder).collect()}
    assert got == {i: (f"{code:016x}", group) for i, (code, group) in enumerate(
        zip(codes, test_simhash.groups_by_definition(codes), strict=True))}
    for r in runs.languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.lang_pred == ("en" if any(c.isalpha() for c in texts[r.doc_id] or "") else "und")


def test_pipeline_keeps_one_of_each_text_whole(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    good = [prose(i, 150 + 20 * i) for i in range(24)]
    texts = [*good, good[3].replace(" ", "  "), good[5], "too short", "la " * 200]
    docs = documents(spark, texts, lang="fr").unionByName(odd_documents(spark).where("doc_id is null or doc_id < 8"))
    path = tempfile.mkdtemp(prefix="corpus-tables-")
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    copies, pieces = Counter(), defaultdict(set)
    for r in corpus_pipeline.run(spark, path).collect():
        assert r.lang == "fr" and r.source == f"s{r.doc_id % 3}" and r.length <= r.padded_length
        copies[r.doc_id, r.piece] += 1
        pieces[r.doc_id].add((r.piece, r.text))
    assert set(pieces) <= set(range(24)) and len(pieces) >= 20 and max(copies.values()) <= 2
    assert all("".join(text for _, text in sorted(own)) == texts[i] for i, own in pieces.items())
